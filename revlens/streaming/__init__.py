"""Structured Streaming jobs over review files as they land: exactly-once
ingestion with quarantine and redelivery removal, running aggregates kept
in state, and event-time daily counts with a lateness allowance."""
