"""Readers and writers: review tables, JSON-lines files, saved word counts,
landed review lines and the older review layout."""
