"""End-to-end jobs.  Each job takes a SparkSession and the folder holding
the review tables and returns its result DataFrame; writing the result is
a separate sink call (see :mod:`revlens.sources.files` and :mod:`revlens.cli`).

Modules that can state a job's result in SQL also carry that statement as
a ``*_SQL`` constant (DuckDB dialect over views named like the tables);
the test suite runs it as an independent check of the Spark plan.
"""
