"""End-to-end jobs.  Each public job takes ``(spark, root, ...)`` and returns a DataFrame."""
