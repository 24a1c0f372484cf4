"""End-to-end queries.  Each takes ``(spark, root)`` — a session and the folder
holding the input tables — plus keyword parameters with defaults, and returns a
DataFrame."""
