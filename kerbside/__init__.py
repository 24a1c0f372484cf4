"""kerbside: parking and vehicle-value analytics on Spark.

The package rebuilds parking stays from gate events, merges the booking, valet
and gate feeds into one transaction table, draws reproducible per-lot samples,
enriches plates with vehicle attributes and market value, reads plates from
photo detections and publishes monthly revenue, customer and vehicle-value
reports.  Every job is a DataFrame plan; Python workers are used only where a
caller-supplied model or remote client has to run.
"""

__all__ = ["constants", "session"]
