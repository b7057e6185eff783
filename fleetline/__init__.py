"""fleetline: vehicle-registration data processing on Spark.

Extract registry records and code dictionaries, land them as raw JSON, flatten them
into typed tables, keep the register current with validated upserts, rolling loads,
resumable backfills and streams, and publish reports, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
