"""apilens: operational analytics for a public menu API, built on Spark.

The library turns an API access log, job-run records, rate-limit buckets and
web-analytics sessions into dashboard reports, keeps a city -> coordinates
dimension growing from sessions, and publishes the reports as versioned
Parquet tables. Every report is a plain ``DataFrame -> DataFrame`` function so
Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"
