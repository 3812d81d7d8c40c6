"""wardstats: hospital capacity and quality analytics on Spark.

Loads weekly capacity and periodic quality-rating feeds, validates and merges
them into facility, weekly and rating tables, and computes the report and
monitoring datasets over those tables, all as DataFrame jobs.
"""

__version__ = "0.1.0"
