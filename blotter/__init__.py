"""Spark jobs that turn a raw police-incident feed into a small relational warehouse.

The package reads the delivered feed (CSV or Parquet), repairs its dates, times and
addresses, keeps the newest line per report, splits the feed into six code tables, a
location dimension, a report fact and a report-to-offence bridge, checks their keys and
merges newer extracts into an earlier load. Everything runs as DataFrame operations.
"""

__all__ = ["schema"]
