"""tripflow: bike-share trip analytics on Spark.

Batch and streaming jobs over trips: per-day totals and leaders, CSV and Parquet
conversion, JSON message topics, a keyed leader table and a search-index export.
Every job is a composition of DataFrame and Spark SQL operators; the caller owns the
SparkSession.
"""

__version__ = "0.1.0"
