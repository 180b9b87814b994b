"""Lead conversion scoring on Spark: ingestion, profiling, preprocessing, training, scoring and drift monitoring."""

__version__ = "0.1.0"
