"""Customer churn analytics on Spark: ingest, clean, validate, report, train and score."""

__version__ = "0.1.0"
