"""Job-search data processing on Spark: from raw board feeds to application analytics."""

__version__ = "0.1.0"
