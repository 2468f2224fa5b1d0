"""Named queries over the application log."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import app_log
from hireloom.sources.tables import APP_LOG


def product_event_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip sensitive fields from usage events and debounce duplicates less than three seconds apart."""
    return app_log.debounce_events(
        app_log.extract_product_events(APP_LOG.read(spark, data_dir))
    )


def product_usage_buckets(
    spark: SparkSession, data_dir: str, by_query_length: bool = False
) -> DataFrame:
    """Count users per feature and usage frequency bucket, based on debounced events.

    If ``by_query_length`` is set, bucket all searches by query length instead.
    """
    if by_query_length:
        return app_log.searches_by_length(
            app_log.entries(APP_LOG.read(spark, data_dir), "product")
        )
    return app_log.usage_by_bucket(product_event_clean(spark, data_dir))


def log_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact secrets from error payloads and cap their size so they can be shared."""
    return app_log.extract_redacted_errors(APP_LOG.read(spark, data_dir))
