"""Streaming upserts of routed mail into the inbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hireloom.functions.sql import to_aliased_columns, select_columns
from hireloom.operators import inbox as ops
from hireloom.operators import mail
from hireloom.session import materialize
from hireloom.sources.store import Store
from hireloom.sources.tables import INBOX_MESSAGES, JOBS, MAIL_FETCHES, Table
from hireloom.streaming.runner import create_store_writer, replay

# One row per message per micro-batch.
INBOX_UPSERTS = Table("inbox_upserts", "id STRING, upserts BIGINT, is_new BOOLEAN")
# One row per message, written when it becomes auto-linked.
AUTO_LINKS = Table("inbox_auto_links", "id STRING, auto_link_seq BIGINT")


def inbox_writer(store: Store, fetches: DataFrame) -> DataStreamWriter:
    """Upsert routed mail, preserving existing message decisions, and record each auto-link once.

    Each micro-batch reads only the buckets and row groups of the inbox and jobs tables that match its keys.
    """

    def process_batch(batch_store: Store, batch: DataFrame) -> None:
        suggested_jobs = batch_store.read_matching(
            JOBS, select_columns(batch, id="router.job_id"), ["id"]
        )
        incoming = ops.as_arrivals(mail.with_route(batch, suggested_jobs))
        existing = batch_store.read_matching(
            INBOX_MESSAGES, batch, ["external_message_id", *ops.ACCOUNT_KEY]
        )
        merged = materialize(ops.reroute_messages(incoming, existing))
        batch_store.commit(
            upsert={INBOX_MESSAGES: merged},
            append={
                INBOX_UPSERTS: merged,
                AUTO_LINKS: merged.filter("auto_link_seq IS NOT NULL"),
            },
        )

    routed_fetches = mail.with_headers(fetches.filter("router IS NOT NULL")).drop(
        "headers", "payload"
    )
    return create_store_writer(store, "inbox", routed_fetches, process_batch)


def get_upserted_messages(store: Store) -> DataFrame:
    """Return the messages upserted by the stream, with their upsert counts and the fetch that auto-linked them."""
    upsert_counts = (
        store.read(INBOX_UPSERTS)
        .groupBy("id")
        .agg(*to_aliased_columns(upserts="sum(upserts)", is_new="bool_or(is_new)"))
    )
    return select_columns(
        store.read(INBOX_MESSAGES)
        .join(upsert_counts, "id")
        .join(store.read(AUTO_LINKS), "id", "left"),
        *ops.MESSAGE_KEY,
        "processing_status matched_job_id match_confidence message_type upserts is_new auto_link_seq",
    )


def stream_inbox_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all routed mail into the inbox and return the upserted messages."""
    return get_upserted_messages(
        replay(MAIL_FETCHES, inbox_writer, spark, data_dir, [INBOX_UPSERTS])
    )
