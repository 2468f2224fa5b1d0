"""Tests for the physical plan properties that performance on large tables depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from hireloom.operators import listings, similarity
from hireloom.operators.clicks import _aggregate_report_metrics
from hireloom.plans import (
    clicks,
    crawl,
    dashboard,
    discovery,
    inbox,
    jobs,
    logs,
    resumes,
)
from hireloom.plans.ledger import get_unprocessed_requests
from hireloom.sources.store import Store
from hireloom.sources.tables import APP_LOG, FEED_RECORDS
from tests.support import settings


@pytest.fixture
def plan_of(spark, test_data):
    def get_physical_plan(query) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            return (
                query(spark, str(test_data / "sf0.01"))
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )

    return get_physical_plan


def test_all_feeds_share_one_scan_and_one_shuffle(plan_of):
    plan = plan_of(
        lambda spark, data_dir: listings.normalize(FEED_RECORDS.read(spark, data_dir))
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_count_queries_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<status:string,closed_at:bigint>" in plan_of(
        jobs.job_counts
    )
    assert "metadata" not in plan_of(dashboard.overview_dashboard)


def test_click_time_filter_is_pushed_down_and_unused_enrichment_is_pruned(plan_of):
    plan = plan_of(clicks.click_link_stats)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(clicked_at", plan)
    assert "referrer" not in plan


def test_queue_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 50, Partial" in plan_of(inbox.inbox_pending_queue)


@pytest.mark.parametrize(
    "query", [crawl.result_page_cards, crawl.crawl_frontier, resumes.resume_links]
)
def test_documents_are_parsed_in_single_python_udf_pass(plan_of, query):
    assert plan_of(query).count("ArrowEvalPython") == 1


def test_empty_ledger_skips_join(plan_of):
    def get_unprocessed_patches(spark, data_dir):
        return get_unprocessed_requests(
            Store.sandbox(spark, data_dir),
            jobs.PATCH_REQUESTS,
            APP_LOG.read(spark, data_dir),
            "job_patch",
        )

    assert "Join" not in plan_of(get_unprocessed_patches)


def test_batch_seq_range_is_pushed_down_to_ledger_scan(plan_of):
    def get_unprocessed_patches(spark, data_dir):
        store = Store.sandbox(spark, data_dir)
        log_df = APP_LOG.read(spark, data_dir)
        store.commit(append={jobs.PATCH_REQUESTS: log_df})
        return get_unprocessed_requests(store, jobs.PATCH_REQUESTS, log_df, "job_patch")

    assert re.search(
        r"job_patch_requests.*PushedFilters: .*GreaterThanOrEqual\(seq.*LessThanOrEqual\(seq",
        plan_of(get_unprocessed_patches),
    )


def test_clicks_are_aggregated_to_visits_before_explode(plan_of):
    plan = plan_of(
        lambda spark, data_dir: _aggregate_report_metrics(
            clicks.click_ingest(spark, data_dir)
        )
    )
    assert plan.index("Generate") < plan.rindex("Exchange") and "distinct" not in plan


def test_description_backfill_selects_pages_without_shuffling_html(plan_of):
    plan = plan_of(crawl.description_refill)
    assert "Window" not in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    "query", [logs.product_event_clean, logs.product_usage_buckets]
)
def test_payloads_are_cleaned_without_python_udfs(plan_of, query):
    assert not re.search("Python|Arrow|Pandas", plan_of(query))


def test_name_matching_scales_partitions_with_input_and_broadcasts_lookup_table(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "NAMES_PER_TILE", 10)
    names_df, lookup_df = (
        spark.range(size).selectExpr(f"string(id) AS {column}")
        for column, size in (("name", 3_000), ("other", 5))
    )
    plan = (
        similarity.similar_names(names_df, lookup_df, 50)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.index("BroadcastHashJoin [band") < plan.index(
        "RoundRobinPartitioning(300)"
    )


def test_discovery_writes_scored_rows_once_before_commit(spark, test_data, monkeypatch):
    written_columns = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: (
            written_columns.append(self._df.columns),
            original_parquet(self, path),
        ),
    )
    discovery.discovery_run(spark, str(test_data / "sf0.001"))
    assert (
        sum(
            "job_description" in columns and "is_new" in columns
            for columns in written_columns
        )
        == 1
    )
