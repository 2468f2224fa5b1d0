"""The discovery pipeline: from raw board feeds to a scored shortlist."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import (
    Value,
    array_of,
    with_columns,
    literal,
    is_in,
    select_columns,
)
from hireloom.operators import listings, scoring, sponsors
from hireloom.operators.listings import TargetLocation
from hireloom.operators.scoring import Scorer, ScoringRules
from hireloom.plans.ingest import DEFAULT_TARGET, collect_listings
from hireloom.plans.sponsors import get_licensed_sponsors, remembered_pairs
from hireloom.session import materialize, run_concurrently, ensure_parallelism
from hireloom.sources.feeds import BOARD_FEEDS, Feed
from hireloom.sources.store import ConcurrentModificationError, Store
from hireloom.sources.tables import APP_LOG, FEED_RECORDS, JOBS, Table
from hireloom.vocabulary import country_label

DISCOVERY_RUNS = Table(
    "discovery_runs",
    """id STRING, status STRING, started_at TIMESTAMP, finished_at TIMESTAMP, error STRING,
    source_errors ARRAY<STRING>, discovered BIGINT, scored BIGINT, selected BIGINT, unscored BIGINT""",
    key=("id",),
)
# Store marker keys for the active run's state and the ID of the last run with a cancellation request.
RUNNING = "running discovery"
_TO_CANCEL = "discovery to cancel"


class AlreadyRunningError(RuntimeError):
    """Another discovery run is already in progress on this store."""


class NoActiveRunError(RuntimeError):
    """There is no discovery run to cancel."""


class Cancelled(RuntimeError):
    """The run was cancelled between steps by ``cancel_discovery``."""


class NoListingsCollectedError(RuntimeError):
    """Some sources failed and the rest returned no listings matching the filters."""


class NoSourceForCountryError(ValueError):
    """None of the selected boards covers the target country."""


@dataclass(frozen=True)
class DiscoverySettings:
    """Run settings. ``sources`` restricts the boards used; ``scorer`` defaults to the logged model replies."""

    target: TargetLocation = DEFAULT_TARGET
    sources: Sequence[str] | None = None
    feeds: Sequence[Feed] = BOARD_FEEDS
    scorer: Scorer | None = None
    rules: ScoringRules = ScoringRules()
    min_sponsor_score: int = 50
    min_shortlist_score: int = 50
    shortlist_size: int = 10

    def useful_feeds(self) -> list[Feed]:
        """Return the feeds that may include a selected board covering the target country; raise if there are none."""

        def is_eligible(board: str) -> bool:
            return self.target.is_served_by(board) and (
                self.sources is None or board in self.sources
            )

        eligible_feeds = [
            feed
            for feed in self.feeds
            if not feed.boards or any(map(is_eligible, feed.boards))
        ]
        if not eligible_feeds:
            country = country_label(self.target.country)
            raise NoSourceForCountryError(
                f"No compatible sources for selected country: {country}"
            )
        return eligible_feeds


def run_discovery(
    store: Store,
    settings: DiscoverySettings = DiscoverySettings(),
    take_over: bool = False,
    on_step: Callable[[str], object] = lambda step: None,
) -> DataFrame:
    """Import matching listings, score them and all unscored jobs, match sponsors and select a shortlist.

    The run is recorded as ``running`` when it starts. ``on_step`` is called before each step: collecting, importing,
    scoring and matching. The import is committed separately, and the scores are committed with the final run record,
    so a failed or ``Cancelled`` run leaves its unscored jobs for the next run without repeating committed work. A killed
    run remains ``running``; ``take_over`` records it as cancelled and fences it off. Returns the scored jobs.
    """
    run_id = _start_run(store, take_over)

    def begin_step(step: str) -> None:
        _ensure_run_active(store.reopened(), run_id)
        on_step(step)

    try:
        begin_step("collecting")
        filtered_listings, sponsor_register, source_errors = _collect_inputs(
            store, settings
        )
        begin_step("importing")
        unscored_jobs = _import_new_jobs(store, filtered_listings)
        begin_step("scoring")
        scorer = settings.scorer or scoring.make_logged_reply_scorer(
            store.read(APP_LOG)
        )
        scored = materialize(scoring.score_jobs(unscored_jobs, scorer, settings.rules))
        begin_step("matching")
        # Ranks and matches are separate small tables, which avoids rewriting the wide rows before the commit.
        ranked = scoring.with_shortlist_rank(
            scored, settings.shortlist_size, settings.min_shortlist_score
        )
        find_pairs = partial(remembered_pairs, store.reopened())
        matched = sponsors.with_sponsor_match(
            ranked, sponsor_register, settings.min_sponsor_score, find_pairs
        )

        counts = select_columns(
            ranked,
            scored="count(*)",
            selected="count(pick)",
            unscored=f"count_if({scoring.IS_UNSCORED})",
        )
        run_record = with_columns(
            _finish_run(store, counts, status="completed"),
            source_errors=array_of(source_errors),
        )
        store.commit(upsert={JOBS: matched, DISCOVERY_RUNS: run_record})
    except BaseException as error:
        _record_aborted_run(store.reopened(), run_id, error)
        raise
    return matched


def cancel_discovery(store: Store) -> bool:
    """Request cancellation of the active run before its next step. Return False if already requested."""
    store = store.reopened()
    if not (run := store.mark(RUNNING)):
        raise NoActiveRunError("no discovery run is in progress")
    if store.mark(_TO_CANCEL) == run["id"]:
        return False
    store.set_mark(_TO_CANCEL, run["id"])
    store.commit()
    return True


def get_recent_runs(store: Store, limit: int | None = None) -> DataFrame:
    """Return all run records or the latest ``limit``, newest first, including any active run.

    ``run_no`` counts from the first run and ``recency`` from the latest. Counters not yet populated default to 0.
    """
    # An unpartitioned window is safe here because the table has only one row per run.
    orderings = {"run_no": "started_at, id", "recency": "started_at DESC, id DESC"}
    runs = store.read(DISCOVERY_RUNS).fillna(
        0, ["discovered", "scored", "selected", "unscored"]
    )
    ranked = with_columns(
        runs,
        **{
            name: f"row_number() OVER (ORDER BY {order})"
            for name, order in orderings.items()
        },
    )
    return ranked.filter(
        "true" if limit is None else f"recency <= {int(limit)}"
    ).orderBy("recency")


def _collect_inputs(
    store: Store, settings: DiscoverySettings
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the filtered listings, the licensed sponsor register and any source errors."""
    feeds = settings.useful_feeds()
    records = store.read(FEED_RECORDS).filter(
        is_in("feed", [feed.name for feed in feeds])
    )
    tasks = [
        lambda: collect_listings(ensure_parallelism(records), feeds),
        lambda: get_licensed_sponsors(store),
    ]
    collection, sponsor_register = run_concurrently(store.spark, tasks)
    filtered_listings = collection.listings.filter(
        f"{settings.target.verdict()} = 'kept'"
    )
    if settings.sources is not None:
        filtered_listings = filtered_listings.filter(is_in("source", settings.sources))
    if collection.failures and filtered_listings.isEmpty():
        raise NoListingsCollectedError("; ".join(collection.errors))
    return filtered_listings, sponsor_register, collection.errors


def _import_new_jobs(store: Store, filtered_listings: DataFrame) -> DataFrame:
    """Commit new listings as jobs and return all unscored jobs with an ``is_new`` flag."""
    existing = store.read(JOBS)
    imported = materialize(
        JOBS.conform(
            listings.as_new_jobs(
                listings.find_new_listings(filtered_listings, existing)
            )
        )
    )
    store.set_mark(RUNNING, store.mark(RUNNING) | {"discovered": imported.count()})
    store.commit(append={JOBS: imported})
    return with_columns(imported, is_new="true").unionByName(
        with_columns(existing.filter(scoring.IS_UNSCORED), is_new="false")
    )


def _start_run(store: Store, take_over: bool) -> str:
    active_run = store.mark(RUNNING)
    single_row_df = store.spark.sql("SELECT 1")
    if active_run and not take_over:
        raise AlreadyRunningError(
            f"run {active_run['id']} has been running since {active_run['started_at']}"
        )
    if active_run:
        _record_aborted_run(
            store, active_run["id"], Cancelled("Taken over by a later run")
        )
    run = {"id": str(uuid.uuid4()), "started_at": datetime.now(UTC).isoformat()}
    store.set_mark(RUNNING, run)
    store.commit(
        upsert={
            DISCOVERY_RUNS: _with_literal_columns(
                single_row_df, status="running", **run
            )
        }
    )
    return run["id"]


def _ensure_run_active(store: Store, run_id: str) -> None:
    if not _is_running(store, run_id):
        raise ConcurrentModificationError("a later discovery run has taken over")
    if store.mark(_TO_CANCEL) == run_id:
        raise Cancelled("Cancelled by user request")


def _is_running(store: Store, run_id: str) -> bool:
    return (store.mark(RUNNING) or {}).get("id") == run_id


def _record_aborted_run(store: Store, run_id: str, error: BaseException) -> None:
    if _is_running(store, run_id):
        has_failed = isinstance(error, Exception) and not isinstance(error, Cancelled)
        unscored_count = None
        status = "failed" if has_failed else "cancelled"
        # The count is best effort because the jobs table may have caused the failure.
        with suppress(PySparkException, Py4JJavaError):
            unscored_count = store.read(JOBS).filter(scoring.IS_UNSCORED).count()
        run_record = _finish_run(
            store,
            store.spark.sql("SELECT 1"),
            status=status,
            error=str(error),
            unscored=unscored_count,
        )
        store.commit(upsert={DISCOVERY_RUNS: run_record})


def _finish_run(store: Store, single_row_df: DataFrame, **values: Value) -> DataFrame:
    """Mark the active run as finished in the next commit and return its run record."""
    store.set_mark(RUNNING, None)
    return _with_literal_columns(
        single_row_df,
        finished_at=datetime.now(UTC).isoformat(),
        **store.mark(RUNNING),
        **values,
    )


def _with_literal_columns(df: DataFrame, **values: Value) -> DataFrame:
    return with_columns(df, **{name: literal(value) for name, value in values.items()})


def discovery_run(
    spark: SparkSession,
    data_dir: str,
    settings: DiscoverySettings = DiscoverySettings(),
) -> DataFrame:
    """Run discovery and return each scored job with its sponsor match score and shortlist rank."""
    scored = run_discovery(Store.sandbox(spark, data_dir), settings, take_over=True)
    results = with_columns(scored, score="int(suitability_score)")
    return select_columns(
        results,
        "job_url source title employer is_new score status sponsor_match_score pick",
    )
