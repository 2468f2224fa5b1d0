"""List, score, update and purge stored jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hireloom.functions.sql import (
    with_columns,
    literal,
    to_aliased_columns,
    select_columns,
)
from hireloom.operators import job_lists, job_text, job_updates, scoring
from hireloom.operators.grouping import has_large_group, with_row_number
from hireloom.operators.job_updates import PATCH_FIELDS, PatchFields
from hireloom.operators.scoring import Scorer, ScoringRules
from hireloom.plans.clicks import CLICKS
from hireloom.plans.ledger import ledger, get_unprocessed_requests
from hireloom.plans.resumes import FOUND_LINKS, RETIRED_TOKENS, TRACKED_RESUMES
from hireloom.session import materialize, ensure_parallelism
from hireloom.sources.layout import Layout
from hireloom.sources.partitions import read_pruned_by_keys
from hireloom.sources.store import Store
from hireloom.sources.tables import (
    APP_LOG,
    CHAT_MESSAGES,
    CRAWL_PAGES,
    INBOX_MESSAGES,
    JOBS,
    LINK_HITS,
    STAGE_EVENTS,
    TRACER_LINKS,
    Table,
)
from hireloom.vocabulary import APPLICATION_STATUSES

# URLs of deleted jobs, which the listing stream's state still treats as stored.
PURGED_URLS = Table("purged_job_urls", "job_url STRING", layout=Layout(("job_url",)))
PATCH_REQUESTS = ledger("job_patch_requests")
ACTION_REQUESTS = ledger("job_action_requests")
ACTION_SUMMARIES = Table(
    "job_action_summaries",
    "seq BIGINT, action STRING, requested BIGINT, succeeded BIGINT, failed BIGINT",
)


def score_unscored_jobs(
    store: Store, scorer: Scorer | None = None, rules: ScoringRules = ScoringRules()
) -> DataFrame:
    """Upsert the score, reason and status of each unscored discovered job and return the scored jobs.

    The default scorer reads model replies from the application log.
    """
    scorer = scorer or scoring.make_logged_reply_scorer(store.read(APP_LOG))
    scored = materialize(
        scoring.score_jobs(store.read(JOBS).filter(scoring.IS_UNSCORED), scorer, rules)
    )
    store.commit(upsert={JOBS: scored})
    return scored


def merge_patches(
    store: Store, log: DataFrame, patchable: PatchFields = PATCH_FIELDS
) -> DataFrame:
    """Apply unprocessed ``job_patch`` requests and return the patched jobs. Only the target jobs are read."""
    validated = new_patches(store, log, patchable)
    patched = materialize(
        job_updates.apply_patches(
            read_pruned_by_keys(store, JOBS, validated, id="target_id"),
            validated,
            patchable,
        )
    )
    store.commit(upsert={JOBS: patched}, append={PATCH_REQUESTS: validated})
    return patched


def new_patches(
    store: Store, log: DataFrame, patchable: PatchFields = PATCH_FIELDS
) -> DataFrame:
    """Validate unprocessed ``job_patch`` requests and return them with their verdicts."""
    pending = get_unprocessed_requests(store, PATCH_REQUESTS, log, "job_patch")
    return materialize(
        job_updates.check_patches(
            pending,
            read_pruned_by_keys(store, JOBS, pending, id="target_id"),
            patchable,
        )
    )


def new_actions(store: Store, log: DataFrame) -> DataFrame:
    """Validate unprocessed ``job_action`` requests and return them with their verdicts."""
    return materialize(
        job_updates.check_actions(
            get_unprocessed_requests(store, ACTION_REQUESTS, log, "job_action")
        )
    )


def run_bulk_actions(store: Store, log: DataFrame) -> DataFrame:
    """Apply unprocessed ``job_action`` requests, record a summary of each, and return the per-job results."""
    validated = new_actions(store, log)
    jobs = read_pruned_by_keys(
        store, JOBS, validated.filter("verdict = 'ok'"), id="explode(job_ids)"
    )
    results = materialize(job_updates.compute_action_results(validated, jobs))
    store.commit(
        upsert={JOBS: job_updates.apply_actions(jobs, results)},
        append={
            ACTION_REQUESTS: validated,
            ACTION_SUMMARIES: job_updates.summarize_actions(results),
        },
    )
    return results


def purge_jobs(
    store: Store, status: str | None = "expired", below_score: float | None = 30
) -> DataFrame:
    """Delete jobs by status or score, cascade to their events, links, hits and chats, and unlink their emails.

    Also deletes their stored clicks and tracked resumes, retires their link tokens, and records their URLs as
    purged. All changes are made in a single commit. Returns row counts for the six input tables.
    """
    tables = (
        JOBS,
        STAGE_EVENTS,
        TRACER_LINKS,
        LINK_HITS,
        CHAT_MESSAGES,
        INBOX_MESSAGES,
    )
    before = {table: store.read(table) for table in tables}
    is_purged = job_updates.purge_condition(status, below_score)
    purged = before[JOBS].filter(is_purged)
    job_ids = purged.selectExpr("id AS job_id")
    tokens = before[TRACER_LINKS].join(job_ids, "job_id", "left_semi").select("token")
    retained = {
        JOBS: before[JOBS].filter(f"NOT ({is_purged})"),
        STAGE_EVENTS: job_updates.cascade_delete(
            before[STAGE_EVENTS], "application_id", job_ids
        ),
        TRACER_LINKS: job_updates.cascade_delete(
            before[TRACER_LINKS], "job_id", job_ids
        ),
        LINK_HITS: job_updates.cascade_delete(before[LINK_HITS], "token", tokens),
        CHAT_MESSAGES: job_updates.cascade_delete(
            before[CHAT_MESSAGES], "job_id", job_ids
        ),
        INBOX_MESSAGES: job_updates.nullify_references(
            before[INBOX_MESSAGES], "matched_job_id", job_ids
        ),
    }
    for table in filter(store.holds, (CLICKS, TRACKED_RESUMES, FOUND_LINKS)):
        retained[table] = job_updates.cascade_delete(
            store.read(table), "job_id", job_ids
        )
    store.commit(replace=retained, append={RETIRED_TOKENS: tokens, PURGED_URLS: purged})
    return _build_purge_report(before, {table: store.read(table) for table in tables})


def _build_purge_report(
    before: dict[Table, DataFrame], after: dict[Table, DataFrame]
) -> DataFrame:
    tagged_dfs = [
        select_columns(
            df,
            table_name=literal(table.name),
            is_after=literal(snapshot is after),
            is_linked=(
                "matched_job_id IS NOT NULL" if table is INBOX_MESSAGES else "false"
            ),
        )
        for snapshot in (before, after)
        for table, df in snapshot.items()
    ]
    count_exprs = to_aliased_columns(
        rows_before="count_if(NOT is_after)",
        rows_deleted="count_if(NOT is_after) - count_if(is_after)",
        rows_unlinked="count_if(is_linked AND NOT is_after) - count_if(is_linked AND is_after)",
        rows_after="count_if(is_after)",
    )
    values_sql = ", ".join(f"({literal(table.name)}, NULL, NULL)" for table in before)
    placeholders = before[JOBS].sparkSession.sql(
        f"VALUES {values_sql} AS blanks(table_name, is_after, is_linked)"
    )
    return (
        reduce(DataFrame.union, [*tagged_dfs, placeholders])
        .groupBy("table_name")
        .agg(*count_exprs)
    )


def score_new_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unscored discovered jobs, penalise missing salaries and skip low-scoring jobs."""
    scored = score_unscored_jobs(Store.sandbox(spark, data_dir))
    return scored.selectExpr(
        "id AS job_id",
        "method",
        "penalised",
        "int(suitability_score) AS score",
        "status",
    )


def job_patch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final values of each job that received a valid patch."""
    patched = merge_patches(
        Store.sandbox(spark, data_dir), APP_LOG.read(spark, data_dir)
    )
    return select_columns(
        with_columns(patched, job_id="id"),
        "job_id patches title location salary status suitability_score processed_at applied_at updated_at",
    )


def job_bulk_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-job results of each bulk skip, move-to-ready and rescore request."""
    return run_bulk_actions(
        Store.sandbox(spark, data_dir), APP_LOG.read(spark, data_dir)
    ).drop("logged_at")


def job_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-table impact of purging expired jobs and jobs scored below 30."""
    return purge_jobs(Store.sandbox(spark, data_dir))


def job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of jobs per status and per list tab."""
    return job_lists.count_by_status_and_tab(JOBS.read(spark, data_dir))


def job_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label, display order and job count of each board that has jobs."""
    return job_lists.get_boards_in_use(JOBS.read(spark, data_dir))


def salary_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each job's salary bounds from its numeric amounts, falling back to its salary text."""
    with_bounds = job_lists.with_salary_bounds(JOBS.read(spark, data_dir))
    return with_bounds.selectExpr("id AS job_id", "salary_min", "salary_max", "basis")


def job_list(
    spark: SparkSession, data_dir: str, view: job_lists.ListView = job_lists.ListView()
) -> DataFrame:
    """Return job summary columns, filtered and sorted by ``view``. Defaults to all open jobs, newest first."""
    return job_lists.list_jobs(JOBS.read(spark, data_dir), view)


def job_lookup(
    spark: SparkSession,
    data_dir: str,
    ids: DataFrame | Sequence[str] | None = None,
    urls: DataFrame | Sequence[str] | None = None,
    statuses: DataFrame | Sequence[str] = APPLICATION_STATUSES,
) -> DataFrame:
    """Look up jobs, including closed ones, by ID, URL and status, and return the matches and unmatched keys.

    Keys are lists or single-column DataFrames of any size. IDs default to jobs linked to emails, and URLs to the saved
    job pages. Each key type is pushed down into its own scan, which is skipped if there are no keys of that type.
    """
    store = Store.view(spark, data_dir)
    if ids is None:
        ids = store.read(INBOX_MESSAGES).select("matched_job_id")
    if urls is None:
        urls = store.read(CRAWL_PAGES).filter("kind = 'detail'").select("url")

    def to_key_df(column: str, values: DataFrame | Sequence[str]) -> DataFrame:
        if not isinstance(values, DataFrame):
            values = spark.createDataFrame(
                pa.table({column: pa.array(values, pa.string())})
            )
        return select_columns(
            values.toDF(column), **{column: f"string({column})"}
        ).dropna()

    def tag_and_union(dfs_by_column: dict[str, DataFrame]) -> DataFrame:
        key_types = {"id": "'id'", "job_url": "'url'", "status": "'status'"}
        tagged_dfs = [
            with_columns(df, lookup_by=key_types[column], lookup_key=column)
            for column, df in dfs_by_column.items()
        ]
        return reduce(DataFrame.union, tagged_dfs)

    keys = {
        column: to_key_df(column, values)
        for column, values in (("id", ids), ("job_url", urls), ("status", statuses))
    }
    matches = {
        column: store.read_matching(JOBS, keys[column], [column])
        for column in ("id", "job_url")
    }
    # Status is mutable, so filter on it only after updates have superseded older row versions.
    matches["status"] = JOBS.layout.matching(keys["status"], ["status"]).rows(
        store.read(JOBS)
    )
    lookup_keys = tag_and_union(keys).select("lookup_by", "lookup_key")
    return job_lists.rank_lookup_results(
        lookup_keys,
        tag_and_union(matches),
        split=has_large_group(matches["status"], ["status"]),
    )


def job_list_by_salary(
    spark: SparkSession,
    data_dir: str,
    tab: str = "discovered",
    mode: str = "between",
    minimum: float | None = 40000,
    maximum: float | None = 60000,
    descending: bool = True,
) -> DataFrame:
    """Return the jobs in a tab whose salary overlaps the requested range, ranked by salary."""
    view = job_lists.ListView(
        tab, salary=(mode, minimum, maximum), sort="salary", descending=descending
    )
    return select_columns(
        job_list(spark, data_dir, view),
        "job_id title employer status salary_min salary_max rank",
    )


def job_list_by_text(
    spark: SparkSession,
    data_dir: str,
    query: str = "engineer",
    source: str | None = "linkedin",
    tab: str = "all",
) -> DataFrame:
    """Return a board's open jobs that match ``query``, ranked by title, employer, score and discovery time."""
    jobs = JOBS.read(spark, data_dir).filter(job_lists.in_tab(tab))
    if source is not None:
        jobs = jobs.filter(f"source = {literal(source)}")
    return job_lists.with_sort_ranks(jobs.filter(job_lists.matches_query(query)))


def job_search_ranked(
    spark: SparkSession,
    data_dir: str,
    phrases: Sequence[str] = ("backend", "norvenwick", "quilondorsystemsltd"),
) -> DataFrame:
    """Rank jobs by fuzzy match against the search phrases, grouped by workflow status."""
    return job_lists.search(ensure_parallelism(JOBS.read(spark, data_dir)), phrases)


def job_work_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs awaiting scoring, the next ten to process and the top ten."""
    return job_lists.build_work_queues(JOBS.read(spark, data_dir))


def open_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each application's open tasks by due date."""
    return job_lists.rank_open_tasks(JOBS.read(spark, data_dir))


def job_keyword_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's distinct skill terms and a quoted search phrase for researching the employer."""
    with_terms = job_text.with_skill_terms(JOBS.read(spark, data_dir))
    return with_terms.selectExpr("id AS job_id", "terms", "keywords", "search_phrase")


def job_research_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build web search queries for people, code and pages related to each job."""
    return job_text.build_research_queries(JOBS.read(spark, data_dir))


def job_skill_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's stored tailored skills as named keyword groups."""
    return job_text.skill_groups(JOBS.read(spark, data_dir))


def description_display_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each job description as plain text for display."""
    return job_text.format_descriptions(JOBS.read(spark, data_dir))


def keyword_score_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all jobs by keyword score only."""
    scored = scoring.with_keyword_score(JOBS.read(spark, data_dir))
    scores = materialize(
        scored.selectExpr(
            "id AS job_id", "good_hits", "bad_hits", "keyword_score AS score"
        )
    )
    return with_row_number(scores, [], ["score DESC", "job_id"])


def score_reply_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover scores and reasons from model replies that are malformed or wrapped in code fences or prose."""
    return scoring.repair_replies(APP_LOG.read(spark, data_dir))
