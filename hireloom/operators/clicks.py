"""Clicks on the short links in resumes: anonymising raw hits and reporting on them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hireloom.functions import visitors
from hireloom.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    literal,
    to_aliased_columns,
    select_columns,
)
from hireloom.functions.text import non_blank, trim_whitespace
from hireloom.functions.times import parse_timestamp, to_utc_date
from hireloom.functions.urls import extract_host, is_web_url
from hireloom.operators.grouping import (
    join_null_safe,
    has_large_group,
    with_row_number,
    top_per_group,
)
from hireloom.session import materialize

DAY = to_utc_date("clicked_at")
_VISITOR_HASH = "nullif(xxhash64(fingerprint), xxhash64(NULL))"
_COUNTS = {
    "click_count": "count(*)",
    "bot_clicks": "count_if(is_likely_bot)",
    "human_clicks": "count_if(NOT is_likely_bot)",
}
_LINK_COUNTS = ["click_count", "unique_opens", "bot_clicks", "human_clicks"]


def resolve_clicks(
    hits: DataFrame, links: DataFrame, point_in_time: bool = False
) -> DataFrame:
    """Return one anonymised click per hit on an active link to a web URL.

    Raw IPs, user agents and referrers are dropped. The ``fingerprint`` hashes the network prefix and user
    agent, and rotates every UTC day to prevent long-term tracking. With ``point_in_time``, an
    inactive link keeps the hits from before its ``updated_at``, which is when it was deactivated.
    """
    eligible_links = links.filter(is_web_url("destination_url")).filter(
        "true" if point_in_time else "is_active"
    )
    deactivated_at = f"unix_millis({parse_timestamp('updated_at')}) / 1000BD"
    link_lookup = select_columns(
        eligible_links, "token job_id is_active", link_id="id", off_at=deactivated_at
    )
    valid_hits = hits.join(link_lookup, "token").filter(
        "is_active OR clicked_at < off_at" if point_in_time else "true"
    )
    normalised = with_columns(
        valid_hits,
        agent="lower(user_agent)",
        address=visitors.strip_ipv4_mapped_prefix(trim_whitespace("ip")),
    )
    with_bot_flag = with_columns_no_pushdown(
        normalised, is_bot=f"{visitors.is_bot('agent')} IS TRUE"
    )
    enriched = with_columns(
        with_bot_flag,
        prefix=visitors.network_prefix("address"),
        software=non_blank("agent"),
    )
    fingerprint_input = f"concat_ws('|', coalesce(prefix, 'na'), coalesce(software, 'na'), string({DAY}))"
    return select_columns(
        enriched,
        "link_id job_id clicked_at request_id",
        is_likely_bot="is_bot",
        device_type=visitors.classified("agent", visitors.DEVICES),
        ua_family=f"if(is_bot, 'bot', {visitors.classified('agent', visitors.BROWSERS)})",
        os_family=visitors.classified("agent", visitors.OPERATING_SYSTEMS),
        referrer_host=extract_host("referrer"),
        ip_hash="sha2(prefix, 256)",
        fingerprint=f"if(coalesce(prefix, software) IS NOT NULL, sha2({fingerprint_input}, 256), NULL)",
    )


@dataclass(frozen=True)
class ClickFilter:
    """Filter clicks by an inclusive time range in epoch seconds and a job ID. All fields are optional."""

    start: int | None = None
    end: int | None = None
    job_id: str | None = None

    def __post_init__(self) -> None:
        if self.start is not None and self.end is not None and self.end < self.start:
            raise ValueError("the time range ends before it starts")

    def apply(self, clicks: DataFrame) -> DataFrame:
        job_id = (self.job_id or "").strip() or None
        filters = {
            "clicked_at >=": self.start,
            "clicked_at <=": self.end,
            "job_id =": job_id,
        }
        conditions = [
            f"{comparison} {literal(value)}"
            for comparison, value in filters.items()
            if value is not None
        ]
        return clicks.filter(" AND ".join(conditions) or "true")


def _scope_map_with_total(scope_col: str) -> str:
    """Build a SQL map from a row's scope to its item, adding a grand total entry for daily rows."""
    return f"if({scope_col} = 'day', map('day', item, 'total', 'all'), map({scope_col}, item))"


def _aggregate_report_metrics(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks, distinct visitors and last click time per day, job and link, separately for bots and humans.

    Clicks are pre-aggregated into *visits*, one per visitor and link. A fingerprint determines both its day and its
    bot flag, so flagging its first visit overall and per job turns every distinct count into a plain sum.
    """
    visitor_key = "coalesce(unhex(fingerprint), binary(link_id))"
    keyed_clicks = with_columns(
        clicks, day=DAY, visitor=visitor_key, is_known="fingerprint IS NOT NULL"
    )
    visits = keyed_clicks.groupBy(
        "visitor", "day", "is_known", "is_likely_bot", "job_id", "link_id"
    ).agg(*to_aliased_columns(clicks="count(*)", last_click="max(clicked_at)"))
    with_previous_job = with_columns(
        visits,
        before="lag(struct(job_id)) OVER (PARTITION BY visitor, day ORDER BY job_id, link_id)",
    )
    section_visits = with_previous_job.selectExpr(
        "*",
        """stack(3, 'link', link_id, true, 'job', job_id, NOT before <=> struct(job_id),
                    'day', string(day), before IS NULL) AS (section, item, is_first)""",
    )
    return (
        section_visits.withColumnRenamed("job_id", "reached")
        .groupBy("section", "item", "reached", "is_likely_bot")
        .agg(
            *to_aliased_columns(
                clicks="sum(clicks)",
                opens="count_if(is_known AND is_first)",
                last_click="max(last_click)",
            )
        )
    )


def build_click_report(
    clicks: DataFrame, jobs: DataFrame, limit: int = 20
) -> DataFrame:
    """Compute totals, the daily series and the top jobs and links, with and without bots, in one pass over the clicks."""
    if not 1 <= limit <= 500:
        raise ValueError("the limit must lie between 1 and 500")
    metrics = _aggregate_report_metrics(clicks).selectExpr(
        "* EXCEPT (section, item)",
        "explode(if(is_likely_bot, array(true), array(true, false))) AS include_bots",
        f"explode({_scope_map_with_total('section')}) AS (section, item)",
    )
    default_totals = clicks.sparkSession.sql(
        "SELECT explode(array(true, false)) AS include_bots, 'total' AS section, 'all' AS item"
    )
    report_rows = materialize(
        metrics.unionByName(default_totals, allowMissingColumns=True)
        .groupBy("include_bots", "section", "item")
        .agg(
            *to_aliased_columns(
                click_count="coalesce(sum(clicks), 0)",
                unique_opens="coalesce(sum(opens), 0)",
                bot_clicks="coalesce(sum(if(is_likely_bot, clicks, 0)), 0)",
                human_clicks="coalesce(sum(if(is_likely_bot, 0, clicks)), 0)",
                jobs_reached="count(DISTINCT reached)",
                last_clicked_at="max(last_click)",
                id="min(reached)",
            )
        )
    )
    with_job_details = report_rows.filter("section IN ('job', 'link')").join(
        select_columns(jobs, "id title employer"), "id"
    )
    click_order = ["click_count DESC", "last_clicked_at DESC", "item"]
    top_items = top_per_group(
        with_job_details, ["include_bots", "section"], click_order, limit
    )
    return select_columns(
        top_items.unionByName(
            report_rows.filter("section IN ('total', 'day')"), allowMissingColumns=True
        ),
        "include_bots section item rank title employer",
        *_LINK_COUNTS,
        "jobs_reached last_clicked_at",
    )


def count_daily_link_clicks(
    clicks: DataFrame, links: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Count clicks per link and UTC day, adding the link's job, employer and current active status."""
    daily_counts = (
        with_columns(clicks, day=DAY)
        .groupBy("link_id", "day")
        .agg(
            *to_aliased_columns(
                **_COUNTS,
                unique_opens="count(DISTINCT unhex(fingerprint))",
                last_clicked_at="max(clicked_at)",
            )
        )
    )
    with_link_details = daily_counts.join(
        select_columns(links, "job_id is_active", link_id="id"), "link_id"
    )
    with_employer = join_null_safe(
        with_link_details, select_columns(jobs, "employer", job_id="id"), ["job_id"]
    )
    return select_columns(
        with_employer,
        "link_id day job_id employer is_active",
        *_LINK_COUNTS,
        "last_clicked_at",
    )


def count_clicks_by_audience(clicks: DataFrame) -> DataFrame:
    """Count clicks per combination of device, browser, operating system and referrer host."""
    return clicks.groupBy("device_type", "ua_family", "os_family", "referrer_host").agg(
        *to_aliased_columns(click_count="count(*)")
    )


def with_link_activity(links: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add click counts and last click time to each link, renaming ``id`` to ``link_id``. Counts default to zero."""
    activity = clicks.groupBy("link_id").agg(
        *to_aliased_columns(
            **_COUNTS,
            unique_opens="count(DISTINCT unhex(fingerprint))",
            last_clicked_at="max(clicked_at)",
        )
    )
    return (
        links.withColumnRenamed("id", "link_id")
        .join(activity, "link_id", "left")
        .fillna(0, _LINK_COUNTS)
    )


def rank_link_activity(links: DataFrame, clicks: DataFrame) -> DataFrame:
    """Rank ``with_link_activity`` rows within each job by clicks (``rank``) and last click time (``recent_rank``)."""
    click_order = [
        "click_count DESC",
        "last_clicked_at DESC",
        "updated_at DESC",
        "link_id",
    ]
    unclicked_url = "if(click_count = 0, destination_url, NULL)"
    recency_order = [
        "last_clicked_at DESC",
        "unique_opens DESC",
        "human_clicks DESC",
        unclicked_url,
        "link_id",
    ]
    split = has_large_group(links, ["job_id"])
    ranked = with_row_number(
        with_link_activity(links, clicks), ["job_id"], click_order, "rank", split
    )
    ranked = with_row_number(ranked, ["job_id"], recency_order, "recent_rank", split)
    rank_exprs = {"rank": "int(rank)", "recent_rank": "int(recent_rank)"}
    return select_columns(
        ranked, "link_id job_id token", *_LINK_COUNTS, "last_clicked_at", **rank_exprs
    )


def sum_activity_by_job(link_activity: DataFrame, jobs: DataFrame) -> DataFrame:
    """Sum the output of ``with_link_activity`` per job. A visitor who opens two links counts as two opens."""
    sum_exprs = {metric: f"sum({metric})" for metric in _LINK_COUNTS}
    totals = link_activity.groupBy("job_id").agg(
        *to_aliased_columns(
            links="count(*)", **sum_exprs, last_clicked_at="max(last_clicked_at)"
        )
    )
    return select_columns(jobs, "title employer", job_id="id").join(totals, "job_id")


def estimate_unique_opens(clicks: DataFrame) -> DataFrame:
    """Count clicks and estimate distinct visitors per job, per day and overall. Only HLL sketches are shuffled."""
    scope_expr = f"stack(2, 'job', job_id, 'day', string({DAY})) AS (scope, item)"
    scoped_clicks = with_columns(clicks, visitor=_VISITOR_HASH).selectExpr(
        scope_expr, "visitor"
    )
    sketches = scoped_clicks.groupBy("item", "scope").agg(
        *to_aliased_columns(clicks="count(*)", visitors=_hll_sketch("visitor"))
    )
    with_total = sketches.selectExpr(
        f"explode({_scope_map_with_total('scope')}) AS (scope, item)",
        "clicks",
        "visitors",
    )
    default_total = clicks.sparkSession.sql("SELECT 'total', 'all', 0, NULL")
    agg_exprs = to_aliased_columns(
        click_count="sum(clicks)",
        unique_opens="hll_sketch_estimate(hll_union_agg(visitors))",
    )
    return with_total.union(default_total).groupBy("scope", "item").agg(*agg_exprs)


def add_to_daily_totals(daily_totals: DataFrame, clicks: DataFrame) -> DataFrame:
    """Merge new clicks into ``daily_totals``, whose ``visitors`` column holds mergeable HLL sketches."""
    increments = (
        with_columns(clicks, day=DAY)
        .groupBy("day")
        .agg(*to_aliased_columns(**_COUNTS, visitors=_hll_sketch(_VISITOR_HASH)))
    )
    agg_exprs = to_aliased_columns(
        **{metric: f"sum({metric})" for metric in _COUNTS},
        visitors="hll_union_agg(visitors)",
    )
    merged_totals = (
        increments.unionByName(daily_totals.drop("unique_opens"))
        .groupBy("day")
        .agg(*agg_exprs)
    )
    return with_columns(merged_totals, unique_opens="hll_sketch_estimate(visitors)")


def _hll_sketch(visitor_expr: str) -> str:
    """Build a HyperLogLog aggregate with 2^14 registers: 0.8% standard error, at most 16 KB, exact for small sets."""
    return f"hll_sketch_agg({visitor_expr}, 14)"
