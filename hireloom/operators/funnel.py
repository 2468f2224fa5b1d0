"""Application metrics: funnel counts, conversion over time, and response rates by job board and click count.

Every report is a small aggregate of ``applications``, which reads the stage log once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from hireloom.functions.numbers import percent_or_zero
from hireloom.functions.sql import (
    array_of,
    with_columns,
    case_when,
    literal,
    to_aliased_columns,
    is_in,
    select_columns,
)
from hireloom.functions.times import to_local_date, parse_timestamp
from hireloom.operators.stage_log import metadata_text
from hireloom.vocabulary import (
    APPLICATION_STATUSES,
    INTERVIEW_STAGES,
    RESPONSE_STAGES,
    SCREENING_STAGES,
)

# Event predicate for each funnel step. Steps are independent: an offer does not imply an interview.
_FUNNEL_STEPS = {
    "screening": is_in("to_stage", SCREENING_STAGES),
    "interview": is_in("to_stage", INTERVIEW_STAGES),
    "offer": "to_stage = 'offer'",
    "rejected": f"outcome = 'rejected' OR {metadata_text('metadata', 'reasonCode')} = 'rejected'",
}
# Minimum click count for each bucket.
CLICK_BUCKETS = {"51_plus": 51, "21_50": 21, "6_20": 6, "2_5": 2, "1": 1, "0": 0}
_TREND_TOLERANCE_PERCENT = 5


def applications(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per job applied to, with a flag for each funnel step and for a positive response."""
    flag_conditions = {"responded": is_in("to_stage", RESPONSE_STAGES), **_FUNNEL_STEPS}
    job_flags = with_columns(events, job_id="application_id").groupBy("job_id")
    job_flags = job_flags.agg(
        *to_aliased_columns(
            **{
                flag: f"bool_or({condition})"
                for flag, condition in flag_conditions.items()
            }
        )
    )
    applied_jobs = jobs.filter(
        f"{is_in('status', APPLICATION_STATUSES)} AND applied_at != ''"
    )
    joined = select_columns(applied_jobs, "source applied_at", job_id="id").join(
        job_flags, "job_id", "left"
    )
    return with_columns(joined, **{flag: f"{flag} IS TRUE" for flag in flag_conditions})


def funnel(applied_jobs: DataFrame) -> DataFrame:
    """Count the applications that reached each funnel step, including steps with a zero count."""
    count_exprs = {"applied": "count(*)"} | {
        step: f"count_if({step})" for step in _FUNNEL_STEPS
    }
    return select_columns(applied_jobs, **count_exprs).unpivot(
        [], list(count_exprs), "step", "applications"
    )


def _count_conversions_by_age(
    applied_jobs: DataFrame, end_date: date, time_zone: str
) -> DataFrame:
    """Count applications and conversions by days before ``end_date``; the age is null for unparseable timestamps."""
    age_expr = f"datediff({literal(end_date)}, {to_local_date(parse_timestamp('applied_at'), time_zone)})"
    return (
        with_columns(applied_jobs, age=age_expr)
        .groupBy("age")
        .agg(*to_aliased_columns(applied="count(*)", converted="count_if(responded)"))
    )


def daily_conversion(
    applied_jobs: DataFrame,
    end_date: date,
    days: int,
    time_zone: str,
    rolling_days: int = 7,
) -> DataFrame:
    """Return the application count and conversion rate over ``rolling_days`` for each of the ``days`` up to ``end_date``.

    Applications before the first day are excluded, so the first rolling windows are partial.
    """
    daily_counts = _count_conversions_by_age(applied_jobs, end_date, time_zone).filter(
        f"age BETWEEN 0 AND {days - 1}"
    )
    window_rows = daily_counts.selectExpr(
        "*", f"explode(sequence(age, age - {rolling_days - 1})) AS shown_age"
    )
    rolling_totals = window_rows.groupBy("shown_age").agg(
        *to_aliased_columns(
            applications="sum(applied) FILTER (WHERE age = shown_age)",
            rolling_applied="sum(applied)",
            rolling_converted="sum(converted)",
        )
    )
    calendar = applied_jobs.sparkSession.range(0, days, numPartitions=1).selectExpr(
        "int(id) AS shown_age"
    )
    series = with_columns(
        calendar.join(rolling_totals, "shown_age", "left").fillna(0),
        day=f"date_sub({literal(end_date)}, shown_age)",
    )
    return select_columns(
        series,
        "day applications rolling_applied rolling_converted",
        conversion_rate=percent_or_zero("rolling_converted", "rolling_applied"),
    )


def overview(
    applied_jobs: DataFrame, end_date: date, window_days: Sequence[int], time_zone: str
) -> DataFrame:
    """Return the overall conversion rate with each period's application volume and first-to-second-half trend."""
    period_structs = ", ".join(
        f"""named_struct('window_days', {days},
            'in_window', coalesce(sum(applied) FILTER (WHERE age BETWEEN 0 AND {days - 1}), 0),
            'earlier', coalesce(sum(applied) FILTER (WHERE age BETWEEN {days - days // 2} AND {days - 1}), 0))"""
        for days in window_days
    )
    totals = select_columns(
        _count_conversions_by_age(applied_jobs, end_date, time_zone),
        applications="coalesce(sum(applied), 0)",
        converted="coalesce(sum(converted), 0)",
        periods=f"array({period_structs})",
    )
    # Scale both daily averages by the product of the half-period lengths so that they remain integers.
    scaled_averages = with_columns(
        totals.selectExpr("applications", "converted", "inline(periods)"),
        before="earlier * (window_days - window_days DIV 2)",
        after="(in_window - earlier) * (window_days DIV 2)",
    )
    trend_conditions = {
        "up": f"coalesce(trend_pct > {_TREND_TOLERANCE_PERCENT}, in_window > 0)",
        "down": f"trend_pct < -{_TREND_TOLERANCE_PERCENT}",
    }
    metrics = with_columns(
        scaled_averages,
        conversion_rate=percent_or_zero("converted", "applications"),
        per_day="in_window / window_days",
        trend_pct="try_divide(100D * (after - before), before)",
    )
    return select_columns(
        metrics,
        "window_days applications converted conversion_rate in_window per_day trend_pct",
        trend=case_when(trend_conditions, "neutral"),
    )


def response_by_board(applied_jobs: DataFrame, min_applications: int = 5) -> DataFrame:
    """Rank job boards by response rate. Boards below ``min_applications`` are unranked but count in ``overall_rate``.

    The unpartitioned windows process only one row per board.
    """
    board_counts = applied_jobs.groupBy("source").agg(
        *to_aliased_columns(applied="count(*)", responded="count_if(responded)")
    )
    board_rates = with_columns(
        board_counts,
        response_rate=percent_or_zero("responded", "applied"),
        is_shown=f"applied >= {int(min_applications)}",
    )
    return with_columns(
        board_rates,
        rank="if(is_shown, row_number() OVER (ORDER BY is_shown DESC, response_rate DESC, applied DESC, source), NULL)",
        overall_rate=percent_or_zero("sum(responded) OVER ()", "sum(applied) OVER ()"),
    )


def response_by_clicks(applied_jobs: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute response rates, bucketing applications by human clicks on their links. Empty buckets are included."""
    human_click_counts = (
        clicks.filter("NOT is_likely_bot")
        .groupBy("job_id")
        .agg(*to_aliased_columns(human_clicks="count(*)"))
    )
    bucket_expr = case_when(
        {
            name: f"human_clicks >= {min_clicks}"
            for name, min_clicks in CLICK_BUCKETS.items()
        },
        "0",
    )
    bucketed = select_columns(
        applied_jobs.join(human_click_counts, "job_id", "left"),
        "responded human_clicks",
        bucket=bucket_expr,
    )
    default_buckets = applied_jobs.sparkSession.sql(
        f"SELECT NULL, NULL, explode({array_of(CLICK_BUCKETS)})"
    )
    agg_exprs = to_aliased_columns(
        applications="count(responded)",
        responded="count_if(responded)",
        human_clicks="coalesce(sum(human_clicks), 0)",
        response_rate=percent_or_zero("count_if(responded)", "count(responded)"),
    )
    return bucketed.union(default_buckets).groupBy("bucket").agg(*agg_exprs)
