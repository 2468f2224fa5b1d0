"""The application dashboard and its charts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators import funnel
from hireloom.sources.tables import JOBS, STAGE_EVENTS

# Use a fixed end date rather than today so that reports are reproducible.
END_DAY = date(2025, 6, 30)


@dataclass(frozen=True)
class Dashboard:
    """Panels built from one ``funnel.applications`` DataFrame; materialize it first when computing several."""

    applications: DataFrame
    end_day: date = END_DAY
    time_zone: str = "UTC"

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        end_day: date = END_DAY,
        time_zone: str = "UTC",
    ) -> Dashboard:
        applications = funnel.applications(
            JOBS.read(spark, data_dir), STAGE_EVENTS.read(spark, data_dir)
        )
        return cls(applications, end_day, time_zone)

    def overview(self, windows: Sequence[int] = (7, 14, 30, 90)) -> DataFrame:
        return funnel.overview(self.applications, self.end_day, windows, self.time_zone)

    def funnel(self) -> DataFrame:
        return funnel.funnel(self.applications)

    def daily(self, days: int = 30) -> DataFrame:
        return funnel.daily_conversion(
            self.applications, self.end_day, days, self.time_zone
        )

    def by_source(self) -> DataFrame:
        return funnel.response_by_board(self.applications)


def overview_dashboard(
    spark: SparkSession, data_dir: str, end_day: date = END_DAY, time_zone: str = "UTC"
) -> DataFrame:
    """Compute overall conversion, volume and trend for the last 7, 14, 30 and 90 days."""
    return Dashboard.over(spark, data_dir, end_day, time_zone).overview()


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications that reached screening, interview and offer, and those that were rejected."""
    return Dashboard.over(spark, data_dir).funnel()


def conversion_daily(
    spark: SparkSession,
    data_dir: str,
    end_day: date = END_DAY,
    days: int = 30,
    time_zone: str = "UTC",
) -> DataFrame:
    """Compute daily application counts and the rolling seven-day conversion rate, filling in missing dates."""
    return Dashboard.over(spark, data_dir, end_day, time_zone).daily(days)


def response_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare job boards by the positive response rate of their applications."""
    return Dashboard.over(spark, data_dir).by_source()
