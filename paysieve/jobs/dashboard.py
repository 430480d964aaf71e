"""Materialized panels for the fraud dashboard."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.clock import to_utc
from paysieve.operators import reports
from paysieve.session import run_concurrently
from paysieve.sources.versions import VersionStore

DEFAULT_RANGE = timedelta(minutes=30)
HEADLINE_PANEL = "headline_figures"


class Dashboard:
    """Dashboard panels stored under `path`. A refresh replaces them atomically, so readers never see mixed versions."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._refreshes = VersionStore(spark, path)

    def refresh(
        self,
        alerts: DataFrame,
        accepted: DataFrame,
        as_of: datetime | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
        read_alerts_since: Callable[[datetime], DataFrame] | None = None,
    ) -> None:
        """Compute and write every panel for the same `as_of` time, which defaults to now.

        The charts cover `start` to `end`, by default the 30 minutes up to `as_of`.

        Args:
            read_alerts_since: Reads alerts from a given timestamp onward, for tables that can prune older partitions.
        """
        as_of = to_utc(as_of or datetime.now(UTC))
        end = end or as_of
        start = to_utc(start or end - DEFAULT_RANGE)
        recent_alerts = (
            read_alerts_since(min(start, as_of - timedelta(hours=1)))
            if read_alerts_since
            else alerts
        )
        # Each panel scans only a few columns or a short time range, which is cheaper than caching the whole table.
        panels = {
            HEADLINE_PANEL: reports.headline_figures(alerts, accepted, as_of),
            "fraud_per_minute_by_type": reports.fraud_per_minute_by_type(
                recent_alerts, start, end
            ),
            "fraud_type_distribution": reports.fraud_type_distribution(alerts),
            "fraud_by_type_last_hour": reports.fraud_by_type_last_hour(
                recent_alerts, as_of
            ),
            "risk_timeline": reports.risk_timeline(recent_alerts, start, end),
            "latest_alerts": reports.latest_alerts(alerts),
            "top_fraud_accounts": reports.top_fraud_accounts(alerts),
            "fraud_by_currency": reports.fraud_by_currency(alerts),
        }
        latest = self._refreshes.latest()
        previous_version = latest.number if latest else 0
        with self._refreshes.writing(previous_version + 1) as version_dir:
            writes = [
                partial(df.write.parquet, f"{version_dir}/{name}")
                for name, df in panels.items()
            ]
            run_concurrently(self._spark, *writes)
        self._refreshes.discard_before(previous_version)

    def panel(self, name: str) -> DataFrame:
        """Read a panel from the latest refresh. Each panel is named after the report that produces it."""
        latest = self._refreshes.latest()
        if not latest:
            raise LookupError(f"the dashboard at {self._path} was never refreshed")
        return self._spark.read.parquet(f"{latest.path}/{name}")
