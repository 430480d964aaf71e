"""Backtests and what-if analyses for tuning the rules."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs.backtest import backtest_with_planted_anomalies
from paysieve.operators import injection, screening, tuning
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.tables import read_table
from paysieve.sources.workspace import create_output_folder

# Lower the amount threshold, allow more lateness, and use a longer velocity window with a higher limit.
PROPOSED_SETTINGS = Settings(
    high_amount=5_000, late_hours=6, velocity_limit=8, velocity_window_seconds=120
)


def inject_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with a labelled anomaly injected into 30% of transactions."""
    return injection.inject_anomalies(_read_transactions(spark, data_dir))


def inject_velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with 1% of transactions expanded into labelled velocity bursts."""
    return injection.inject_velocity_bursts(_read_transactions(spark, data_dir))


def backtest_injected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inject anomalies and bursts into clean transactions, publish and screen them, and count the detections."""
    folder = output_dir or create_output_folder(spark, "backtest_injected")
    return backtest_with_planted_anomalies(
        _read_transactions(spark, data_dir), f"{folder}/tx_messages.parquet"
    )


def backtest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count screening outcomes per producer label to show false negatives and false positives."""
    return tuning.count_outcomes_by_label(
        screening.screen(_read_transactions(spark, data_dir)),
        _read_labels(spark, data_dir),
    )


def rule_hit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches, determines the fraud type, or is the only match."""
    return tuning.compute_rule_hit_stats(
        screening.flag(_read_transactions(spark, data_dir))
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair of rules matches the same transaction, to identify redundant rules."""
    return tuning.compute_rule_overlap(
        screening.screen(_read_transactions(spark, data_dir))
    )


def risk_score_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert risk scores when using the maximum matching rule score instead of the minimum."""
    return tuning.compare_risk_score_modes(
        screening.flag(_read_transactions(spark, data_dir))
    )


def velocity_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert volume, burst detections and false positives across twelve velocity settings."""
    return tuning.sweep_velocity_limits(
        _read_transactions(spark, data_dir), _read_labels(spark, data_dir)
    )


def rescreen_changed_settings(
    spark: SparkSession, data_dir: str, proposed: Settings = PROPOSED_SETTINGS
) -> DataFrame:
    """Return historical transactions whose verdict would change under the `proposed` settings."""
    return tuning.find_changed_verdicts(
        _read_transactions(spark, data_dir), DEFAULTS, proposed
    )


def missed_anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of field values associated with anomalies that no rule detects."""
    clean = screening.clean_rows(screening.flag(_read_transactions(spark, data_dir)))
    return tuning.find_missed_anomaly_patterns(clean, _read_labels(spark, data_dir))


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "produce_log")
