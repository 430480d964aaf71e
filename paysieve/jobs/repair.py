"""Repair the result tables from the archive after the detection job missed or miscounted a time range."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from paysieve.functions.clock import timestamp_literal
from paysieve.jobs.screening import RESULT_LAYOUTS
from paysieve.operators import screening, upsert, velocity
from paysieve.schemas import FRAUD_RECORDS, VALID_TRANSACTIONS, TableLayout
from paysieve.session import run_concurrently
from paysieve.settings import DEFAULTS, Settings
from paysieve.sources.keyed_table import ParquetTable
from paysieve.sources.workspace import ScratchSpace, materialize


def repair_outage(
    archive: DataFrame,
    fraud_records: ParquetTable,
    valid_transactions: ParquetTable,
    start: datetime,
    end: datetime,
    settings: Settings = DEFAULTS,
) -> list[DataFrame]:
    """Backfill both tables as if the transactions that arrived in [`start`, `end`) had been screened.

    Reads only the outage period plus one velocity window on either side from the archive. The repair is idempotent:
    existing alert ids are preserved, and newer versions of a valid transaction are not overwritten.

    Returns:
        One DataFrame of changed rows per table, with `change` set to 'added' or 'corrected'.
    """
    window = timedelta(seconds=settings.velocity_window_seconds)
    arrival_ts = col("arrival_ts")
    in_range_df = archive.filter(
        (arrival_ts >= timestamp_literal(start, earlier_by=window))
        & (arrival_ts < timestamp_literal(end + window))
    )
    flagged_df = screening.flag(in_range_df, settings)
    alerts_df = screening.all_alerts(
        velocity.with_count(flagged_df, settings), settings
    ).filter(arrival_ts >= timestamp_literal(start))
    clean_df = screening.clean_rows(
        flagged_df.filter(
            (arrival_ts >= timestamp_literal(start))
            & (arrival_ts < timestamp_literal(end))
        )
    )
    update_dfs = upsert.to_insert_rows(alerts_df, FRAUD_RECORDS), upsert.to_upsert_rows(
        clean_df, VALID_TRANSACTIONS
    )
    repair_args = zip((fraud_records, valid_transactions), update_dfs, RESULT_LAYOUTS)
    return run_concurrently(
        archive.sparkSession,
        *[partial(_upsert_and_compare, *args) for args in repair_args]
    )


def _upsert_and_compare(
    table: ParquetTable, rows: DataFrame, layout: TableLayout
) -> DataFrame:
    key_cols = list(layout.keys)
    row_struct = struct(*layout.schema.names)
    with ScratchSpace() as scratch:
        rows = scratch.store(rows)
        before_df = scratch.store(
            table.look_up(rows).select(*key_cols, row_struct.alias("before"))
        )
        table.upsert(rows)
        comparison_df = table.look_up(rows).join(before_df, key_cols, "left")
        change_type = when(col("before").isNull(), "added").when(
            col("before") != row_struct, "corrected"
        )
        return materialize(
            comparison_df.withColumn("change", change_type)
            .filter("change IS NOT NULL")
            .drop("before")
        )
