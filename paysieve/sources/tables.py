"""Read the input tables in a data directory with their declared schemas.

Each table is stored at `<data_dir>/<name>.parquet`, as a single Parquet file or a directory of Parquet files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve import schemas
from paysieve.sources import files

SCHEMAS = {
    "card_transactions": schemas.TRANSACTION,
    "tx_messages": schemas.MESSAGE,
    "produce_log": schemas.SEND,
    "fraud_records": schemas.FRAUD_RECORDS.schema,
    "valid_transactions": schemas.VALID_TRANSACTIONS.schema,
    "alert_messages": schemas.UNKEYED_MESSAGE,
    "blocked_accounts": schemas.BLOCKED_ACCOUNT,
}

# Per-core input limit for a micro-batch, so that a large backlog is processed in checkpointed steps.
_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` as a file stream. Row order is not guaranteed."""
    # Spark needs a glob pattern to stream a single file, and raises no error if the pattern matches nothing.
    if not files.exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", SCHEMAS[name])


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream existing and new Parquet files at `path`, oldest first, in micro-batches of bounded size."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
