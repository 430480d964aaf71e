"""Log-scale bucketing of numeric values for models with categorical features. Accepts any double, including NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, floor, least, lit, log, log2, nanvl, signum

_MIN_ABS_VALUE = 0.001
_MAX_ABS_VALUE = 1e30


def magnitude(value: Column, base: float = 2) -> Column:
    """Return the signed order of magnitude of `value` as a small integer: 0 near zero and for NaN, null for null."""
    numeric_value = nanvl(value.cast("double"), lit(0.0))
    scaled_abs = least(F.abs(numeric_value), lit(_MAX_ABS_VALUE)) / _MIN_ABS_VALUE
    return (signum(numeric_value) * floor(log(float(base), 1 + scaled_abs))).cast("int")


def log2_bucket(count: Column) -> Column:
    """Bucket `count` by powers of two: 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, and so on."""
    return ceil(log2(count + 0.75))
