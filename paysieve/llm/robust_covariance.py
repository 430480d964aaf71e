"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using DataFrame functions.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999) with deterministic initialisation and ridge regularisation
(Boudt, Rousseeuw, Vanduffel and Verdonck, 2020), which allows a feature to be constant within a cohort. Each
concentration step (C-step) needs the moments of the points nearest to the current estimate. These are pre-aggregated
into narrow distance bins before the shuffle, so a step takes one pass and large cohorts don't skew the shuffle.

Points have a `cohort` and a feature array `x`. A model has a `cohort`, a `centre`, and a `factor`: the lower
triangular Cholesky factor of its covariance, packed in row-major order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    ceil,
    col,
    expr,
    floor,
    hypot,
    inline,
    least,
    lit,
    log1p,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    stddev_pop,
    struct,
    transform,
    when,
    zeroifnull,
)

from paysieve.llm.rows import join_lookup
from paysieve.sources.workspace import ScratchSpace, materialize

_BINS_PER_LOG_UNIT = 32


@dataclass(frozen=True)
class MinimumCovarianceDeterminant:
    """Robust estimator of each cohort's location and covariance.

    Args:
        ridge: Per-feature standard deviation, added in quadrature to the estimated one. Differences well below it
            never produce an outlier, even in a cohort with no variance.
        support: Fraction of each cohort used for the estimate. The remaining points can be outliers.
        tolerance: Iteration stops when no log-determinant decreases by more than this, or after `max_steps`.
    """

    ridge: Sequence[float]
    support: float = 0.7
    tolerance: float = 0.02
    max_steps: int = 20

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1 or min(self.ridge) <= 0:
            raise ValueError(
                "support must be from 0.5 to below 1, and the ridge positive"
            )

    @property
    def dimensions(self) -> int:
        return len(self.ridge)

    def model_bytes(self, n_models: int) -> int:
        """Return an upper bound on the size of `n_models` models, in bytes."""
        return n_models * 8 * (self.dimensions + 4) ** 2

    def fit(self, points_df: DataFrame) -> DataFrame:
        """Fit a reweighted model per cohort. `points_df` is scanned once per step, so it should be materialised."""
        with ScratchSpace() as scratch:
            models_df, n_models = scratch.store_counted(self._starts(points_df))
            for _ in range(self.max_steps):
                previous_df = models_df
                updated_df = self._concentrate(
                    self._measured(points_df, models_df, n_models)
                )
                models_df, max_gain = scratch.store_measured(
                    updated_df, zeroifnull(F.max("gain"))
                )
                scratch.release(previous_df)
                if max_gain <= self.tolerance:
                    break
            best_model = min_by(
                struct("centre", "factor"),
                struct(F.round(self._log_determinant(), 9), "start"),
            )
            best_df = (
                models_df.groupBy("cohort")
                .agg(best_model.alias("best"))
                .select("cohort", "best.*")
            )

            # Reweighting: refit on all inliers of the raw estimate to improve statistical efficiency.
            is_inlier = col("squared_distance") <= chi_squared_quantile(
                0.975, self.dimensions
            )
            grouped = self._measured(points_df, best_df, n_models).groupBy("cohort")
            sums_df = grouped.agg(
                *[
                    F.sum(when(is_inlier, term)).alias(name)
                    for name, term in self._moments().items()
                ]
            )
            return materialize(
                self._estimate(sums_df, share=0.975).select(
                    "cohort", "centre", "factor"
                )
            )

    def with_squared_distance(self, df: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis distance of `x` from the model in the same row, using forward substitution."""
        z_cols = [f"z{i}" for i in range(self.dimensions)]
        for i, name in enumerate(z_cols):
            solved_terms = "".join(
                f" - factor[{_triangular_index(i, j)}] * z{j}" for j in range(i)
            )
            df = df.withColumn(
                name,
                expr(
                    f"(x[{i}] - centre[{i}]{solved_terms}) / factor[{_triangular_index(i, i)}]"
                ),
            )
        return df.withColumn(
            "squared_distance", expr(" + ".join(f"{z} * {z}" for z in z_cols))
        ).drop(*z_cols)

    def _starts(self, points_df: DataFrame) -> DataFrame:
        """Build three initial models per cohort: mean and standard deviation, median and IQR, and median only."""
        features = [col("x")[i] for i in range(self.dimensions)]
        summary_df = points_df.groupBy("cohort").agg(
            array(*map(avg, features)).alias("mean"),
            array(*map(stddev_pop, features)).alias("deviation"),
            array(
                *[
                    percentile_approx(feature, [0.25, 0.5, 0.75], 200)
                    for feature in features
                ]
            ).alias("quartiles"),
        )
        median = transform("quartiles", lambda q: q[1])
        estimates = [
            (col("mean"), col("deviation")),
            (median, transform("quartiles", lambda q: (q[2] - q[0]) / 1.349)),
            (median, array_repeat(lit(0.0), self.dimensions)),
        ]

        def build_model(start_id: int, centre: Column, scale: Column) -> Column:
            entries = [
                hypot(scale[i], self.ridge[i]) if i == j else lit(0.0)
                for i, j in self._cells()
            ]
            return struct(
                lit(start_id).alias("start"),
                centre.alias("centre"),
                array(*entries).alias("factor"),
            )

        models_df = summary_df.select(
            "cohort",
            inline(
                array(
                    *[build_model(n, *estimate) for n, estimate in enumerate(estimates)]
                )
            ),
        )
        return models_df.withColumn("log_determinant", lit(math.inf))

    def _measured(
        self, points_df: DataFrame, models_df: DataFrame, n_models: int
    ) -> DataFrame:
        indexed_df = points_df.withColumn("point", monotonically_increasing_id())
        return self.with_squared_distance(
            join_lookup(
                indexed_df, models_df, self.model_bytes(n_models), ["cohort"], "point"
            )
        )

    def _concentrate(self, distances_df: DataFrame) -> DataFrame:
        """Refit on the nearest `support` fraction of each cohort. The boundary bin gets a fractional weight."""
        moments = self._moments()
        distance_bin = floor(log1p("squared_distance") * _BINS_PER_LOG_UNIT).alias(
            "band"
        )
        model_keys = ["cohort", "start", "log_determinant"]
        bins_df = distances_df.groupBy(*model_keys, distance_bin).agg(
            *[F.sum(term).alias(name) for name, term in moments.items()]
        )
        model_window = Window.partitionBy(*model_keys)
        n_preceding = F.sum("n").over(model_window.orderBy("band")) - col("n")
        n_remaining = ceil(F.sum("n").over(model_window) * self.support) - n_preceding
        weighted_df = bins_df.withColumn(
            "weight", least(n_remaining / col("n"), lit(1.0))
        ).filter("weight > 0")
        sums_df = weighted_df.groupBy(*model_keys).agg(
            *[F.sum(col(name) * col("weight")).alias(name) for name in moments]
        )
        new_log_det = self._log_determinant()
        gain = (col("log_determinant") - new_log_det).alias("gain")
        estimates_df = self._estimate(sums_df, self.support)
        return estimates_df.select(
            "cohort",
            "start",
            "centre",
            "factor",
            gain,
            new_log_det.alias("log_determinant"),
        )

    def _moments(self) -> dict[str, Column]:
        linear_terms = {f"s{i}": expr(f"x[{i}]") for i in range(self.dimensions)}
        return {
            "n": lit(1.0),
            **linear_terms,
            **{f"s{i}_{j}": expr(f"x[{i}] * x[{j}]") for i, j in self._cells()},
        }

    def _estimate(self, sums_df: DataFrame, share: float) -> DataFrame:
        """Add `centre` and `factor`, computed from the moments of the innermost `share` of each cohort."""
        # Consistency correction: truncating a normal distribution shrinks its covariance by a known factor.
        correction = share / chi_squared_cdf(
            chi_squared_quantile(share, self.dimensions), self.dimensions + 2
        )

        def build_residual_sql(i: int, j: int) -> str:
            solved_terms = "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            return f"{correction}D * (s{i}_{j} - s{i} * s{j} / n) / n{solved_terms}"

        for j, ridge in enumerate(self.ridge):
            sums_df = sums_df.withColumn(
                f"l{j}_{j}",
                expr(f"sqrt(greatest({build_residual_sql(j, j)}, 0D) + {ridge**2}D)"),
            )
            rows_below = range(j + 1, self.dimensions)
            sums_df = sums_df.withColumns(
                {
                    f"l{i}_{j}": expr(f"({build_residual_sql(i, j)}) / l{j}_{j}")
                    for i in rows_below
                }
            )
        centre = array(*[col(f"s{i}") / col("n") for i in range(self.dimensions)])
        return sums_df.withColumns(
            {
                "centre": centre,
                "factor": array(*[f"l{i}_{j}" for i, j in self._cells()]),
            }
        )

    def _log_determinant(self) -> Column:
        return expr(
            " + ".join(
                f"2 * ln(factor[{_triangular_index(i, i)}])"
                for i in range(self.dimensions)
            )
        )

    def _cells(self) -> list[tuple[int, int]]:
        return [(i, j) for i in range(self.dimensions) for j in range(i + 1)]


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, dof / 2
    return math.fsum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in range(500)
    )


def chi_squared_quantile(share: float, dof: int) -> float:
    """Compute the chi-squared quantile at cumulative probability `share` by bisection."""
    low, high = 0.0, 500.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_squared_cdf(middle, dof) < share else (low, middle)
        )
    return high


def _triangular_index(row: int, column: int) -> int:
    return row * (row + 1) // 2 + column
