"""Correlation, standardisation and feature ranking.

All three run as distributed aggregations and windows over the analysis
rows; nothing is collected but a handful of summary numbers (means,
deviations, quantile edges of a bounded count).
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.plans.reports import utilization_norm

CORR_COLS = ("default", "Age", "Annual_Income", "Num_Credit_Card", "credit_util_ratio_norm", "debt_to_income_ratio")
SCORE_FEATURES = ("Age", "Annual_Income", "Num_Credit_Card", "debt_to_income_ratio")


# ---------------------------------------------------------------- correlation


def correlation_matrix(frame: DataFrame, cols=CORR_COLS) -> DataFrame:
    """Pearson correlation of every ordered pair, NULLs dropped pair by pair.

    One aggregation computes co-moments for every unordered pair with the
    ``regr_*`` functions (which skip rows where either side is NULL); a
    pair with fewer than two rows or a constant side gives NULL.
    """
    src = frame
    if "credit_util_ratio_norm" in cols and "credit_util_ratio_norm" not in frame.columns:
        src = frame.withColumn("credit_util_ratio_norm", utilization_norm())
    x = {c: F.col(c).cast("double") for c in cols}
    aggs = []
    pairs = list(itertools.combinations_with_replacement(range(len(cols)), 2))
    for i, j in pairs:
        a, b = x[cols[i]], x[cols[j]]
        aggs += [
            F.regr_count(b, a).alias(f"n_{i}_{j}"),
            F.regr_sxx(b, a).alias(f"sxx_{i}_{j}"),
            F.regr_syy(b, a).alias(f"syy_{i}_{j}"),
            F.regr_sxy(b, a).alias(f"sxy_{i}_{j}"),
        ]
    return correlations(src.agg(*aggs), cols)


def correlations(moments: DataFrame, cols=CORR_COLS) -> DataFrame:
    """The matrix as rows from the one row of co-moments of every unordered pair."""

    def cell(i: int, j: int) -> Column:
        pair = f"{min(i, j)}_{max(i, j)}"
        value = "1D" if i == j else f"least(1D, greatest(-1D, sxy_{pair} / sqrt(sxx_{pair} * syy_{pair})))"
        corr = F.expr(f"CASE WHEN n_{pair} >= 2 AND sxx_{pair} > 0 AND syy_{pair} > 0 THEN {value} END")
        return F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), corr.alias("corr"))

    cells = [cell(i, j) for i in range(len(cols)) for j in range(len(cols))]
    return moments.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


# ---------------------------------------------------------------- standardisation


def complete_rows(frame: DataFrame, features=SCORE_FEATURES) -> DataFrame:
    """Rows with every feature present."""
    return frame.dropna(subset=list(features))


def standardize(frame: DataFrame, moments: dict[str, tuple[float, float]], target: str = "default") -> DataFrame:
    """Z-scores over the complete rows, from each feature's mean and population deviation.

    The moments are applied as literals, so the z-scores are a map-only
    projection.  A feature constant over the rows (deviation 0) gets z = 0."""
    z = [
        ((F.col(c).cast("double") - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)).alias(f"{c}_z")
        for c, (mean, deviation) in moments.items()
    ]
    return complete_rows(frame, moments).select(F.col(target).cast("int").alias(target), *z)


# ---------------------------------------------------------------- ranking


def feature_ranking(scores: DataFrame) -> DataFrame:
    """Features by ascending score, ties by name; position 1 is the lowest."""
    w = Window.orderBy("Importance", "Feature")
    return scores.select(F.row_number().over(w).alias("position"), "Feature", "Importance").orderBy("position")
