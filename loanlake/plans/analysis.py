"""Analysis rows: one row per ledger row joined to customer features.

``feature_time="history"`` joins every attribute and financial row of the
customer regardless of date (a customer with ``a`` attribute and ``f``
financial rows turns each ledger row into ``a * f`` rows, the frame the
correlation and feature scoring work on).  ``feature_time="origination"``
takes, from each table separately, the row known at the loan's start, so
the frame has exactly one row per ledger row.

The history join brings the ledger into a single join on the customer id, so
adaptive execution can split a skewed customer's partition across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.operators.joins import KEY, as_of_features, history_join
from loanlake.plans.reports import default_col

ATTR_COLS = ("Age", "age_group")
FIN_COLS = ("Annual_Income", "Num_Credit_Card", "Credit_Utilization_Ratio", "debt_to_income_ratio")
FRAME_COLS = ("default", *ATTR_COLS, *FIN_COLS, "mob")


def analysis_frame(
    loans: DataFrame, attrs: DataFrame, fin: DataFrame, feature_time: str = "history", dpd: int = 30
) -> DataFrame:
    if feature_time == "history":
        joined = history_join(loans, attrs, ATTR_COLS, fin, FIN_COLS)
    elif feature_time == "origination":
        a = as_of_features(loans, attrs, ATTR_COLS)
        f = as_of_features(loans, fin, FIN_COLS)
        joined = loans.join(a, [KEY, "loan_start_date"], "left").join(f, [KEY, "loan_start_date"], "left")
    else:
        raise ValueError("feature_time is 'history' or 'origination'")
    return joined.select(default_col(dpd).alias("default"), *ATTR_COLS, *FIN_COLS, "mob")


def labels_with_features_at_start(
    loans: DataFrame, attrs: DataFrame, attr_cols: Sequence[str], fin: DataFrame, fin_cols: Sequence[str],
    mob: int = 6, dpd: int = 30,
) -> DataFrame:
    """Ledger rows at ``mob`` months on book: their dates, ``default``, and any features as known at the loan's start."""
    rows = loans.where(F.col("mob") == mob)
    known = rows.join(as_of_features(rows, attrs, attr_cols), [KEY, "loan_start_date"], "left").join(
        as_of_features(rows, fin, fin_cols), [KEY, "loan_start_date"], "left"
    )
    return known.select("snapshot_date", "loan_start_date", default_col(dpd).alias("default"), *attr_cols, *fin_cols)
