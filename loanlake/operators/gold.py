"""Gold layer: default labels at a chosen months-on-book, with features.

A label is taken from the ledger row at exactly ``mob`` months on book:
default (1) when days past due reach ``dpd``, else 0; a NULL dpd (arrears
with nothing due) is not a default.  Every label row carries its
definition, e.g. ``30dpd_6mob``, so several definitions can share a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions import label_definition, threshold_flag
from loanlake.operators.joins import origination_join, snapshot_join

LABEL_FEATURES = ("Annual_Income", "Num_Credit_Card", "Credit_Utilization_Ratio", "debt_to_income_ratio")
LABEL_COLUMNS = ("loan_id", "Customer_ID", "label", "label_def", "snapshot_date")


def default_flag(dpd: int = 30):
    """1 when ``dpd`` reaches the threshold, else 0 (NULL gives 0)."""
    return threshold_flag("dpd", dpd)


def gold_labels(loans: DataFrame, mob: int = 6, dpd: int = 30) -> DataFrame:
    """Labels from the ledger alone: one row per ledger row at ``mob``."""
    return loans.where(F.col("mob") == mob).select(
        "loan_id",
        "Customer_ID",
        default_flag(dpd).alias("label"),
        label_definition(dpd, mob).alias("label_def"),
        "snapshot_date",
    )


def gold_label_store(
    loans: DataFrame,
    attrs: DataFrame | None,
    fin: DataFrame,
    mob: int = 6,
    dpd: int = 30,
    feature_time: str = "snapshot",
) -> DataFrame:
    """The label store: labels at ``mob`` with four financial features.

    ``feature_time="snapshot"`` takes features captured in the label's own
    month; repeated same-month attribute or financial rows multiply a label
    row.  ``feature_time="origination"`` takes the financial row known at the
    loan's start instead, one row per label.
    """
    at_mob = loans.where(F.col("mob") == mob)
    if feature_time == "snapshot":
        joined = snapshot_join(at_mob, attrs, fin, LABEL_FEATURES)
    elif feature_time == "origination":
        joined = origination_join(at_mob, fin, LABEL_FEATURES)
    else:
        raise ValueError("feature_time is 'snapshot' or 'origination'")
    return joined.select(
        "loan_id",
        "Customer_ID",
        default_flag(dpd).alias("label"),
        label_definition(dpd, mob).alias("label_def"),
        "snapshot_date",
        *LABEL_FEATURES,
    )
