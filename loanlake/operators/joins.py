"""Joins between the ledger and the customer feature tables.

Three ways to attach features to a ledger row:

* ``snapshot_join`` - features captured in the same month as the ledger row
  (customer and snapshot date are the join key).  Repeated feature rows
  multiply the ledger row.
* ``history_join`` - every feature row of the customer, of any date.  A
  customer with ``a`` attribute rows and ``f`` financial rows turns each
  ledger row into ``a * f`` rows.
* ``as_of_features`` - the one feature row known at the loan's start: the
  latest capture dated on or before ``loan_start_date`` (latest arrival wins
  a tie).  It never multiplies rows.

All joins are equi-joins on the customer id, so Spark picks broadcast or
sort-merge by measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "Customer_ID"


def snapshot_join(loans: DataFrame, attrs: DataFrame | None, fin: DataFrame, fin_cols) -> DataFrame:
    """Left-join same-month attributes (for their multiplicity only, they add
    no column) and then same-month financials."""
    keys = [KEY, "snapshot_date"]
    out = loans
    if attrs is not None:
        out = out.join(attrs.select(*keys), keys, "left")
    return out.join(fin.select(*keys, *fin_cols), keys, "left")


def history_join(loans: DataFrame, attrs: DataFrame, attr_cols, fin: DataFrame, fin_cols) -> DataFrame:
    """Left-join every attribute row and every financial row of the customer,
    ignoring dates.

    The two feature tables are joined with each other first.  The ledger then
    takes part in one join only, whose skewed partitions adaptive execution can
    split; behind a second join on the same key it would not."""
    features = attrs.select(KEY, *attr_cols).join(fin.select(KEY, *fin_cols), KEY, "full")
    return loans.join(features, KEY, "left")


def as_of_features(keys: DataFrame, features: DataFrame, cols, key_date: str = "loan_start_date") -> DataFrame:
    """For each distinct ``(Customer_ID, key_date)`` in ``keys``, the feature
    columns of the customer's latest row dated on or before that date; among
    rows of that date the one that landed last.

    Keys and feature rows are stacked and ordered by date within a customer,
    feature rows before keys on the same date, and each key takes the last
    feature struct seen so far.  Carrying the columns as one struct keeps a
    NULL field from being filled in from an older row.  Keys are reduced to
    distinct pairs first, so a customer with many loans costs one row per
    start month, and each window partition holds one customer's captures and
    start months only.

    Returns ``Customer_ID, <key_date>, <cols...>``; keys with no earlier
    capture get NULLs, and NULL customers or dates are left out.
    """
    k = (
        keys.select(KEY, F.col(key_date).alias("_d"))
        .where(F.col(KEY).isNotNull() & F.col("_d").isNotNull())
        .distinct()
        .select(KEY, "_d", F.lit(1).alias("_kind"), F.lit(None).cast("timestamp").alias("_landed"),
                F.lit(None).cast(features.select(F.struct(*cols)).schema[0].dataType).alias("_f"))
    )
    f = features.where(F.col(KEY).isNotNull()).select(
        KEY,
        F.col("snapshot_date").alias("_d"),
        F.lit(0).alias("_kind"),
        F.col("landed_at").alias("_landed"),
        F.struct(*cols).alias("_f"),
    )
    w = Window.partitionBy(KEY).orderBy("_d", "_kind", "_landed").rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        k.unionByName(f)
        .withColumn("_asof", F.last("_f", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
    )
    return picked.select(KEY, F.col("_d").alias(key_date), *[F.col("_asof")[c].alias(c) for c in cols])


def origination_join(loans: DataFrame, features: DataFrame, cols) -> DataFrame:
    """Attach the features known at each loan's start; one row per ledger row."""
    asof = as_of_features(loans, features, cols)
    return loans.join(asof, [KEY, "loan_start_date"], "left")
