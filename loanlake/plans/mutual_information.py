"""Mutual information between a continuous feature and a discrete target.

The k-nearest-neighbour estimator for mixed pairs (B. C. Ross, PLoS ONE 9(2),
2014), in nats:

    I = max(0, psi(N) + mean psi(k_i) - mean psi(N_i) - mean psi(m_i))

N_i is the size of row i's class, k_i = min(k, N_i - 1), d_i the distance to the
k_i-th nearest other row of the class, and m_i the rows of any class strictly
closer than d_i, row i included.  Rows alone in their class are left out.

Equal values have no order of their own; the estimator's custom is to break
ties with tiny random noise.  Here nothing is drawn: rows are counted per
distinct value and class, and psi(m_i) is its mean over all orders of the tied
rows.  So a score does not depend on a seed, and a value shared by a billion
rows is one row of the computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.operators.joins import KEY
from loanlake.plans.reports import default_col
from loanlake.sources.store import shared_dir


def digamma(n: Column) -> Column:
    """psi(n) for n > 0: the asymptotic series at n + 6, then the recurrence
    psi(x) = psi(x + 1) - 1/x six times (absolute error below 1e-9)."""
    x = n.cast("double")
    z = x + 6.0
    series = F.log(z) - 1.0 / (2.0 * z) - 1.0 / (12.0 * z**2) + 1.0 / (120.0 * z**4) - 1.0 / (252.0 * z**6)
    for j in range(6):
        series = series - 1.0 / (x + float(j))
    return series


def value_counts(frame: DataFrame, features: Sequence[str], target: str = "default") -> DataFrame:
    """``feature``, ``value``, ``y`` and ``rows`` of the rows complete in ``features``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    return (
        frame.dropna(subset=list(features))
        .select(F.col(target).cast("int").alias("y"), F.explode(pairs).alias("p"))
        .groupBy("p.feature", "p.value", "y")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def history_value_counts(
    loans: DataFrame, attrs: DataFrame, fin: DataFrame, age: str, fin_features: Sequence[str], dpd: int = 30
) -> DataFrame:
    """``value_counts`` of the history join, without building it.

    A ledger row meets each of its customer's complete attribute and financial
    rows, so a value's rows are products of counts per customer."""
    ledger = loans.groupBy(KEY, default_col(dpd).alias("y")).agg(F.count(F.lit(1)).alias("ledger_rows"))
    ages = attrs.where(F.col(age).isNotNull()).select(
        KEY, F.struct(F.lit(age).alias("feature"), F.col(age).cast("double").alias("value")).alias("p")
    )
    complete = fin.dropna(subset=list(fin_features))
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in fin_features]
    amounts = complete.select(KEY, F.explode(F.array(*pairs)).alias("p"))

    def weighted(values: DataFrame, others: DataFrame) -> DataFrame:
        own = values.groupBy(KEY, "p").agg(F.count(F.lit(1)).alias("own_rows"))
        met = others.groupBy(KEY).agg(F.count(F.lit(1)).alias("other_rows"))
        rows = F.col("ledger_rows") * F.col("own_rows") * F.col("other_rows")
        return ledger.join(own.join(met, KEY), KEY).select("p.feature", "p.value", "y", rows.alias("rows"))

    both = weighted(ages, complete).union(weighted(amounts, attrs.where(F.col(age).isNotNull())))
    return both.groupBy("feature", "value", "y").agg(F.sum("rows").alias("rows"))


def _running(df: DataFrame, order: Sequence[str], amount: str) -> DataFrame:
    """Add ``running``: the sum of ``amount`` over all rows up to this one in ``order``.

    Rows are range-partitioned and kept that way in a checkpoint; every
    partition then adds up its own rows and starts from the sum of those before it."""
    shared_dir(df.sparkSession)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint().withColumn("part", F.spark_partition_id())
    sums = placed.groupBy("part").agg(F.sum(amount).alias("part_sum"))
    before = F.coalesce(F.sum("part_sum").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = F.sum(amount).over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    starts = F.broadcast(sums.select("part", before.alias("before")))  # one row per partition
    return placed.join(starts, "part").withColumn("running", inside + F.col("before")).drop("part", "before")


def _neighbours(counts: DataFrame, k: int) -> DataFrame:
    """Each value of a class with its ``k`` nearest other values of the class on either side."""
    ranked = _running(counts.withColumn("one", F.lit(1)), ["feature", "y", "value"], "one")
    sent = ranked.select(
        "feature", "y", "value", "rows", "class_rows", "value_rows", F.explode(F.sequence(F.lit(-k), F.lit(k))).alias("step"), "running"
    ).withColumn("place", F.col("running") + F.col("step"))
    own = F.max(F.when(F.col("step") == 0, F.struct("value", "rows", "class_rows", "value_rows"))).alias("own")
    near = F.collect_list(F.when(F.col("step") != 0, F.struct("value", "rows"))).alias("near")
    return sent.groupBy("feature", "y", "place").agg(own, near).where("own is not null").select("feature", "y", "own.*", "near")


def _total(items: Column, keep) -> Column:
    return F.aggregate(F.filter(items, keep), F.lit(0).cast("long"), lambda total, x: total + x["rows"])


def mutual_information(counts: DataFrame, features: Sequence[str], k: int = 3) -> DataFrame:
    """``Feature`` and ``Importance`` from the rows per value and class (see ``value_counts``).

    A feature without usable rows scores 0."""
    classes = counts.groupBy("feature", "y").agg(F.sum("rows").alias("class_rows")).where("class_rows > 1")
    kept = counts.join(classes, ["feature", "y"])
    values = kept.groupBy("feature", "value").agg(F.sum("rows").alias("value_rows"))
    shared_dir(counts.sparkSession)
    kept = kept.join(values, ["feature", "value"]).checkpoint()
    wanted = F.least(F.lit(k), F.col("class_rows") - 1)

    # Enough tied rows of the class: all k_i neighbours lie among them.  Over
    # all orders of t tied rows, c of them of the class, psi(m_i) has the mean
    # psi(k_i) + psi(t) - psi(c).
    tied = kept.where(F.col("rows") > wanted).select(
        "feature", "rows", "class_rows", wanted.alias("k_i"),
        (digamma(wanted) + digamma(F.col("value_rows")) - digamma(F.col("rows"))).alias("psi_m"),
    )

    # Otherwise the k_i-th neighbour has another value.  Rows at exactly that
    # distance are tied in turn.
    def apart(x: Column) -> Column:
        return F.abs(x["value"] - F.col("value"))

    reach = F.filter("near", lambda x: _total(F.col("near"), lambda z: apart(z) <= apart(x)) >= F.col("k_i") - F.col("rows") + 1)
    found = (
        _neighbours(kept, k)
        .withColumn("k_i", wanted)
        .where(F.col("rows") <= F.col("k_i"))
        .withColumn("d", F.array_min(F.transform(reach, apart)))
        .withColumn("edge", F.filter("near", lambda x: apart(x) == F.col("d")))
        .select(
            "feature", "y", "value", "rows", "class_rows", "k_i",
            _total(F.col("edge"), lambda x: F.lit(True)).alias("edge_own"),
            (F.col("k_i") - F.col("rows") + 1 - _total(F.col("near"), lambda x: apart(x) < F.col("d"))).alias("still"),
            F.coalesce(F.array_min(F.filter("edge.value", lambda v: v < F.col("value"))), F.col("value") - F.col("d")).alias("low"),
            F.coalesce(F.array_max(F.filter("edge.value", lambda v: v > F.col("value"))), F.col("value") + F.col("d")).alias("high"),
        )
    )
    # Count rows up to both edges by sorting marks among the values: a mark of
    # kind 0 sorts before the rows of its value, one of kind 2 after them.
    row = F.struct("y", "value", "rows", "class_rows", "k_i", "edge_own", "still").alias("row")
    marks = [F.struct(F.col(edge).alias("at"), F.lit(kind).alias("kind"), F.lit(f"{edge}{kind}").alias("name")) for edge in ("low", "high") for kind in (0, 2)]
    marked = found.select("feature", F.explode(F.array(*marks)).alias("m"), row).select("feature", "m.*", "row", F.lit(0).cast("long").alias("counted"))
    points = kept.groupBy("feature", F.col("value").alias("at")).agg(F.first("value_rows").alias("counted")).withColumn("kind", F.lit(1))
    swept = _running(marked.unionByName(points, allowMissingColumns=True), ["feature", "at", "kind"], "counted").where("kind != 1")
    upto = {n: F.max(F.when(F.col("name") == n, F.col("running"))).alias(n) for n in ("low0", "low2", "high0", "high2")}
    edges = swept.groupBy("feature", "row").agg(*upto.values()).select(
        "feature", "row.*", (F.col("high0") - F.col("low2")).alias("inside"),
        (F.col("high2") - F.col("high0") + F.col("low2") - F.col("low0")).alias("edge_rows"),
    )
    # The last neighbours needed come in random order among the rows at the
    # edge; psi of the count is taken at its mean, corrected for its variance.
    t, c, r = (F.col(n).cast("double") for n in ("edge_rows", "edge_own", "still"))
    m = F.col("inside") + r * (t + 1) / (c + 1) - 1
    variance = r * (c - r + 1) * (t + 1) * (t - c) / ((c + 1) ** 2 * (c + 2))
    beyond = edges.select("feature", "rows", "class_rows", "k_i", (digamma(m) - variance / 2 * (1 / m**2 + 1 / m**3)).alias("psi_m"))

    term = digamma(F.col("k_i")) - digamma(F.col("class_rows")) - F.col("psi_m")
    scores = tied.union(beyond.select(*tied.columns)).groupBy("feature").agg(
        (digamma(F.sum("rows")) + F.sum(term * F.col("rows")) / F.sum("rows")).alias("score")
    )
    named = counts.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (
        named.join(scores, "feature", "left")
        .select(F.col("feature").alias("Feature"), F.greatest(F.lit(0.0), F.coalesce("score", F.lit(0.0))).alias("Importance"))
        .orderBy("Feature")
    )
