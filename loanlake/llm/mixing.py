"""Mix sources to target weights by weighted fair queueing.

Each source serves its documents in a fixed shuffled order, pass after pass.
A document's virtual finish time is the number of tokens its source has
served by then, divided by the source's weight.  Sorting everything by
finish time interleaves the sources in proportion to their weights; when a
source has served all its allowed passes, the others share what it leaves.
The sorted stream is cut where the total budget is used up.

That cut is a single virtual time.  It follows from the source totals alone,
so documents beyond it are dropped before the sort, not after.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm.tables import running_total


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``weight``, ``target``, ``cut``.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, NULL
    last, take ``weights`` in turn, repeating.  ``share`` times the size of
    everything is divided by weight; no target exceeds ``passes`` times its
    source, and what that frees goes to the others.  ``cut`` is the virtual
    time at which the budget is used up.
    """
    if min(weights) <= 0 or share < 0 or passes < 1:
        raise ValueError("weights must be positive, share non-negative and passes at least 1")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("served_out", F.col("source_size") * passes / F.col("weight"))
    )
    # In the order in which sources run out: what those before have served in
    # all, and the weights still being served.
    running_out = Window.orderBy("served_out", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(
        F.sum(F.col("source_size") * passes).over(running_out.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    serving = F.sum("weight").over(running_out.rowsBetween(0, Window.unboundedFollowing))
    cut = (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / serving
    timed = sources.withColumn("cut_here", cut).withColumn("rank", F.row_number().over(running_out))
    first = F.min(F.when(F.col("cut_here") <= F.col("served_out"), F.struct("rank", "cut_here"))).over(everything)
    return timed.withColumn("cut", F.coalesce(first["cut_here"], F.max("served_out").over(everything))).select(
        "source",
        "source_size",
        "weight",
        F.least(F.col("weight") * F.col("cut"), (F.col("source_size") * passes).cast("double")).alias("target"),
        "cut",
    )


def mix(
    documents: DataFrame, weights: Sequence[float], share: float, passes: int = 2, seed: int = 0
) -> DataFrame:
    """Decide how often the mix takes each document, and when.

    ``documents`` has ``doc_id``, ``source``, ``size`` (tokens, not NULL) and
    any other columns.  Returns each row as a struct ``record``, with
    ``source_size``, ``target``, and ``times``: the virtual finish time of each
    copy taken, an empty array for a document left out.  A copy that straddles the cut is
    taken if at least half of it fits, so a source misses its target by half
    a document at most.  The order depends on ``doc_id`` and ``seed`` only.
    Documents without tokens are never taken.
    """
    targets = source_targets(documents.select("source", "size"), weights, share, passes)
    shuffled = documents.select(
        "doc_id", "source", "size", F.xxhash64("doc_id", F.lit(seed)).alias("order"), F.struct("*").alias("record")
    )
    served = running_total(shuffled, "source", "order", "size", "served", ("doc_id", "size"), targets)
    copies = F.transform(
        F.sequence(F.lit(0), F.lit(passes - 1)),
        lambda done: (F.col("served") + done * F.col("source_size")) / F.col("weight"),
    )
    half = F.col("size") / F.col("weight") / 2
    times = F.filter(copies, lambda t: (F.col("size") > 0) & (t - half <= F.col("cut")))
    return served.select("record", "source_size", "target", times.alias("times"))


def mixed_stream(mixed: DataFrame) -> DataFrame:
    """The documents that ``mix`` takes, once per copy, sorted by finish time.

    Returns the columns that were given to ``mix``."""
    copies = mixed.select("record", F.explode("times").alias("time"))
    return copies.orderBy("time", "record.doc_id").select("record.*")
