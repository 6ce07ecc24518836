"""Customers that are one person under several customer ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.operators.components import connected_components
from loanlake.operators.joins import KEY

#: An identity number as three, two and four digits, and where its digits stand.
IDENTITY_NUMBER = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"
DIGIT_PLACES = (1, 2, 3, 5, 6, 8, 9, 10, 11)


def _halves(name: Column) -> Column:
    """The beginnings and ends of a name of which two names one character apart share at least one.

    Half the shorter name's length is compared, so a name is cut both as the
    shorter and as the longer one of a pair."""
    lengths = [F.floor(F.greatest(F.char_length(name) - longer, F.lit(0)) / 2).cast("int") for longer in (0, 1)]
    cuts = [F.concat(F.lit(side), cut(name, n)) for n in lengths for side, cut in (("<", F.left), (">", F.right))]
    return F.array_distinct(F.array(*cuts))


def same_persons(attributes: DataFrame) -> DataFrame:
    """``Customer_ID`` and ``person_id`` of every customer linked to another one.

    Two customers are linked if a row of one and a row of the other have
    well-formed identity numbers that differ in at most one digit, and names
    that differ by at most one inserted, deleted or replaced character, outer
    spaces aside.  ``person_id`` is the smallest customer id that links lead to.

    Rows are first reduced to distinct pairs of name and number, so a number
    that very many customers share links them through one of them.  Pairs meet
    only if they agree on all but one digit and on half the name."""
    named = attributes.select(KEY, F.trim("Name").alias("name"), F.col("SSN").alias("number")).where(
        F.col("number").rlike(IDENTITY_NUMBER) & F.col("name").isNotNull()
    )
    identity = ["name", "number"]
    first = named.groupBy(*identity).agg(F.min(KEY).alias("first"))
    own = named.join(first, identity).select(F.col(KEY).alias("a"), F.col("first").alias("b"))

    masked = F.array(*[F.overlay("number", F.lit("_"), F.lit(place)) for place in DIGIT_PLACES])
    blocked = first.withColumn("digits", F.explode(masked)).withColumn("half", F.explode(_halves(F.col("name"))))
    a, b = blocked.alias("a"), blocked.alias("b")
    near = [F.levenshtein(f"a.{c}", f"b.{c}", 1) >= 0 for c in identity]
    alike = a.join(b, ["digits", "half"]).where((F.col("a.first") < F.col("b.first")) & near[0] & near[1])
    links = own.union(alike.select("a.first", "b.first"))
    people = connected_components(links)
    roots = people.select(F.col("component").alias("node"), "component").distinct()
    return people.union(roots).distinct().select(F.col("node").alias(KEY), F.col("component").alias("person_id"))
