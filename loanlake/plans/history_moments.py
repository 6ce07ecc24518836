"""Sums over the history join, made from one row per customer.

The history join turns each ledger row into ``a * f`` rows for a customer with
``a`` attribute and ``f`` financial rows.  Counts, sums and products over its
rows are products of such sums per table, so the join is never built.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.operators.joins import KEY
from loanlake.plans.reports import default_col

#: A variance below this share of the squared mean is rounding error: the column is constant.
CONSTANT = 1e-28


def _means(*tables: DataFrame) -> dict[str, float]:
    """The mean of every column but the key, of all tables in one job; 0 for a column without values."""
    averages = [t.agg(*[F.avg(c).alias(c) for c in t.columns if c != KEY]) for t in tables]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), averages).collect()
    return {c: next((float(r[c]) for r in rows if r[c] is not None), 0.0) for c in rows[0].asDict()}


def _centred(table: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, dict[str, float]]:
    """The columns as doubles around their own means, so that squares keep their digits."""
    doubles = table.select(KEY, *[F.col(c).cast("double").alias(c) for c in columns])
    means = _means(doubles)
    return doubles.select(KEY, *[(F.col(c) - F.lit(means[c])).alias(c) for c in columns]), means


def _pair_parts(x: str, y: str) -> dict[str, str]:
    """What a pair of columns adds up over rows that have both, as SQL."""
    return {"n": "1D", "x": x, "y": y, "xx": f"{x} * {x}", "yy": f"{y} * {y}", "xy": f"{x} * {y}"}


def _table_sums(table: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Per customer: rows, each column's count, sum and sum of squares, and for each pair the sums of ``_pair_parts``."""
    sums = [f"count(1) AS {name}_rows"]
    for x in columns:
        sums += [f"count({x}) AS {x}_n", f"sum({x}) AS {x}_x", f"sum({x} * {x}) AS {x}_xx"]
    for x, y in itertools.combinations(columns, 2):
        both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
        sums += [f"sum(CASE WHEN {both} THEN {value} END) AS {x}_{y}_{part}" for part, value in _pair_parts(x, y).items()]
    return table.groupBy(KEY).agg(*map(F.expr, sums))


def pair_moments(loans: DataFrame, attrs: DataFrame, fin: DataFrame, columns: Sequence[str], dpd: int = 30) -> DataFrame:
    """One row with ``n``, ``sxx``, ``syy`` and ``sxy`` of every pair of ``columns`` over the history join.

    ``columns`` are ``default`` and columns of ``attrs`` or ``fin``.  A pair
    counts the rows that have both values.  Columns are named as
    ``correlations`` reads them."""
    sources = {"loans": loans.select(KEY, default_col(dpd).alias("default")), "attrs": attrs, "fin": fin}
    owner = {f"c{i}": next(name for name, t in sources.items() if c in t.columns) for i, c in enumerate(columns)}
    values = {
        name: t.select(KEY, *[F.col(columns[int(c[1:])]).cast("double").alias(c) for c in owner if owner[c] == name])
        for name, t in sources.items()
    }
    means = _means(*[t for t in values.values() if len(t.columns) > 1])
    tables = {}
    for name, table in values.items():
        own = [c for c in owner if owner[c] == name]
        centred = table.select(KEY, *[(F.col(c) - F.lit(means[c])).alias(c) for c in own])
        tables[name] = _table_sums(centred, own, name)
    joined = tables["loans"].join(tables["attrs"], KEY, "left").join(tables["fin"], KEY, "left")
    # A customer without rows in a feature table still keeps one there, without values.
    rows = [f"coalesce({name}_rows, 1) AS {name}_rows" for name in tables]
    joined = joined.selectExpr(*rows, *[f"coalesce({c}, 0) AS {c}" for c in joined.columns if c != KEY and not c.endswith("_rows")])

    pairs = list(itertools.combinations_with_replacement(owner, 2))
    sums = []
    for x, y in pairs:
        if x == y:
            parts = {"n": f"{x}_n", "x": f"{x}_x", "xx": f"{x}_xx"}
        elif owner[x] == owner[y]:
            parts = {part: f"{x}_{y}_{part}" for part in _pair_parts(x, y)}
        else:
            parts = {
                "n": f"{x}_n * {y}_n", "x": f"{x}_x * {y}_n", "y": f"{x}_n * {y}_x",
                "xx": f"{x}_xx * {y}_n", "yy": f"{x}_n * {y}_xx", "xy": f"{x}_x * {y}_x",
            }
        met = "".join(f" * {name}_rows" for name in tables if name not in (owner[x], owner[y]))
        sums += [f"sum(CAST({value}{met} AS DOUBLE)) AS {x}_{y}_{part}" for part, value in parts.items()]
    total = joined.agg(*map(F.expr, sums))

    def spread(pair: str, square: str, a: str, b: str, size: float) -> str:
        value = f"({pair}_{square} - try_divide({pair}_{a} * {pair}_{b}, {pair}_n))"
        return f"CASE WHEN abs{value} > {CONSTANT * size!r}D * {pair}_n THEN {value} ELSE 0D END"

    moments = []
    for x, y in pairs:
        pair, at = f"{x}_{y}", f"{x[1:]}_{y[1:]}"
        sxx = spread(pair, "xx", "x", "x", means[x] ** 2)
        syy, sxy = (sxx, sxx) if x == y else (spread(pair, "yy", "y", "y", means[y] ** 2), spread(pair, "xy", "x", "y", 0.0))
        moments += [f"{pair}_n AS n_{at}", f"{sxx} AS sxx_{at}", f"{syy} AS syy_{at}", f"{sxy} AS sxy_{at}"]
    return total.selectExpr(*moments)


def complete_moments(
    loans: DataFrame, attrs: DataFrame, fin: DataFrame, age: str, amounts: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature over the history join's complete rows."""
    ages, means = _centred(attrs.where(F.col(age).isNotNull()), [age])
    complete, found = _centred(fin.dropna(subset=list(amounts)), amounts)
    means |= found
    sides = [(ages, [age], "age_rows"), (complete, list(amounts), "amount_rows")]
    joined = loans.groupBy(KEY).agg(F.count(F.lit(1)).alias("ledger_rows"))
    for table, columns, rows in sides:
        sums = [F.sum(F.col(c) ** p).alias(f"{c}|{p}") for c in columns for p in (1, 2)]
        joined = joined.join(table.groupBy(KEY).agg(F.count(F.lit(1)).alias(rows), *sums), KEY)
    weight = {age: F.col("ledger_rows") * F.col("amount_rows")} | {c: F.col("ledger_rows") * F.col("age_rows") for c in amounts}
    total = joined.agg(
        F.sum((F.col("ledger_rows") * F.col("age_rows") * F.col("amount_rows")).cast("double")).alias("n"),
        *[F.sum(F.col(f"`{c}|{p}`") * w).alias(f"{c}|{p}") for c, w in weight.items() for p in (1, 2)],
    ).first()
    out = {}
    for c in weight:
        n = total["n"] or 1.0
        shift, square = (total[f"{c}|1"] or 0.0) / n, (total[f"{c}|2"] or 0.0) / n
        variance = square - shift * shift
        out[c] = means[c] + shift, variance**0.5 if variance > CONSTANT * means[c] ** 2 and variance > 0 else 0.0
    return out
