"""Rank statistics, bands and feature order against brute force over small rows."""

from __future__ import annotations

import itertools
from fractions import Fraction

import numpy as np
import pytest

from loanlake import jobs
from loanlake.operators.ranks import totals_below
from loanlake.plans import bands, scorecard
from loanlake.plans.persons import same_persons


def test_totals_below_span_tasks(spark):
    rng = np.random.default_rng(1)
    rows = [(g, float(v), int(rng.integers(1, 9))) for g, n in (("a", 300), ("b", 1), ("c", 40)) for v in range(n)]
    found = totals_below(spark.createDataFrame(rows, "g string, v double, n long").repartition(5), "g", "v", ["n"]).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.n_below == sum(n for g, v, n in rows if g == r.g and v < r.v)
        assert r.n_total == sum(n for g, _, n in rows if g == r.g)


def test_rank_power_counts_every_pair(spark):
    rng = np.random.default_rng(2)
    rows = [(int(g), float(s), int(d)) for g, s, d in zip(rng.integers(0, 3, 400), rng.integers(0, 20, 400) / 7, rng.integers(0, 2, 400))]
    rows += [(9, 0.5, 1), (9, 0.6, 1)]  # no other rows to compare with
    found = {r.g: r for r in scorecard.rank_power(spark.createDataFrame(rows, "g int, s double, default int"), "g", "s").collect()}
    for g in range(3):
        bad, good = ([s for h, s, d in rows if h == g and d == y] for y in (1, 0))
        auc = np.mean([(b > o) + (b == o) / 2 for b in bad for o in good])
        ks = max(abs(np.mean([b <= s for b in bad]) - np.mean([o <= s for o in good])) for s in bad + good)
        assert (found[g].scored_rows, found[g].defaults) == (len(bad) + len(good), len(bad))
        assert found[g].auc == pytest.approx(auc) and found[g].ks == pytest.approx(ks)
    assert (found[9].scored_rows, found[9].auc, found[9].ks) == (2, None, None)


def test_later_rows_take_no_part_in_the_fit(spark, feed_dir):
    rows = jobs._labels_at_start(spark, feed_dir, jobs.stats.SCORE_FEATURES[1:]).dropna().toPandas()
    early = rows[rows["snapshot_date"] < jobs.dt.date(2024, 1, 1)]
    x, y = early[list(jobs.stats.SCORE_FEATURES)].to_numpy(float), early["default"].to_numpy(float)
    mean, deviation = x.mean(axis=0), x.std(axis=0)
    design, weights = np.column_stack([np.ones(len(x)), (x - mean) / deviation]), np.zeros(5)
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-design @ weights))
        weights += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design, design.T @ (y - p))
    later = rows[[d is not None and d >= jobs.dt.date(2024, 1, 1) for d in rows["loan_start_date"]]].copy()
    later["score"] = (later[list(jobs.stats.SCORE_FEATURES)].to_numpy(float) - mean) / deviation @ weights[1:]
    found = jobs.scorecard_validation(spark, feed_dir).collect()
    assert sum(r.scored_rows for r in found) == len(later) > 0
    for r in found:
        month = later[[d.replace(day=1) == r.start_month for d in later["loan_start_date"]]]
        bad, good = month["score"][month["default"] == 1], month["score"][month["default"] == 0]
        pairs = [(b > g) + (abs(b - g) < 1e-9) / 2 for b in bad for g in good]
        assert r.auc == (pytest.approx(np.mean(pairs), abs=0.01) if pairs else None)


def _least_error(parts, falling):
    """The best monotone fit by trying every way to join neighbours."""
    best = None
    for cuts in itertools.product((False, True), repeat=len(parts) - 1):
        runs = [[parts[0]]]
        for part, new in zip(parts[1:], cuts):
            runs.append([part]) if new else runs[-1].append(part)
        sums = [(sum(n for n, _ in run), sum(d for _, d in run)) for run in runs]
        rates = [Fraction(d, n) for n, d in sums]
        if all(a > b if falling else a < b for a, b in zip(rates, rates[1:])):
            error = -sum(Fraction(d * d, n) for n, d in sums)
            best = min(best or (error, [len(r) for r in runs]), (error, [len(r) for r in runs]))
    return best


def test_bands_are_the_best_monotone_fit():
    rng = np.random.default_rng(3)
    for _ in range(60):
        parts = [(int(n), int(rng.integers(0, n + 1))) for n in rng.integers(1, 9, rng.integers(1, 9))]
        rising, falling = _least_error(parts, False), _least_error(parts, True)
        assert bands.best_bands(parts) == (falling if falling[0] < rising[0] else rising)[1]
    assert bands.best_bands([(4, 1), (4, 3), (4, 1)]) == [1, 2]  # both directions fit alike


def test_bands_hold_every_row_once(spark):
    values = [(int(v % 7 > 3), float(v // 3)) for v in range(200)] + [(1, None)] * 5 + [(0, 3.0)] * 90
    found = sorted(bands.monotone_bands(spark.createDataFrame(values, "default int, x double"), ["x"]).collect(), key=lambda r: r.band)
    assert (found[0].band, found[0].low, found[0].row_count, found[0].default_rate) == (0, None, 5, 1.0)
    for r in found[1:]:
        inside = [d for d, x in values if x is not None and r.low <= x <= r.high]
        assert (r.row_count, r.defaults) == (len(inside), sum(inside))
    assert sum(r.row_count for r in found) == len(values)
    rates = [r.default_rate for r in found[1:]]
    assert rates in (sorted(rates), sorted(rates, reverse=True))


def test_copied_features_come_last(spark):
    rng = np.random.default_rng(4)
    y = rng.integers(0, 2, 3000)
    strong, weak = y + rng.normal(0, 0.8, 3000), y + rng.normal(0, 2.0, 3000)
    rows = [(int(d), float(a), float(a * 2), None if i % 50 == 0 else float(b)) for i, (d, a, b) in enumerate(zip(y, strong, weak))]
    found = bands.selection_order(spark.createDataFrame(rows, "default int, strong double, copied double, weak double"), ["weak", "strong", "copied"]).collect()
    assert [r.Feature for r in found] == ["copied", "weak", "strong"]

    classes = (np.argsort(np.argsort(strong)) * 10) // len(y)
    joint = np.zeros((10, 2))
    np.add.at(joint, (classes, y), 1 / len(y))
    expected = sum(p * np.log(p / (joint[i].sum() * joint[:, j].sum())) for (i, j), p in np.ndenumerate(joint) if p)
    assert found[0].relevance == found[2].relevance == pytest.approx(expected)
    # A copy says as much about its original as its own ten even classes hold.
    assert found[2].redundancy > np.log(10) / 2


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_same_persons_match_all_pairs(spark):
    # Made-up people; numbers and names differ in no, one or two places.
    rng = np.random.default_rng(5)
    names = ["Ann Öst", "Ann Ost", "nn Öst", "Bo", "o", "", " Bo ", "Cleo Marr", "Cleo Mar", "Cleo Narr", None]
    numbers = ["900-11-2222", "900-11-2223", "900-11-3223", "910-11-2222", "#F%$D@*&8", "900-11-222", "900-11-2222\n", None]
    rows = [(f"C{i:03d}", names[rng.integers(len(names))], numbers[rng.integers(len(numbers))]) for i in range(60)]
    rows += [(f"D{i:02d}", "Many Names", "999-99-9999") for i in range(40)] + rows[:10] + [("C001", "Many Name", "999-99-9990")]

    person = {c: c for c, *_ in rows}
    usable = [(c, n.strip(" "), s) for c, n, s in rows if n is not None and s in ("999-99-9999", "999-99-9990", *numbers[:4])]
    for a, b in itertools.combinations(usable, 2):
        if a[0] != b[0] and _edits(a[1], b[1]) <= 1 and _edits(a[2], b[2]) <= 1:
            low, high = sorted((person[a[0]], person[b[0]]))
            person = {c: low if p == high else p for c, p in person.items()}
    sizes = {p: list(person.values()).count(p) for p in person.values()}
    expected = {(c, p) for c, p in person.items() if sizes[p] > 1}
    found = same_persons(spark.createDataFrame(rows, "Customer_ID string, Name string, SSN string")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
