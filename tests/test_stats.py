"""Feature statistics against direct computations on small built rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from loanlake import jobs
from loanlake.plans import stats
from loanlake.plans.history_moments import pair_moments
from loanlake.plans.mutual_information import mutual_information, value_counts

EULER = 0.5772156649015329


def psi_int(n: int) -> float:
    """Digamma at a positive integer: -gamma + 1 + 1/2 + ... + 1/(n-1)."""
    return -EULER + sum(1.0 / j for j in range(1, n))


def brute_force_mi(x: np.ndarray, y: np.ndarray, k: int = 3) -> float:
    """The mixed continuous/discrete nearest-neighbour estimator, all pairs."""
    keep = np.array([np.sum(y == c) > 1 for c in y])
    x, y = x[keep], y[keep]
    n = len(x)
    terms = []
    for i in range(n):
        same = np.where(y == y[i])[0]
        others = np.abs(x[same[same != i]] - x[i])
        ki = min(k, len(same) - 1)
        d = np.sort(others)[ki - 1]
        m = int(np.sum(np.abs(x - x[i]) < d))
        terms.append((psi_int(ki), psi_int(len(same)), psi_int(max(m, 1))))
    t = np.array(terms)
    return max(0.0, psi_int(n) + t[:, 0].mean() - t[:, 1].mean() - t[:, 2].mean())


def scores(frame, features) -> dict[str, float]:
    return {r.Feature: r.Importance for r in mutual_information(value_counts(frame, features), features).collect()}


def test_mutual_information_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 400
    y = rng.integers(0, 2, n)
    informative = rng.normal(0, 1, n) + 1.5 * y
    noise = rng.normal(50, 10, n)
    rows = [(int(y[i]), float(informative[i]), float(noise[i])) for i in range(n)]
    # One odd row: a class of a single row is left out by the estimator.
    rows.append((7, 0.123, 49.0))
    frame = spark.createDataFrame(rows, "default int, a double, b double")
    got = scores(frame, ("a", "b"))
    xs_y = np.array([r[0] for r in rows])
    for col, idx in (("a", 1), ("b", 2)):
        xs = np.array([r[idx] for r in rows])
        assert got[col] == pytest.approx(brute_force_mi(xs, xs_y), abs=1e-6)
    assert got["a"] > got["b"]


def test_standardize_matches_numpy(spark, feed_dir):
    rows = stats.complete_rows(jobs.analysis_frame(spark, feed_dir)).select(*stats.SCORE_FEATURES).toPandas()
    expected = rows.to_numpy(float)
    expected = (expected - expected.mean(axis=0)) / expected.std(axis=0)
    got = jobs.standardize_features(spark, feed_dir).drop("default").toPandas().to_numpy()
    assert len(got) == len(expected)
    assert np.allclose(np.sort(got, axis=0), np.sort(expected, axis=0))


def test_constant_feature_standardizes_to_zero(spark):
    frame = spark.createDataFrame([(1, 2.5), (0, 2.5), (0, None)], "default int, a double")
    assert stats.standardize(frame, {"a": (2.5, 0.0)}).collect() == [(1, 0.0), (0, 0.0)]


def test_history_correlation_equals_that_of_the_joined_rows(spark, feed_dir):
    joined = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(jobs.analysis_frame(spark, feed_dir)).collect()}
    got = {(r.col_a, r.col_b): r.corr for r in jobs.correlation_matrix(spark, feed_dir).collect()}
    assert got == pytest.approx(joined, abs=1e-9)


def test_constant_column_has_no_correlation(spark):
    loans = spark.createDataFrame([("c", 40), ("c", 0), ("d", 0), (None, 50)], "Customer_ID string, dpd int")
    attrs = spark.createDataFrame([("c", 0.1), ("d", 0.1), ("e", 5.0)], "Customer_ID string, age float")
    fin = spark.createDataFrame([("c", 1.0), ("d", 2.0)], "Customer_ID string, income float")
    cols = ("default", "age", "income")
    got = {(r.col_a, r.col_b): r.corr for r in stats.correlations(pair_moments(loans, attrs, fin, cols), cols).collect()}
    assert got["default", "income"] == pytest.approx(-0.5)
    assert got["age", "income"] is None and got["age", "age"] is None and got["default", "default"] == 1


def test_feature_ranking_lowest_first(spark):
    scores = spark.createDataFrame([("x", 0.5), ("y", 0.1), ("z", 0.1)], "Feature string, Importance double")
    got = [(r.position, r.Feature) for r in stats.feature_ranking(scores).collect()]
    assert got == [(1, "y"), (2, "z"), (3, "x")]


def test_correlation_matches_numpy(spark):
    rng = np.random.default_rng(11)
    a = rng.normal(0, 1, 300)
    b = 0.6 * a + rng.normal(0, 1, 300)
    rows = [(float(a[i]), float(b[i])) for i in range(300)] + [(None, 1.0)]
    frame = spark.createDataFrame(rows, "a double, b double")
    got = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(frame, cols=("a", "b")).collect()}
    assert got[("a", "b")] == pytest.approx(float(np.corrcoef(a, b)[0, 1]), abs=1e-9)
    assert got[("a", "a")] == pytest.approx(1.0)
    assert math.isclose(got[("b", "a")], got[("a", "b")])


def _noisy_brute_force(x: np.ndarray, y: np.ndarray, rng, k: int = 3) -> float:
    """All-pairs estimate after scaling and independent tiny noise that breaks ties."""
    keep = np.array([np.sum(y == c) > 1 for c in y])
    x, y = x[keep].astype(float), y[keep]
    sd = x.std()
    if sd > 0:
        x = x / sd
    x = x + 1e-10 * max(1.0, float(np.mean(np.abs(x)))) * rng.normal(size=len(x))
    n = len(x)
    dist = np.abs(x[:, None] - x[None, :])
    psi_k, psi_n, psi_m = [], [], []
    for i in range(n):
        same = y == y[i]
        same[i] = False
        n_i = int(same.sum()) + 1
        k_i = min(k, n_i - 1)
        d = np.partition(dist[i, same], k_i - 1)[k_i - 1]
        m = int(np.sum(dist[i] < d))
        psi_k.append(psi_int(k_i))
        psi_n.append(psi_int(n_i))
        psi_m.append(psi_int(max(m, 1)))
    return max(0.0, psi_int(n) + np.mean(psi_k) - np.mean(psi_n) - np.mean(psi_m))


def test_mutual_information_on_analysis_rows(spark, feed_dir):
    frame = jobs.analysis_frame(spark, feed_dir)
    got = {r.Feature: r.Importance for r in jobs.mutual_information_scores(spark, feed_dir).collect()}
    assert got == pytest.approx(scores(frame, stats.SCORE_FEATURES))
    rows = stats.complete_rows(frame).select("default", *stats.SCORE_FEATURES).toPandas()
    rng = np.random.default_rng(5)
    y = rows["default"].to_numpy()
    for feature in stats.SCORE_FEATURES:
        expected = _noisy_brute_force(rows[feature].to_numpy(dtype=float), y, rng)
        assert abs(got[feature] - expected) <= max(0.02, 0.05 * abs(expected)), feature


def test_unrelated_ties_score_near_zero(spark):
    # Thirty million rows in eight values and two classes, independent of each other.
    rows = [("a", float(v), y, 1_000_000 * (1 + v % 3) * (9 if y == 0 else 1)) for v in range(8) for y in (0, 1)]
    counts = spark.createDataFrame(rows, "feature string, value double, y int, rows long")
    assert mutual_information(counts, ("a", "missing")).collect() == [("a", pytest.approx(0, abs=1e-3)), ("missing", 0.0)]


def test_partly_tied_values_match_noise(spark):
    rng = np.random.default_rng(13)
    y = (rng.random(900) < 0.15).astype(int)
    x = rng.integers(0, 120, 900) + 8 * y
    frame = spark.createDataFrame([(int(a), int(b)) for a, b in zip(y, x)], "default int, a int")
    expected = np.mean([_noisy_brute_force(x, y, np.random.default_rng(s)) for s in range(5)])
    assert scores(frame, ("a",))["a"] == pytest.approx(expected, abs=0.01)
