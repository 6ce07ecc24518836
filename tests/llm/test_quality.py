"""Quality statistics against plain counting, and verdicts on held-out documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from loanlake.llm.quality import judge_quality, score_threshold, text_statistics

TEXTS = "doc_id long, text string, score double, quality string"
LABELS = "doc_id long, quality int, toxic int"


def plain_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    again = [i for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i]]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(again), len(covered)


def test_statistics_match_plain_counting():
    rng = random.Random(31)
    parts = ["a", "b", "é", "a b c", "#", "|", "\n", "\n\n", " ", "\t", " ", " ", "\x1c", "line\n", "\x0b", "\U0001f600"]
    texts = ["", "a", "a a a", "a a a a", "x " * 10_000] + ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(1500)]
    for text in texts:
        assert text_statistics(text) == plain_statistics(text), text


def test_threshold_lies_between_good_and_bad():
    good, bad = np.array([0.1, 0.2, 0.3]), np.array([-2.0, -1.0])
    assert -1 < score_threshold(good, bad) < 0.1
    assert score_threshold(np.array([]), bad) == -np.inf
    assert score_threshold(good, np.array([])) < 0.1
    assert score_threshold(good, np.array([5.0])) < 0.1


def made_text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices(["lo", "ra", "mi", "ten", "sul"], k=rng.randint(1, 4))) for _ in range(rng.randint(60, 200))]
    return " ".join(words) if good else " ".join(w + rng.choice(["***", "$$"]) for w in words)


def test_unlabelled_documents_are_judged_like_labelled_ones(spark):
    rng = random.Random(32)
    truth = {i: i % 4 != 0 for i in range(600)}
    rows = [(i, made_text(rng, good), 0.0, "clash") for i, good in truth.items()]
    odd = [None, "", "one two", "word " * 500, made_text(rng, True)]
    rows += [(1000 + i, t, None, None) for i, t in enumerate(odd)] + [(None, made_text(rng, True), None, None), rows[1]]
    labels = [(i, int(good), 0) for i, good in truth.items() if i < 300] + [(1, 1, None), (2, None, 0), (None, 0, 0)]
    judged = judge_quality(spark.createDataFrame(rows, TEXTS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(judged) == len(rows)
    assert all(r.kept == truth[r.doc_id] and not r.base_failed for r in judged if r.doc_id in truth)
    found = {r.doc_id: (r.base_failed, r.kept) for r in judged if r.doc_id not in truth}
    assert found == {**{1000 + i: (True, False) for i in range(4)}, 1004: (False, True), None: (False, True)}


def test_without_labels_only_the_rules_count(spark):
    rng = random.Random(33)
    nothing = spark.createDataFrame([], LABELS)
    docs = spark.createDataFrame([(1, made_text(rng, False), None, None), (2, "short", None, None)], TEXTS)
    assert {r.doc_id: r.kept for r in judge_quality(docs, nothing).collect()} == {1: True, 2: False}
    assert judge_quality(spark.createDataFrame([], TEXTS), nothing).count() == 0
