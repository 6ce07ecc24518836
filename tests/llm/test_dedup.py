"""Deduplication operators against brute force over small rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from loanlake.llm.embedding_dedup import similar_vectors
from loanlake.llm.exact_dedup import build_perfect_hash, exact_copies, perfect_slots
from loanlake.llm.simhash_dedup import near_links, simhash_groups
from loanlake.llm.substring_dedup import remove_repeats
from loanlake.operators.components import connected_components

TEXTS = "doc_id long, text string, lang string"


def smallest_reachable(ids, linked) -> dict:
    """``{id: smallest id reachable}``; ``linked`` tells whether two positions link."""
    label = list(ids)
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            best = min(label[j] for j in range(len(ids)) if i == j or linked[i][j])
            changed |= best < label[i]
            label[i] = min(label[i], best)
    return dict(zip(ids, label))


def test_components_match_search_on_random_links(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    links += [(500, i) for i in range(501, 560)] + [(7, 7)]
    linked = np.zeros((600, 600), bool)
    for a, b in links:
        linked[a, b] = linked[b, a] = True
    expected = smallest_reachable(range(600), linked)
    found = dict(connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect())
    assert found == {n: c for n, c in expected.items() if n != c}


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_perfect_hash_fills_every_slot_once():
    words = np.random.default_rng(1).integers(0, 2**63, (5000, 4), dtype=np.uint64)
    levels, slots = build_perfect_hash(words)
    assert sorted(slots) == list(range(5000))
    assert (perfect_slots(words, levels) == slots).all()


def test_equal_texts_group_across_history_and_arrivals(spark):
    texts = ["a b", "a  b", "a\t\n b", "a b ", "", None, " ", "c", "c", "a b", "x" * 50_000, "x" * 50_000]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(3, "a b ", "en")]
    docs = spark.createDataFrame(rows, TEXTS)
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, _ in rows}
    for border in (-1, 4, 100):
        found = exact_copies(docs.where(f"doc_id > {border}"), docs.where(f"doc_id <= {border}"), shards=3).collect()
        assert len(found) == len(rows)
        for row in found:
            same = [i for i, t, _ in rows if normal[i] == normal[row.doc_id]]
            assert (row.keep_id, row.copies, row.kept) == (min(same), len(same), row.doc_id == min(same))
            assert bytes(row.digest) == hashlib.sha256(normal[row.doc_id].encode()).digest()


def test_equal_texts_of_nothing(spark):
    nothing = spark.createDataFrame([], TEXTS)
    assert exact_copies(nothing, nothing).count() == 0


def simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)] + ["Éa", "ZZ"]
    texts = [None, "", " \n", "One", "one", "two words", "a b c d"]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([5, 200, 900]))
        for _ in range(3):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    prints = [simhash(t) for t in texts]
    expected = smallest_reachable(range(len(texts)), [[(a ^ b).bit_count() <= 3 for b in prints] for a in prints])
    found = simhash_groups(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], TEXTS)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < len(texts) - 40


def test_vantage_point_search_loses_no_pair(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 900, dtype=np.uint64)
    near = centres[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (900, 3), dtype=np.uint64))
    near[:, 2] ^= np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64)
    points = np.unique(np.concatenate([centres, near.ravel(), centres[0] ^ np.arange(512, dtype=np.uint64)]))
    frame = spark.createDataFrame([(i, int(p)) for i, p in enumerate(points.view(np.int64))], "node long, fingerprint long")
    components = dict(connected_components(near_links(frame, 3)).collect())
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points[None]) <= 3)
    assert all(components.get(i, i) == components.get(j, j) for i, j in zip(a.tolist(), b.tolist()))
    assert len({components.get(i, i) for i in range(len(points))}) > 800


def test_simhash_of_nothing(spark):
    assert simhash_groups(spark.createDataFrame([], TEXTS)).count() == 0


@pytest.mark.parametrize("cell_size", [40, 8192])
def test_similar_vectors_match_brute_force(spark, cell_size):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 8))
    vectors = [list(map(float, c + rng.normal(size=8) * rng.choice([0.05, 0.3]))) for c in centres for _ in range(7)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]], [1e-200] * 8, [1e200] * 8, [1.0] * 8]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf"), *[1.0] * 7], [None, *[1.0] * 7], [1.0] * 3, [2.0] * 3]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    size = len(rows)
    linked = np.zeros((size, size), bool)
    units = np.array([np.array(v) / max(map(abs, v)) for v in vectors])
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked[: len(vectors), : len(vectors)] = units @ units.T >= 0.9
    linked[size - 1, size - 2] = linked[size - 2, size - 1] = True
    np.fill_diagonal(linked, False)
    component = smallest_reachable(range(size), linked)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(frame, 0.9, cell_size).collect()}
    assert found == {i: (int(linked[i].sum()), component[i], component[i] == i) for i in range(size)}


def test_similar_vectors_of_nothing(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def without_repeats(texts: dict[int, bytes]) -> dict[int, tuple[bytes, int]]:
    """Bytes left and number of cuts, from a set of all windows seen so far."""
    seen, left = set(), {}
    for doc, text in sorted(texts.items()):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 99):
            gone[i : i + 100] |= text[i : i + 100] in seen
            seen.add(text[i : i + 100])
        left[doc] = np.frombuffer(text, np.uint8)[~gone].tobytes(), int((np.diff(gone.astype(int), prepend=0) == 1).sum())
    return left


@pytest.mark.parametrize("crowded", [3, 10_000])
def test_repeats_are_removed_to_the_byte(spark, crowded):
    rng = random.Random(6)

    def noise(size):
        return "".join(rng.choice("abcdefghijklmnopqrstuvwxyz é") for _ in range(size))

    quoted, edge = noise(260), noise(99)
    texts = [noise(rng.choice([40, 150, 400])) + quoted + noise(rng.choice([0, 1, 130])) for _ in range(30)]
    texts += [edge + "1", edge + "2", "a" * 700, "b" + "a" * 300, "ab" * 200, quoted[:99], quoted[1:101], "", None]
    texts += [noise(70) + quoted[k : k + 120] + noise(70) for k in range(0, 140, 7)] + [noise(3000)] * 2 + [noise(300_000)] * 2 + ["\0" * 150] * 2
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    expected = without_repeats({i: (t or "").encode() for i, t, _ in rows})
    docs = spark.createDataFrame([*rows, rows[2]], TEXTS)
    found = remove_repeats(docs, crowded).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in found} == expected


def test_texts_without_a_common_window_stay_whole(spark):
    # Made-up letters: under a polynomial hash with known coefficients, both texts have the same 64 bits.
    texts = [
        "pbskqoolsxraixkbfuouxwjcidqhvfgvasmpavnchlflsvpaajfdhdbscogfxubllogshvfkzmulkrcpsklczblxwxvuxyjraaaa",
        "uzxbjknciijgdinwqsxvpzdailwvwnslasmpavnchlflsvpaajfdhdbscogfxubltikbfipvkknwaaiiiepimeisanxmnewnaaaa",
    ]
    found = remove_repeats(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], TEXTS)).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == dict(enumerate(texts))


def test_repeats_of_nothing(spark):
    assert remove_repeats(spark.createDataFrame([], TEXTS)).count() == 0
