"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from loanlake.llm.spelling import LETTERS, signatures, spelling_variants

TEXTS = "doc_id long, text string, word string, n long"


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] == b[:i] and a[i + (len(a) == len(b)) :] == b[i + 1 :] for i in range(len(b)))


def expected_variants(texts, min_length, min_count, dominance) -> dict:
    counts = Counter()
    for text in texts:
        counts.update(LETTERS.findall("".join(c.lower() if c.isascii() else c for c in text or "")))
    words = {w: n for w, n in counts.items() if n >= min_count and len(w) >= min_length}
    near = {w: [x for x in words if one_apart(w, x)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best and words[best] >= dominance * words[word] else None
    rows = {}
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, words[word], len(near[word]), words.get(forms[word]))
    return rows


@pytest.mark.parametrize(("min_length", "dominance"), [(7, 10), (2, 1.5)])
def test_variants_match_all_pairs(spark, min_length, dominance):
    rng = random.Random(21)
    texts = [None, "", "123 !", "ÉTUDIANT Étudiant étudiant", "a b", "aaaaaaaa aaaaaaa aaaaaaaaa " * 3, "x" * 5000 + " " + "x" * 5001 + " " + "x" * 5000]
    stems = ["".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(40)]
    for count in (3000, 250, 20, 2):  # commoner spellings first, each change rarer than the word it comes from
        for i, word in enumerate(stems):
            texts += [" ".join([word.upper() if i % 5 == 0 and word.isascii() else word] * count)]
            at = rng.randrange(len(word) + 1)
            stems[i] = word[:at] + rng.choice(["", "b", "ÿ"]) + word[at + rng.randint(0, 1) :] or "b"
    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], TEXTS)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(frame, min_length, 2, dominance).collect()}
    expected = expected_variants(texts, min_length, 2, dominance)
    assert found == expected
    assert any(form and form != root for form, root, *_ in expected.values())


def test_near_words_share_a_signature():
    rng = random.Random(22)
    for _ in range(2000):
        word = "".join(rng.choices("abcé", k=rng.randint(3, 12)))
        at = rng.randrange(len(word))
        other = word[:at] + rng.choice(["", "z", "a" + word[at]]) + word[at + 1 :]
        if other != word:
            a, b = signatures([word, other])
            assert set(a.tolist()) & set(b.tolist()), (word, other)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], TEXTS)).count() == 0
    with pytest.raises(ValueError, match="dominance"):
        spelling_variants(spark.createDataFrame([], TEXTS), dominance=1)
