"""Group spelling variants of words by exact signatures of their letters.

Two spellings are near if one inserted, deleted or replaced character turns
one into the other.  Seen as binary vectors over (letter, occurrence), the
letter multisets of near words then differ in at most two places: two if the
words have equal lengths, one if not.  The places are dealt into parts, and a
word's signatures are all selections that leave out as many parts as may
differ.  Near words therefore share a signature, whatever the difference.

Many unrelated words are built from the same letters, so a signature also
holds the half of the word that the difference leaves alone, the first or the
last.  Words are joined on equal signatures and every pair is checked.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.tables import settle

LETTERS = re.compile("[a-zÀ-ÿ]+")

#: Parts that the letters of two words are dealt into: of equal lengths, and of lengths one apart.
SAME_LENGTH_PARTS, OTHER_LENGTH_PARTS = 4, 2

#: Distinct words counted in a task before they are passed on.
COUNTED_AT_ONCE = 1 << 17

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in ``text``, A-Z taken as a-z."""

    def passed_on(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes changes A-Z only.
                counts.update(LETTERS.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield passed_on(counts)
                    counts = Counter()
        yield passed_on(counts)

    return texts.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _mixed(*values: np.ndarray | int) -> np.ndarray:
    made = np.uint64(0)
    for value in values:
        made = (made ^ np.asarray(value).astype(np.uint64)) * _FACTOR
        made = made ^ (made >> np.uint64(29))
    return made


def signatures(words: list[str]) -> np.ndarray:
    """The signatures of each word, as rows of 64-bit hashes.  Words need two characters at least."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    ends = np.cumsum(size)
    begins, word = ends - size, np.repeat(np.arange(len(words)), size)

    def total(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        return sums[end] - sums[start]

    with np.errstate(over="ignore"):
        # The binary vector: each letter with the number of its occurrence in the word.
        order = np.lexsort((letters, word))
        sorted_letters = letters[order]
        new = np.ones(len(letters), bool)
        new[1:] = (sorted_letters[1:] != sorted_letters[:-1]) | (word[1:] != word[:-1])
        first = np.flatnonzero(new)
        occurrence = np.arange(len(letters)) - np.repeat(first, np.diff(first, append=len(letters)))
        places, dealt = _mixed(sorted_letters, occurrence), sorted_letters + occurrence

        # Halves: the sum of each character's hash with its distance from the word's start or end.
        from_start = np.arange(len(letters)) - begins[word]
        forward, backward = _mixed(letters, from_start), _mixed(letters, size[word] - from_start)

        def keys(kind: int, length: np.ndarray, parts: int, differing: int) -> Iterator[np.ndarray]:
            half = length // 2
            halves = total(forward, begins, begins + half), total(backward, ends - half, ends)
            sums = [total(np.where(dealt % parts == p, places, np.uint64(0)), begins, ends) for p in range(parts)]
            for chosen in itertools.combinations(range(parts), parts - differing):
                letters_kept = np.sum([sums[p] for p in chosen], axis=0, dtype=np.uint64)
                for side, text in enumerate(halves):
                    yield _mixed(kind, side, sum(1 << p for p in chosen), length, text, letters_kept)

        made = [
            *keys(0, size, SAME_LENGTH_PARTS, 2),
            *keys(1, size, OTHER_LENGTH_PARTS, 1),  # as the shorter word of a pair
            *keys(1, size - 1, OTHER_LENGTH_PARTS, 1),  # as the longer one
        ]
    return np.stack(made, axis=1)


def near_words(words: DataFrame) -> DataFrame:
    """Every word with each near word: ``word``, ``near`` and the near word's ``n``; ``words`` are distinct."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = signatures(batch.column(0).to_pylist())
                offsets = np.arange(0, made.size + 1, made.shape[1], dtype=np.int32)
                keys = pa.ListArray.from_arrays(offsets, made.astype(np.uint64).view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, keys], names=["word", "n", "signatures"])

    signed = words.select("word", "n").mapInArrow(run, "word string, n long, signatures array<long>")
    signed = signed.select(F.explode("signatures").alias("signature"), "word", "n")
    a, b = signed.alias("a"), signed.alias("b")
    alike = (F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = a.join(b, "signature").where(alike).select(F.struct("a.word", "a.n").alias("a"), F.struct("b.word", "b.n").alias("b"))
    # Both directions are made of one row, so the join runs once.
    both = [F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("n")) for x, y in ("ab", "ba")]
    return pairs.distinct().select(F.inline(F.array(*both)))


def spelling_variants(texts: DataFrame, min_length: int = 7, min_count: int = 2, dominance: float = 10) -> DataFrame:
    """One row per word of at least ``min_length`` characters that occurs ``min_count`` times in ``text``.

    ``form`` is the near word with the largest count (the first in code-point
    order among equals), if it occurs ``dominance`` times as often as the word
    itself; ``root`` is where the forms lead in the end.  ``n``, ``n_near`` and
    ``form_n`` are the word's count, its number of near words and its form's
    count.  NULL texts have no words; other columns are ignored.
    """
    if dominance <= 1 or min_length < 2 or min_count < 1:
        raise ValueError("dominance must be above 1, min_length at least 2 and min_count at least 1")
    enough = (F.col("n") >= min_count) & (F.char_length("word") >= min_length)
    words = settle(word_counts(texts).where(enough))
    best = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    led = -F.col("best.n") >= F.lit(dominance) * F.col("n")
    chosen = settle(
        words.join(near, "word", "left").select(
            "word",
            F.when(led, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(led, -F.col("best.n")).alias("form_n"),
        )
    )
    # Counts grow by the dominance along every chain of forms, so the largest count bounds its
    # length; each round doubles the steps taken.
    roots = chosen.where("form is not null").select("word", F.col("form").alias("root"))
    most = chosen.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1, math.log(most, dominance))))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = settle(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return chosen.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
