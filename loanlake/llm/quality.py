"""Quality of texts: fixed rules, then a likelihood ratio of hashed n-grams.

Two multinomials over hashed n-grams are counted: one over trusted documents,
one over the whole corpus.  A text's score is the mean, over its n-grams, of
the logarithm of how much likelier they are among the trusted ones.  Texts
below a fixed threshold go, the same ones in every run; nothing is drawn.

N-grams are single tokens and pairs of neighbours, where a token is a run of
word characters or of other visible ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.tables import settle

TOKEN = re.compile(r"\w+|[^\w\s]+")
SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"

#: Hashed n-grams fall into this many buckets, so the counts have a fixed size.
BUCKETS = 1 << 16

#: Labelled documents that may teach the target and the threshold.
LABELLED = 100_000

#: Share of the trusted documents that the threshold may cost at most.
TRUSTED_LOSS = 0.002

MIN_WORDS, MAX_REPEATED = 50, 0.5

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def ngram_buckets(text: str) -> np.ndarray:
    """The bucket of every token and of every pair of neighbouring tokens."""
    index: dict[str, int] = {}
    ids = [index.setdefault(t, len(index)) for t in TOKEN.findall(text)]
    hashes = np.fromiter((zlib.crc32(t.encode()) for t in index), np.uint64, len(index))[ids] if ids else np.empty(0, np.uint64)
    pairs = hashes[:-1] * np.uint64(0x9E3779B1) + hashes[1:] + np.uint64(1)
    mixed = np.concatenate([hashes, pairs]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(48)).astype(np.int64)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text has at least twice."""
    if len(words) < 4:
        return 0
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    # Two steps, so that numbers stay small in texts of any length.
    _, pairs = np.unique(ids[:-1] * len(index) + ids[1:], return_inverse=True)
    _, window, count = np.unique(pairs[:-1] * len(index) + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    covered = np.zeros(len(words), bool)
    for offset in range(3):
        covered[offset : offset + len(again)] |= again
    return int(covered.sum())


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines that repeat an earlier one, and words in repeated windows."""
    words = text.encode().split()  # bytes are parted at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@dataclass(frozen=True)
class QualityModel:
    """``log_ratio`` of each bucket; without trusted documents every score is 0."""

    log_ratio: np.ndarray

    def score(self, text: str) -> float:
        buckets = ngram_buckets(text)
        return float(self.log_ratio[buckets].mean()) if len(buckets) else 0.0


def labelled_sample(labels: DataFrame, size: int = LABELLED) -> dict[str, np.ndarray]:
    """Sorted ids of at most ``size`` labelled documents by what they serve for.

    ``target`` and ``good`` are two halves of the trusted documents, good and
    not toxic: one teaches the n-grams, the other, which the model has not
    seen, the threshold, as do the ``bad`` ones.  Those with the smallest
    hashes are taken, so the sample is the same in every run."""
    trusted = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0
    use = F.when(trusted & half, "target").when(trusted, "good").when(F.col("quality") == 0, "bad")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), use.alias("use")).dropna()
    # Of contradicting labels, the worse one counts.
    rows = known.groupBy("doc_id").agg(F.min("use").alias("use")).orderBy(F.xxhash64("doc_id")).limit(size).toPandas()
    return {use: np.sort(rows["doc_id"][rows["use"] == use].to_numpy(np.int64)) for use in ("target", "good", "bad")}


def _found_in(ids: np.ndarray, doc_id: int | None) -> bool:
    at = np.searchsorted(ids, doc_id) if doc_id is not None else len(ids)
    return bool(at < len(ids) and ids[at] == doc_id)


def learn_quality(documents: DataFrame, trusted: np.ndarray) -> QualityModel:
    """Count the n-grams of all ``documents`` and of those whose ids are in ``trusted`` (sorted).

    A task sends one row per bucket.  Buckets that the trusted documents use
    rarely lean towards the corpus by one n-gram per bucket on average."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                found = np.bincount(ngram_buckets(text.as_py()), minlength=BUCKETS) if text.as_py() else 0
                corpus += found
                if _found_in(trusted, doc_id.as_py()):
                    target += found
        used = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(corpus[used]), pa.array(target[used])], names=["bucket", "corpus", "target"]
        )

    counted = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "bucket long, corpus long, target long")
    total = counted.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toArrow()
    corpus, target = np.ones(BUCKETS), np.zeros(BUCKETS)
    corpus[total["bucket"].to_numpy()] += total["corpus"].to_numpy()
    target[total["bucket"].to_numpy()] = total["target"].to_numpy()
    corpus /= corpus.sum()
    smoothed = (target + BUCKETS * corpus) / (target.sum() + BUCKETS)
    return QualityModel(np.log(smoothed / corpus).astype(np.float32))


def score_texts(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, the statistics of every whole text, and its ``score``; NULL is a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            columns = list(zip(*map(text_statistics, texts))) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns), pa.array(map(model.score, texts), pa.float64())],
                names=["doc_id", *(c.split()[0] for c in STATISTICS.split(", ")), "score"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {STATISTICS}, score double")


def score_threshold(good: np.ndarray, bad: np.ndarray, loss: float = TRUSTED_LOSS) -> float:
    """The threshold that parts good from bad scores best and keeps all but ``loss`` of the good ones.

    Of equally good thresholds the middle of the widest gap is taken; without
    good scores nothing is dropped."""
    if not len(good):
        return -np.inf
    good, bad = np.sort(good), np.sort(bad)
    highest = good[int(loss * len(good))]
    if not len(bad) or bad[0] >= highest:
        return float(highest - good.std())
    cuts = np.unique(np.concatenate([good[good <= highest], bad[bad <= highest]]))
    wrong = np.searchsorted(good, cuts) / len(good) + 1 - np.searchsorted(bad, cuts) / len(bad)
    best = np.flatnonzero(wrong == wrong.min())
    below = np.where(best > 0, cuts[best - 1], cuts[best])
    widest = np.argmax(cuts[best] - below)
    return float((cuts[best][widest] + below[widest]) / 2)


def judge_quality(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> DataFrame:
    """Judge every document: its statistics, ``score``, ``base_failed`` and ``kept``.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic`` (0 or 1).  A text fails the fixed rules if it has
    fewer than ``MIN_WORDS`` words or if more than half of them lie in repeated
    windows.  Others are kept if their score reaches the threshold that the
    labelled documents set; without trusted ones, all are.  At most
    ``labelled`` labelled documents are used; the corpus counts cover every
    text.  Other columns are ignored, and each row gets one row.
    """
    sample = labelled_sample(labels, labelled)
    scored = settle(score_texts(documents, learn_quality(documents, sample["target"])))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = scored.withColumn("base_failed", failed)
    uses = pa.table({"doc_id": np.concatenate([sample["good"], sample["bad"]]), "good": np.arange(len(sample["good"]) + len(sample["bad"])) < len(sample["good"])})
    taught = (
        judged.where("not base_failed")
        .join(documents.sparkSession.createDataFrame(uses), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.min("score").alias("score"))
        .toPandas()
    )
    good = taught["good"].to_numpy(bool)
    threshold = score_threshold(taught["score"][good].to_numpy(), taught["score"][~good].to_numpy())
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.lit(threshold)))
