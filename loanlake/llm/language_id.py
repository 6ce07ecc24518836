"""Language identification learned from labelled documents.

A text is lower-cased, everything but letters becomes a blank, and its
character pairs and triples are counted in hashed slots.  Counts are damped,
weighted by inverse document frequency over all labelled texts, and scaled to
unit length.  A multinomial logistic regression on these features is trained
with follow-the-regularised-leader, whose L1 penalty leaves most weights at
zero and whose L2 penalty keeps the rest small.  A temperature fitted on
texts left out of training makes its probabilities honest.

Document frequencies cover every labelled text.  The regression itself is
fitted on a bounded sample: about ``per_language`` documents of each language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Hashed slots for character pairs and triples, as a power of two.
SLOTS_LOG2 = 15
SLOTS = 1 << SLOTS_LOG2

#: Documents of each language that the regression is fitted on; every fifth of them calibrates it.
PER_LANGUAGE = 1000

UNDETERMINED = "und"

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For each code point, whether it is a letter."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))
    return _letters[0]


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """The slots that a whole text fills, and its damped counts; None without any letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    if not letter.any():
        return None
    codes = np.concatenate([[32], np.where(letter, codes, 32), [32]]).astype(np.uint32)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA77) + codes[2:]
    grams = np.concatenate([pairs * np.uint32(0xC2B2AE3D), triples * np.uint32(0x27D4EB2F)])
    counts = np.bincount(grams >> np.uint32(32 - SLOTS_LOG2), minlength=SLOTS)
    slots = np.flatnonzero(counts)
    return slots, 1 + np.log(counts[slots])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, inverse document frequencies, weights by slot and language, and the temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = counts * self.idf[slots]
        return values @ self.weights[slots] / max(float(np.sqrt(values @ values)), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language of a whole text and its probability.

        ``und`` and 0 for NULL, for a text without letters, and where nothing was learned."""
        features = text_features(text)
        if features is None or not self.languages:
            return UNDETERMINED, 0.0
        chances = _softmax(self.logits(*features) / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def document_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each slot occurs, and the number of texts with letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                features = text_features(text.as_py())
                if features is not None:
                    seen[features[0]] += 1
                    seen[SLOTS] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], names=["slot", "texts"])

    rows = documents.select("text").mapInArrow(run, "slot long, texts long").groupBy("slot").agg(F.sum("texts"))
    total = np.zeros(SLOTS + 1, np.int64)
    for slot, texts in rows.collect():  # at most one row per slot
        total[slot] = texts
    return total[:SLOTS], int(total[SLOTS])


def _sample(labelled: DataFrame, per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Features of about ``per_language`` texts of each language, in a fixed shuffled order."""
    sizes = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return []
    share = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(min(1.0, per_language / n)))])
    drawn = F.shiftrightunsigned("place", 11) / F.lit(float(2**53))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [text_features(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([f and f[0].astype(np.int32).tobytes() for f in made], pa.binary()),
                    pa.array([f and f[1].astype(np.float32).tobytes() for f in made], pa.binary()),
                ],
                names=["place", "lang", "slots", "counts"],
            )

    rows = (
        labelled.withColumn("place", F.xxhash64("doc_id", "text", F.lit("language sample")))
        .where(drawn < share[F.col("lang")])
        .select("place", "lang", "text")
        .mapInArrow(run, "place long, lang string, slots binary, counts binary")
        .where("slots is not null")
        .collect()
    )
    rows.sort(key=lambda r: (r.place, r.lang, bytes(r.slots)))
    return [(r.lang, np.frombuffer(r.slots, np.int32), np.frombuffer(r.counts, np.float32)) for r in rows]


def fit_ftrl(
    examples: list[tuple[int, np.ndarray, np.ndarray]],
    classes: int,
    passes: int = 3,
    rate: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> np.ndarray:
    """Weights by slot and class, from (class, slots, unit-length values).

    Per weight, ``pull`` gathers gradients corrected for steps already taken
    and ``power`` their squares.  A weight is zero until its pull exceeds the
    L1 penalty; its step size shrinks with its own gradients."""
    pull, power = np.zeros((SLOTS, classes)), np.zeros((SLOTS, classes))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    for _ in range(passes):
        for label, slots, values in examples:
            z, n = pull[slots], power[slots]
            weights = solved(z, n)
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            grown = n + gradient**2
            pull[slots] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * weights
            power[slots] = grown
    return solved(pull, power)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the true labels are most likely, between 0.05 and 20."""

    def loss(log_t: float) -> float:
        return -float(np.log(_softmax(logits / np.exp(log_t))[np.arange(len(labels)), labels] + 1e-300).sum())

    low, high, golden = np.log(0.05), np.log(20.0), (5**0.5 - 1) / 2
    for _ in range(40):
        a, b = high - golden * (high - low), low + golden * (high - low)
        low, high = (low, b) if loss(a) <= loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


def train(documents: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn the languages of ``documents`` (``doc_id``, ``text``, ``lang``); rows without ``lang`` are left out.

    Without any labelled text, the model knows no language."""
    labelled = documents.where("lang is not null")
    frequencies, texts = document_frequencies(labelled)
    idf = np.log((1 + texts) / (1 + frequencies)) + 1
    sample = _sample(labelled, per_language)
    languages = tuple(sorted({lang for lang, *_ in sample}))
    examples = []
    for lang, slots, counts in sample:
        values = counts * idf[slots]
        examples.append((languages.index(lang), slots, values / np.sqrt(values @ values)))
    left_out = examples[::5] if len(examples) >= 5 else []
    weights = fit_ftrl([e for i, e in enumerate(examples) if i % 5 or not left_out], max(1, len(languages)))
    temperature = 1.0
    if left_out:
        logits = np.stack([values @ weights[slots] for _, slots, values in left_out])
        temperature = fit_temperature(logits, np.array([label for label, *_ in left_out]))
    return LanguageModel(languages, idf.astype(np.float32), weights.astype(np.float32), temperature)


def language_of(text: str, model: LanguageModel) -> Column:
    """An expression for ``model.predict`` of a text column: a struct of ``lang_pred`` and ``score``."""

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        made = [model.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([m[0] for m in made], pa.string()), pa.array([m[1] for m in made], pa.float64())],
            names=["lang_pred", "score"],
        )

    return predicted(F.col(text))
