"""Exact deduplication against a history of texts already seen.

Texts are equal when they are identical after every run of white space
becomes one blank.  Each text is reduced to its SHA-256 digest.  The distinct
digests of the history form an index in shards; a shard is a minimal perfect
hash function whose slots hold the full digest, the document that stays and
the number of copies.  A lookup compares all 32 bytes of the digest, so a
text that is not in the history never matches by accident; such texts are
grouped among themselves.

Copies are merged before anything is looked up, so a text repeated in a third
of all rows costs one lookup.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.tables import SPACE, join_groups, settle, text_or_empty

INDEX_SCHEMA = "shard int, levels array<binary>, digests binary, keep_ids binary, copies binary"
GROUP_SCHEMA = "digest binary, keep_id long, copies long"

#: Stands for a missing document id inside the index, where ids are plain integers.
NO_ID = 2**63 - 1

#: Distinct texts that an index shard may hold, about 50 MB, and the fewest shards.
SHARD_SIZE, MIN_SHARDS = 1 << 20, 256

#: Bits of a level per key that is left; more bits settle more keys per level.
BITS_PER_KEY = 2


def normalised(text: str | Column) -> Column:
    """Text with every run of white space as one blank; NULL as empty."""
    return F.regexp_replace(text_or_empty(text), f"{SPACE}+", " ")


def text_digests(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the 32-byte ``digest`` of its normalised text."""
    return documents.select("doc_id", F.unhex(F.sha2(normalised("text"), 256)).alias("digest"))


def group_digests(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the smallest ``doc_id`` and the number of copies."""
    return digests.groupBy("digest").agg(
        F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("keep_id"), F.count(F.lit(1)).alias("copies")
    )


def _words(digests: list[bytes] | np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest falls on a level of ``size`` bits.

    Digests are uniform already; another odd multiplier per level mixes
    their words anew."""
    factor = np.uint64((0x9E3779B97F4A7C15 * (2 * level + 1)) & (2**64 - 1))
    mixed = (words[:, 1] ^ (words[:, 2] * factor)) * factor
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


def build_perfect_hash(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit levels of a minimal perfect hash over distinct digests, and each digest's slot.

    On each level the digests that fall alone on a bit settle there; the
    others go on to the next level.  A digest's slot is the number of set
    bits before its own, over all levels."""
    left, levels, slots, settled = np.arange(len(words)), [], np.empty(len(words), dtype=np.int64), 0
    while len(left):
        size = max(64, BITS_PER_KEY * len(left))
        at = _positions(words[left], len(levels), size)
        bits = np.bincount(at, minlength=size) == 1
        alone = bits[at]
        slots[left[alone]] = settled + (np.cumsum(bits) - 1)[at[alone]]
        settled += int(alone.sum())
        levels.append(bits)
        left = left[~alone]
    return levels, slots


def perfect_slots(words: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Each digest's slot; -1 where no level has its bit.  Unknown digests may get any slot."""
    slots, left, before = np.full(len(words), -1, dtype=np.int64), np.arange(len(words)), 0
    for level, bits in enumerate(levels):
        at = _positions(words[left], level, len(bits))
        hit = bits[at]
        slots[left[hit]] = before + (np.cumsum(bits) - 1)[at[hit]]
        before += int(bits.sum())
        left = left[~hit]
    return slots


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    words = _words(rows["digest"].tolist())
    levels, slots = build_perfect_hash(words)
    order = np.argsort(slots)
    packed = [np.packbits(bits).tobytes() + len(bits).to_bytes(8, "little") for bits in levels]
    return pd.DataFrame(
        {
            "shard": [int(rows["shard"].iloc[0])],
            "levels": [packed],
            "digests": [words[order].tobytes()],
            "keep_ids": [rows["keep_id"].to_numpy(np.int64)[order].tobytes()],
            "copies": [rows["copies"].to_numpy(np.int64)[order].tobytes()],
        }
    )


def _shard_of(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """Index distinct digests (``digest``, ``keep_id``, ``copies``): one row per shard.

    Choose ``shards`` so that one shard's share of the distinct texts fits a
    task: 48 bytes per text and a few bits."""
    keyed = groups.withColumn("shard", _shard_of(shards))
    return keyed.groupBy("shard").applyInPandas(_index_shard, INDEX_SCHEMA)


def _look_up(new: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    found = new[["digest", "keep_id", "copies"]].copy()
    if not len(new) or not len(index):
        return found
    shard = index.iloc[0]
    levels = [
        np.unpackbits(np.frombuffer(packed[:-8], np.uint8), count=int.from_bytes(packed[-8:], "little")).astype(bool)
        for packed in shard["levels"]
    ]
    words, known = _words(new["digest"].tolist()), np.frombuffer(shard["digests"], "<u8").reshape(-1, 4)
    slots = perfect_slots(words, levels)
    member = (slots >= 0) & (known[slots] == words).all(axis=1)
    at = slots[member]
    found.loc[member, "keep_id"] = np.minimum(
        np.frombuffer(shard["keep_ids"], np.int64)[at], found.loc[member, "keep_id"]
    )
    found.loc[member, "copies"] += np.frombuffer(shard["copies"], np.int64)[at]
    return found


def look_up(groups: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Join the groups of new texts with those of the history.

    A text that the index holds gets the smaller ``keep_id`` and the copies of
    both; one that it does not hold keeps its own group."""
    keyed = groups.withColumn("shard", _shard_of(shards))
    return keyed.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(_look_up, GROUP_SCHEMA)


def exact_copies(history: DataFrame, arrivals: DataFrame, shards: int | None = None) -> DataFrame:
    """Group the texts of ``history`` and ``arrivals``: one row per document of both.

    Returns ``doc_id``, ``digest``, ``keep_id`` (the smallest ``doc_id`` with
    an equal text), ``copies`` and ``kept``.  NULL counts as the empty text.
    Rows that repeat a ``doc_id`` with the same text are all marked alike; a
    row without ``doc_id`` is kept only if no equal text has one.  The index
    has as many ``shards`` as the history needs, unless a number is given.
    """
    old, new = settle(text_digests(history)), settle(text_digests(arrivals))
    known = settle(group_digests(old))
    shards = shards or max(MIN_SHARDS, known.count() // SHARD_SIZE)
    resolved = look_up(group_digests(new), build_index(known, shards), shards)
    smallest = F.min("keep_id")
    groups = settle(
        known.union(resolved)
        .groupBy("digest")
        .agg(F.when(smallest != NO_ID, smallest).alias("keep_id"), F.max("copies").alias("copies"))
    )
    return join_groups(old.union(new), groups, "digest", "copies").select(
        "doc_id", "digest", "keep_id", "copies", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
