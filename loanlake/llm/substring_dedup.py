"""Remove long passages that occur earlier in the corpus, to the byte.

A byte goes if some window of ``WINDOW`` bytes that covers it also starts
earlier: in a document with a smaller id, or earlier in the same one.  That is
what a suffix array of the whole collection would show, but the collection is
never sorted as a whole.

Each window is filed under its anchor, the smallest hash among the short
strings inside it.  Equal windows have equal anchors in the same place, so a
document falls into pieces, runs of windows with one anchor, and only pieces
with equal anchors have to be compared.

* Pieces that are equal as a whole are settled by 128-bit BLAKE2b digests: the first stays.
* Where an anchor has several different pieces, their Burrows-Wheeler order is
  built column by column: lined up at the anchor, every piece inserts one
  symbol per round, from the right, and the order and the common prefixes of
  neighbours are updated.  Neighbours that share a whole window are equal there.
* Where one anchor has very many different pieces, as around a passage that a
  large part of all documents quotes, each window is aggregated by its digest.
  A sample of the documents shows most such anchors beforehand, so their pieces
  are never gathered.

Between these steps only pieces travel, and only those whose anchor repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.tables import delete_folder, settle
from loanlake.sources.store import fresh_dir

WINDOW = 100

#: Length of the strings that anchors are chosen from, and how many a window has.  Shorter ones
#: recur by chance in different passages, which then have to be compared for nothing.
ANCHOR = 32
CHOICES = WINDOW - ANCHOR + 1

#: Bytes of text hashed at a time, so that intermediate arrays stay in the processor's cache.
CHUNK = 1 << 18

#: With more different pieces than this, an anchor's windows are aggregated instead of ordered in one
#: task; ordering takes about 500 bytes of memory per piece.
CROWDED = 1 << 17

#: A crowded anchor has about so many different pieces in the sample that finds it.
SAMPLED = 1 << 10

#: Crowded anchors told to every task, at most; any others are noticed where their pieces meet.
KNOWN_CROWDED = 1 << 20

_rng = np.random.default_rng(20)
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)

PIECE = np.dtype(
    [("anchor", "<u8"), ("content", "<u8", 2), ("doc", "<i8"), ("start", "<u4"), ("windows", "<u4"), ("at", "<u4")]
)


def _digest(data: bytes) -> bytes:
    """A digest that nobody can make two different texts share."""
    return blake2b(data, digest_size=16).digest()


def _anchor_choice(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all short strings, and for each window the place of its anchor, the leftmost smallest hash."""
    made, size = BYTE_VALUES[data], 1
    while size < ANCHOR:  # a power of two
        # The hash of a string is that of its left half, moved up, plus that of its right half.
        made = made[:-size] * np.uint64(pow(int(BASE), size, 1 << 64)) + made[size:]
        size *= 2
    made = (made ^ (made >> np.uint64(32))) * BASE
    made ^= made >> np.uint64(29)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    low = np.uint64((1 << 28) - 1)
    smallest, reach = (made & ~low) | np.arange(len(made), dtype=np.uint64), 1
    while 2 * reach <= CHOICES:
        smallest = np.minimum(smallest[:-reach], smallest[reach:])
        reach *= 2
    if reach < CHOICES:
        smallest = np.minimum(smallest[: reach - CHOICES], smallest[CHOICES - reach :])
    return made, (smallest & low).astype(np.int64)


def cut_pieces(parts: list[tuple[int, int, bytes]]) -> np.ndarray:
    """All pieces of some ``parts`` of texts (document, start, bytes).

    Gives the anchor, a content digest, the document, start and number of windows,
    and the anchor's place in the piece."""
    docs, starts, texts = zip(*parts)
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    if len(data) < WINDOW:
        return np.empty(0, PIECE)
    ends = np.cumsum([len(t) for t in texts])
    made, anchors = _anchor_choice(data)
    begins = np.arange(len(anchors))
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[: len(anchors)]
    inside = begins + WINDOW <= ends[owner]  # the window ends in the document where it starts
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(first, append=len(anchors))
    kept = inside[first]
    first, windows = first[kept], windows[kept]
    content = b"".join([_digest(joined[i:j]) for i, j in zip(first.tolist(), (first + windows + WINDOW - 1).tolist())])
    pieces = np.empty(len(first), PIECE)
    own = owner[first]
    pieces["anchor"], pieces["content"] = made[anchors[first]], np.frombuffer(content, "<u8").reshape(-1, 2)
    pieces["doc"] = np.array(docs, np.int64)[own]
    pieces["start"] = first - np.concatenate([[0], ends])[own] + np.array(starts, np.int64)[own]
    pieces["windows"], pieces["at"] = windows, anchors[first] - first
    return pieces


def _first_of_equal(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces sorted by anchor, content and place, and a mask of the first of each content.

    Half a digest is enough to sort by: should two contents share it, some equal pieces are
    compared later instead.  Rows that repeat a document are that document, so the same place
    counts once."""
    order = np.lexsort((pieces["start"], pieces["doc"], pieces["content"][:, 0], pieces["windows"], pieces["anchor"]))
    pieces = pieces[order]
    same = pieces[1:] == pieces[:-1]
    pieces = pieces[np.concatenate([[True], ~same])] if len(pieces) else pieces
    first = np.ones(len(pieces), bool)
    first[1:] = (
        (pieces["anchor"][1:] != pieces["anchor"][:-1])
        | (pieces["content"][1:] != pieces["content"][:-1]).any(axis=1)
        | (pieces["windows"][1:] != pieces["windows"][:-1])
        | (pieces["at"][1:] != pieces["at"][:-1])
    )
    return pieces, first


def _runs(docs: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring runs of windows joined."""
    order = np.lexsort((starts, docs))
    docs, starts, windows = docs[order].astype(np.int64), starts[order].astype(np.int64), windows[order].astype(np.int64)
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + windows[:-1])
    first = np.flatnonzero(new)
    return docs[first], starts[first], np.add.reduceat(windows, first) if len(first) else windows


FOUND = "doc_id long, start long, windows long, anchor long, at long, crowded boolean"


def _found(docs, starts, windows, anchor=None, at=None, crowded=False) -> pd.DataFrame:
    frame = pd.DataFrame({"doc_id": docs, "start": starts, "windows": windows}).astype("int64")
    frame["anchor"] = pd.array([None] * len(frame), "Int64") if anchor is None else anchor.view(np.int64)
    frame["at"] = pd.array([None] * len(frame), "Int64") if at is None else at.astype(np.int64)
    frame["crowded"] = crowded
    return frame


def _pieces_of(batch: pa.RecordBatch) -> np.ndarray:
    """All pieces of the texts in a batch of (document, text)."""
    made, waiting, size = [np.empty(0, PIECE)], [], 0
    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        text = text.as_py() or b""
        # Parts of a long text overlap so that each window lies in one of them.
        for start in range(0, len(text) - WINDOW + 1, CHUNK):
            waiting.append((doc, start, text[start : start + CHUNK + WINDOW - 1]))
            size += len(waiting[-1][2])
            if size >= CHUNK:
                made.append(cut_pieces(waiting))
                waiting, size = [], 0
    if waiting:
        made.append(cut_pieces(waiting))
    return np.concatenate(made)


def crowded_anchors(texts: DataFrame, crowded: int) -> np.ndarray:
    """Anchors with about ``crowded`` different pieces or more, judged by a sample of the documents.

    The sample only decides which of two exact ways the pieces of an anchor take."""
    share = min(1.0, SAMPLED / crowded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = _pieces_of(batch)
            columns = pieces["anchor"].view(np.int64), np.ascontiguousarray(pieces["content"][:, 0]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "content"])

    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("anchors")), 11) < F.lit(int(share * 2**53))
    different = texts.where(drawn).mapInArrow(run, "anchor long, content long").distinct()
    counted = different.groupBy("anchor").count().where(F.col("count") > share * crowded)
    found = counted.orderBy(F.desc("count")).limit(KNOWN_CROWDED).select("anchor").toPandas()
    return np.sort(found["anchor"].to_numpy(np.int64).view(np.uint64))


def _file_pieces(texts: DataFrame, shelves: int, crowded: np.ndarray) -> DataFrame:
    """Pieces packed by ``shelf``, a hash of their anchors.

    Of equal pieces in a batch only the first is filed; the others are packed
    as ``repeated`` at once, so a passage that many documents quote arrives
    once per batch.  Pieces of ``crowded`` anchors need not meet and stay with
    their batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, first = _first_of_equal(_pieces_of(batch))
            if not len(pieces):
                continue
            again, pieces = pieces[~first], pieces[first]
            apart = np.isin(pieces["anchor"], crowded)
            alone, pieces = pieces[apart], pieces[~apart]
            shelf = (pieces["anchor"] % np.uint64(shelves)).astype(np.int64)
            order = np.argsort(shelf, kind="stable")
            pieces, shelf = pieces[order], shelf[order]
            edges = np.flatnonzero(np.diff(shelf, prepend=-1))
            blocks = [p.tobytes() for p in np.split(pieces, edges[1:])] if len(pieces) else []
            repeated = np.stack(_runs(again["doc"], again["start"], again["windows"]))
            kinds = ["filed"] * len(blocks) + ["repeated", "crowded"]
            numbers = shelf[edges].tolist() + [batch.column(0)[0].as_py() % shelves] * 2
            blocks += [repeated.tobytes(), alone.tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array(kinds), pa.array(blocks, pa.binary())], names=["shelf", "kind", "packed"]
            )

    return texts.mapInArrow(run, "shelf long, kind string, packed binary")


def _sort_shelf(blocks: pd.DataFrame, crowded: int) -> pd.DataFrame:
    """What a shelf's pieces tell without their texts: repeats of equal pieces, and pieces to compare."""
    packed = {kind: own.tolist() for kind, own in blocks.groupby("kind")["packed"]}
    repeated = [np.frombuffer(b, np.int64).reshape(3, -1) for b in packed["repeated"]] if "repeated" in packed else []
    alone = np.frombuffer(b"".join(packed.get("crowded", [])), PIECE)
    pieces, first = _first_of_equal(np.frombuffer(b"".join(packed.get("filed", [])), PIECE))
    again = pieces[~first]
    repeated.append(np.stack(_runs(again["doc"], again["start"], again["windows"])))
    pieces = pieces[first]
    _, anchor, contents = np.unique(pieces["anchor"], return_inverse=True, return_counts=True)
    several = contents[anchor] > 1
    compare, many = pieces[several], contents[anchor][several] > crowded
    return pd.concat(
        [
            _found(*np.concatenate(repeated, axis=1)),
            _found(compare["doc"], compare["start"], compare["windows"], compare["anchor"], compare["at"], many),
            _found(alone["doc"], alone["start"], alone["windows"], alone["anchor"], alone["at"], True),
        ]
    )


def order_by_columns(columns: np.ndarray, place: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which windows of lined-up pieces occur in a piece with a smaller ``place``.

    ``columns[c, p]`` is the symbol of piece ``p`` in column ``c``; its windows
    start in columns ``first[p]`` to ``last[p]``.  Returns a mask by column and
    piece.

    Each round inserts one column, from the right.  Sorting by the new symbol,
    and by the order so far where it is equal, orders the pieces by their text
    from this column on.  Two neighbours with the same new symbol share one
    symbol more than the least that lay between them before."""
    width, count = columns.shape
    order, shared = np.arange(count), np.zeros(count + 1, np.int32)
    covered = np.zeros((width - WINDOW + 1, count), bool)
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        alike = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        grown = np.zeros(count + 1, np.int32)
        if len(alike):
            between = np.stack([moved[alike - 1] + 1, moved[alike] + 1], axis=1).ravel()
            grown[alike] = np.minimum.reduceat(shared, between)[::2] + 1
        order, shared = order[moved], grown
        if column < len(covered):
            here = (first[order] <= column) & (column <= last[order])
            places = np.where(here, place[order], count)
            groups = np.flatnonzero(shared[:count] < WINDOW)
            if len(groups) < count:
                earliest = np.repeat(np.minimum.reduceat(places, groups), np.diff(groups, append=count))
                covered[column, order] = here & (places > earliest)
    return covered


def _compare_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows that other pieces have earlier."""
    pieces = pieces.drop_duplicates(["doc_id", "start"])
    at, windows = pieces["at"].to_numpy(np.int64), pieces["windows"].to_numpy(np.int64)
    docs, starts = pieces["doc_id"].to_numpy(np.int64), pieces["start"].to_numpy(np.int64)
    place = np.empty(len(pieces), np.int64)
    place[np.lexsort((starts + at, docs))] = np.arange(len(pieces))
    shift = CHOICES - 1 - at  # lines the anchors up
    columns = np.zeros((len(pieces), CHOICES - 1 + WINDOW), np.uint8)
    for row, offset, text in zip(columns, shift.tolist(), pieces["bytes"]):
        row[offset : offset + len(text)] = np.frombuffer(text, np.uint8)
    covered = order_by_columns(np.ascontiguousarray(columns.T), place, shift, shift + windows - 1)
    column, piece = np.nonzero(covered)
    return _found(*_runs(docs[piece], starts[piece] + column - shift[piece], np.ones(len(piece))))


def _cut_out(texts: DataFrame, found: DataFrame) -> DataFrame:
    """The bytes of pieces that must be compared; of crowded ones, each window's digest where a batch has it first."""
    wanted = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows", "anchor", "at", "crowded")).alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, earliest = [], {}
            for doc, text, pieces in zip(*(c.to_pylist() for c in batch.columns)):
                for p in pieces:
                    start, windows = p["start"], p["windows"]
                    if p["crowded"]:
                        for i in range(start, start + windows):
                            digest = _digest(text[i : i + WINDOW])
                            earliest[digest] = min(earliest.get(digest, (doc, i)), (doc, i))
                    else:
                        rows.append((doc, start, windows, p["anchor"], p["at"], text[start : start + windows + WINDOW - 1], False))
            rows += [(*place, 1, None, None, digest, True) for digest, place in earliest.items()]
            names = ["doc_id", "start", "windows", "anchor", "at", "bytes", "crowded"]
            kinds = [pa.int64()] * 5 + [pa.binary(), pa.bool_()]
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return texts.join(wanted, "doc_id").mapInArrow(
        run, "doc_id long, start long, windows long, anchor long, at long, bytes binary, crowded boolean"
    )


def repeated_windows(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``doc_id``, ``start``, ``windows``, ``first``: runs of windows that start earlier elsewhere.

    Rows with ``first`` take single windows out of such runs again."""
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).where("doc_id is not null")
    shelves = max(64, documents.count() // 1000)
    stored = fresh_dir(documents.sparkSession, "repeated-pieces")
    found = settle(
        _file_pieces(texts, shelves, crowded_anchors(texts, crowded))
        .groupBy("shelf")
        .applyInPandas(lambda blocks: _sort_shelf(blocks, crowded), FOUND)
    )
    _cut_out(texts, found.where("anchor is not null")).write.parquet(stored)
    pieces = documents.sparkSession.read.parquet(stored)
    compared = (
        pieces.where("not crowded")
        .groupBy(F.pmod("anchor", F.lit(shelves)).alias("shelf"))
        .applyInPandas(_compare_pieces, FOUND)
    )
    single = pieces.where("crowded")
    earliest = single.groupBy("bytes").agg(F.min(F.struct("doc_id", "start")).alias("at")).select("at.*")
    runs = found.where("anchor is null or crowded").union(compared).select("doc_id", "start", "windows", F.lit(False).alias("first"))
    runs = settle(runs.union(earliest.select("doc_id", "start", F.lit(1).cast("long"), F.lit(True))))
    delete_folder(documents.sparkSession, stored)
    return runs


def covered_bytes(size: int, runs: list[dict]) -> list[tuple[int, int]]:
    """Maximal spans of bytes that repeated windows cover."""
    runs = [r for r in runs if r["start"] + r["windows"] + WINDOW - 1 <= size]
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, np.array([r["start"] for r in runs if not r["first"]], int), 1)
    np.add.at(change, np.array([r["start"] + r["windows"] for r in runs if not r["first"]], int), -1)
    windows = np.cumsum(change[:-1]) > 0
    windows[np.array([r["start"] for r in runs if r["first"]], int)] = False
    edges = np.flatnonzero(np.diff(windows.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    spans: list[tuple[int, int]] = []
    for start, end in edges.tolist():
        end += WINDOW - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], end
        else:
            spans.append((start, end))
    return spans


def remove_repeats(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (spans of bytes) and ``kept`` (the bytes left) for every document.

    Texts are judged as they are given, as UTF-8; NULL is empty.  A cut may
    fall inside a character.  Rows that repeat a ``doc_id`` are taken for the
    same document; a row without one is left whole."""
    runs = repeated_windows(documents, crowded).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows", "first")).alias("runs")
    )
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                text = text.as_py() or b""
                spans = covered_bytes(len(text), found.as_py()) if found.is_valid else []
                edges = [0, *(e for s in spans for e in s), len(text)]
                sizes.append(len(text))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if spans else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.join(runs, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
