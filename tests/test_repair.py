"""Damaged and missing files of a store are found and only their months rebuilt."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from loanlake import jobs
from loanlake.plans import layers
from loanlake.sources.store import BRONZE_ATTRIBUTES, BRONZE_LOANS, GOLD_LABEL_STORE, SILVER_ATTRIBUTES, SILVER_LOANS

MONTH = dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def store(spark, feed_dir):
    store = jobs.filled_store(spark, feed_dir)
    layers.build_gold(spark, store, mob=3)
    return store


def _files(store) -> dict[Path, int]:
    root = Path(unquote(urlparse(store.root).path))
    data = [p for p in root.rglob("part-*") if "stored_rows" not in str(p)]
    return {p: p.stat().st_mtime_ns for p in data}


def _file(store, table: str, within: str = "") -> Path:
    return next(p for p in _files(store) if f"/{table}/" in str(p) and f"snapshot_date={MONTH}" in str(p) and within in str(p))


def _rewrite(path: Path, content: bytes) -> None:
    """Replace a file together with the checksum that the local file system keeps beside it."""
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    path.write_bytes(content)


def _flip(content: bytes, at: int) -> bytes:
    return content[:at] + bytes([content[at] ^ 0xFF]) + content[at + 1 :]


def _damage(store) -> dict[str, Path]:
    """Damage one file in each of five tables; the bytes are corrupted on purpose."""
    hit = {t: _file(store, t) for t in (BRONZE_ATTRIBUTES, BRONZE_LOANS, SILVER_LOANS, SILVER_ATTRIBUTES)}
    hit[GOLD_LABEL_STORE] = _file(store, GOLD_LABEL_STORE, "30dpd_3mob")
    lines = hit[BRONZE_LOANS].read_bytes()
    _rewrite(hit[BRONZE_LOANS], lines[:-12])  # inside the last field of the last line
    hit[BRONZE_ATTRIBUTES].unlink()
    content = hit[SILVER_LOANS].read_bytes()
    footer = int.from_bytes(content[-8:-4], "little")
    _rewrite(hit[SILVER_LOANS], _flip(content, (len(content) - footer) // 3))
    _rewrite(hit[SILVER_ATTRIBUTES], hit[SILVER_ATTRIBUTES].read_bytes()[:-20])
    hit[GOLD_LABEL_STORE].unlink()
    return hit


def test_only_damaged_months_are_rebuilt(spark, feed_dir, store):
    assert jobs.repair_damaged_months(spark, feed_dir, store).count() == 0
    before = _files(store)
    rows = {t: sorted(map(repr, df.collect())) for t, df in layers.stored_tables(spark, store).items()}
    hit = _damage(store)

    repaired = jobs.repair_damaged_months(spark, feed_dir, store).collect()
    assert {(r.table_name, r.snapshot_date) for r in repaired} == {(t, MONTH) for t in hit}
    after = _files(store)
    folders = {p.parent for p in hit.values()}
    assert {p: t for p, t in before.items() if p.parent not in folders} == {p: t for p, t in after.items() if p.parent not in folders}
    assert {t: sorted(map(repr, df.collect())) for t, df in layers.stored_tables(spark, store).items()} == rows
    assert jobs.repair_damaged_months(spark, feed_dir, store).count() == 0
