"""The registered corpus jobs over a small stored folder, against plain code that states what they return.

All texts, addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re
import struct
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from loanlake.llm import bpe, queries

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, size long, target string, token_ids string"
SPACES = re.compile(r"[\x20\x09-\x0D]+")


def make_texts() -> dict[int, str | None]:
    rng = random.Random(51)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 9))) for _ in range(300)]
    texts = {i: " ".join(rng.choices(words, k=rng.randint(1, 90))) for i in range(1, 81)}
    quoted = " ".join(rng.choices(words, k=60))
    texts |= {i: f"{texts[i]} {quoted} {texts[i + 1]}" for i in range(10, 20)}
    texts |= {100 + i: texts[7].replace(" ", "\n ", i) for i in range(40)}  # one text in a third of the rows
    texts |= {200: None, 201: "", 202: " \t\n", 203: "Mail jo@example.org or jo@example.org, +1 (555) 010-0199.", 204: "x" * 3000}
    texts |= {205: "4111 1111 1111 1111, not 4111 1111 1111 1112; 10.0.0.1 and 300.1.1.1; jo [at] example.org", 206: "  \U0001f600"}
    return texts


TEXTS = make_texts()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    sources = ["a", "b", None, "é", "a", "a"]
    rows = [(i, t, sources[i % 6], None, None, -1, "own", "own") for i, t in TEXTS.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(str(path / "documents.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("nothing")
    spark.createDataFrame([], SCHEMA).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(path / "embeddings.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def results(frame) -> dict[int, tuple]:
    rows = frame.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def hexdigest(text: str | bytes) -> str:
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_equal_texts(spark, folder):
    plain = {i: SPACES.sub(" ", t or "") for i, t in TEXTS.items()}
    first = {t: min(i for i, other in plain.items() if other == t) for t in plain.values()}
    sizes = Counter(plain.values())
    expected = {i: (first[t], sizes[t], first[t] == i, hexdigest(t)) for i, t in plain.items()}
    assert results(queries.equal_texts(spark, folder)) == expected


def test_similar_documents(spark, folder):
    def fingerprint(text: str) -> int:
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        made = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in made) > len(made))

    points = {i: fingerprint(t or "") for i, t in TEXTS.items()}
    component = {i: i for i in points}
    for _ in points:
        component = {i: min(component[j] for j in points if (points[i] ^ points[j]).bit_count() <= 3) for i in points}
    expected = {i: (f"{points[i]:016x}", component[i]) for i in points}
    assert results(queries.similar_documents(spark, folder)) == expected


def test_documents_without_repeats(spark, folder):
    seen, expected = set(), {}
    for i in sorted(TEXTS):
        text = (TEXTS[i] or "").encode()
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 99):
            gone[at : at + 100] |= text[at : at + 100] in seen
            seen.add(text[at : at + 100])
        kept = bytes(b for b, away in zip(text, gone) if not away)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[i] = (len(text), int(gone.sum()), runs, hexdigest(kept))
    assert results(queries.documents_without_repeats(spark, folder)) == expected


def test_encoded_documents(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(bpe.tokenizer_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = {}
    for i, text in TEXTS.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[i] = (len(ids), hexdigest(struct.pack(f"<{len(ids)}I", *ids)), hexdigest(decoded))
    assert results(queries.encoded_documents(spark, folder)) == expected


def test_document_shards(spark, folder):
    found = results(queries.document_shards(spark, folder))
    assert found.keys() == TEXTS.keys()
    slots = {}
    for i, (size, crc, law, shard, slot, grown) in found.items():
        text = (TEXTS[i] or "").encode()
        assert (size, crc, law) == (len(text) + 1, zlib.crc32(text), "key")
        assert 0 <= shard < 16 and grown in (shard, 16)
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_mixed_documents(spark, folder):
    found = results(queries.mixed_documents(spark, folder))
    source = {i: ["a", "b", None, "é", "a", "a"][i % 6] for i in TEXTS}
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in TEXTS.items()}
    totals = Counter()
    for i, own in source.items():
        totals[own] += words[i]
    assert {i: r[:2] for i, r in found.items()} == {i: (words[i], totals[source[i]]) for i in TEXTS}
    assert all(r[3] in (0, r[0], 2 * r[0]) for r in found.values())
    for own, total in totals.items():
        (target,) = {found[i][2] for i in TEXTS if source[i] == own}
        assert target <= 2 * total
        assert abs(sum(found[i][3] for i in TEXTS if source[i] == own) - target) <= max(words.values())
    assert sum({source[i]: r[2] for i, r in found.items()}.values()) == pytest.approx(1.5 * sum(words.values()))


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_documents_personal_data(spark, folder):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = results(queries.documents_personal_data(spark, folder))
    assert found.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        base = {
            kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if right(m[0])]
            for kind, (pattern, right) in patterns.items()
        }
        listed = [span for own in base.values() for span in own]
        assert found[i][:5] == (*map(len, base.values()), hexdigest(",".join(listed)))
        spans = found[i][5].split(",") if found[i][5] else []
        assert set(listed) <= set(spans)
        assert spans == sorted(spans, key=lambda s: (list(patterns).index(s.split(":")[0]), *map(int, s.split(":")[1:])))


@pytest.mark.parametrize(
    "job",
    [
        queries.equal_texts, queries.similar_documents, queries.documents_without_repeats, queries.encoded_documents,
        queries.document_shards, queries.mixed_documents, queries.documents_personal_data, queries.document_languages,
        queries.linked_embeddings, queries.document_quality,
    ],
)
def test_empty_tables(spark, nothing, job):
    assert job(spark, nothing).count() == 0
