"""Formatting, language, personal data, encoding, sharding and mixing over small rows made here."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlake.llm import bpe, language_id
from loanlake.llm.chat_format import format_conversations, json_turns, read_back, read_turns, table_turns
from loanlake.llm.mixing import mix, mixed_stream, source_targets
from loanlake.llm.personal_data import find_spans, learn_potentials, mentions, pattern_spans
from loanlake.llm.sharding import shard_records

TURN = "conv_id long, turn long, role string, text string"


# ---------------------------------------------------------------- chat formatting


def test_conversations_survive_formatting(spark):
    # Made-up turns; some imitate the template's own marks.
    rows = [
        (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a\\<|im_end|>\n<\\|n\\\\"), (1, 1, "assistant", "<"),
        (2, None, None, None), (2, 5, "assistant", ""), (2, 2, "line\nbreak", "|im_end|>"), (3, 0, "assistant", "\U0001f600é" * 5000),
    ]
    turns = table_turns(spark.createDataFrame(rows, TURN))
    found = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    for conv in (1, 2, 3):
        own = sorted((-1 if r[1] is None else r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        assert found[conv].turns_text == "".join(f"{role}\n{text}\n" for _, role, text in own)
        assert found[conv].loss_text == "".join(text for _, role, text in own if role == "assistant")
        assert found[conv].n_turns == len(own)


def test_layouts_are_recognised_by_their_fields(spark):
    turns = [("user", "Q"), ("assistant", "A")]
    # Made-up records, one per layout; the last two have no mapping.
    records = [
        {"prompt": "Q", "response": "A"},
        {"output": "A", "input": "", "instruction": "Q"},
        {"messages": [{"content": "Q", "role": "user"}, {"role": "assistant", "content": "A"}]},
        {"conversations": [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]},
        {"title": "no conversation"},
        None,
    ]
    frame = spark.createDataFrame([(i, r and json.dumps(r)) for i, r in enumerate(records)], "id long, record string")
    found = {}
    for row in json_turns(frame, "id", "record").orderBy("conv_id", "turn").collect():
        found.setdefault(row.conv_id, []).append((row.role, row.text))
    assert found == {0: turns, 1: turns, 2: turns, 3: turns, 4: [(None, None)], 5: [(None, None)]}
    table = spark.createDataFrame([(9, "Q", "A")], "conv_id long, question string, answer string")
    assert [(r.role, r.text) for r in table_turns(table).orderBy("turn").collect()] == turns
    with pytest.raises(ValueError, match="unheard"):
        table_turns(spark.createDataFrame([(1, "x")], "conv_id long, unheard string"))


def test_formatting_nothing(spark):
    assert format_conversations(table_turns(spark.createDataFrame([], TURN))).count() == 0
    assert read_turns("") == []


# ---------------------------------------------------------------- language

WORDS = {"xx": "lorka venti mobar sulk trenda", "yy": "ñachi quopé zhuli wexo üfta", "zz": "привет мир слово дом река"}


def test_languages_are_learned(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        lang = rng.choice(list(WORDS))
        words = " ".join(rng.choices(WORDS[lang].split(), k=rng.randint(3, 60)))
        rows.append((i, words, lang if i % 10 else None, lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string")
    model = language_id.train(docs.where("doc_id < 400"), per_language=80)
    assert model.languages == ("xx", "yy", "zz")
    assert (model.weights == 0).mean() > 0.5
    judged = docs.where("doc_id >= 400").select("truth", language_id.language_of("text", model).alias("p")).collect()
    assert sum(r.truth == r.p.lang_pred for r in judged) >= 0.98 * len(judged)
    assert all(0 <= r.p.score <= 1 for r in judged)
    assert model.predict(None) == model.predict("") == model.predict("12 %$ 3") == ("und", 0.0)


def test_no_language_without_labels(spark):
    model = language_id.train(spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string"))
    assert model.predict("text") == ("und", 0.0)


# ---------------------------------------------------------------- personal data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list:
    spans = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            right = {
                "email": True,
                "ip": all(int(p) <= 255 for p in match[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if right:
                spans.append((kind, *match.span()))
    return spans


def test_patterns_match_plain_search():
    rng = random.Random(8)
    # Made-up fragments of personal data, whole and broken.
    parts = ["a.b@c.de", "@", ".", "x@y", "1.2.3.4", "256.1.1.1", "001.2", "4111 1111 1111 1111", "4111-1111", "+1 (132) 555-1352"]
    parts += ["+", "5", " ", "-", "é", "%", "z" * 70, "@m.org", "\n", "378282246310005"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("a" * 200_000 + "1" * 200_000) == []


def test_repeated_mentions_are_found_in_other_spellings(spark):
    # Made-up contact lines; the second number in each document lacks its country code.
    rows = [(i, f"Call +1 (132) 555-{i:04d} or +1 132 555 {i:04d} today", "en") for i in range(300)]
    potentials = learn_potentials(spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, lang string"))
    text = "Call +1 (132) 555-1352 now. Later: 132 555 1352, or order 9870157079875996."
    found, added = find_spans(text, potentials)
    assert found == plain_spans(text)
    assert [(kind, text[a:b]) for kind, a, b in added] == [("phone", "132 555 1352")]
    # Other numbers beside a repeated one do not hide it.
    given = "Call +1 132 555 1352 or\n+1 132 555 1353.\n"
    for text in ("132 555 1352. 20 people", "132 555 1352 132 555 1353", "B5 132 555 1352"):
        added = [(kind, (given + text)[a:b]) for kind, a, b in find_spans(given + text, potentials)[1]]
        assert added == [("phone", number) for number in ("132 555 1352", "132 555 1353") if number in text]
    assert find_spans("order 9870157079875996 and 9870157079875996", potentials) == ([], [])
    assert find_spans(None, potentials) == ([], [])


@pytest.mark.parametrize(
    ("text", "numbers"),
    [
        # Made-up numbers; those that a document gives in full are in the test.
        ("132 555 1352. 20 people", ["132 555 1352"]),
        ("132 555 1352 132 555 1353", ["132 555 1352", "132 555 1353"]),
        ("B5 132 555 1352", ["132 555 1352"]),
        ("132 555 1352 5th floor", ["132 555 1352"]),
        ("20 0132 555-1352", ["0132 555-1352"]),
        ("0170 555 1352", ["0170 555 1352"]),
        ("5551352 5551353", ["5551352", "5551353"]),
        ("12 " * 40 + "132 555 1352" + " 12" * 40, ["132 555 1352"]),
        ("4111.1111.1111.1111. 132 555 1353", ["4111.1111.1111.1111", "132 555 1353"]),
        ("132 555 1354 20 30", ["132 555 1354 20 30"]),
        ("x132 5551352y", []),
        ("12 " * 40, []),
    ],
)
def test_numbers_are_told_from_their_neighbours(text, numbers):
    text = "+1 132 555 1352\n+1 132 555 1353\n4111 1111 1111 1111\n" + text
    assert [text[m.start : m.end] for m in mentions(text, pattern_spans(text)) if m.label is None] == numbers


# ---------------------------------------------------------------- byte-pair encoding


def test_encoding_equals_the_tokenizers_library(spark):
    text = bpe.tokenizer_file()
    library, rng = Tokenizer.from_str(text), random.Random(9)
    parts = ["the", "ing", "tion", "aaaa", "b", "'s", "1", "é", "É", " ", "\n", "\x00", "ΑΣ", "你好", "<|endoftext|>", "!?", "İ", "\U0001f600", "'ll"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(400)]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=60)) for _ in range(400)] + ["", None, "x" * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = bpe.encode(docs, text)
    decoded = {r.doc_id: r.decoded for r in bpe.decode(encoded, text).collect()}
    for row in encoded.collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(memoryview(bytes(row.token_ids)).cast("I")) == ids
        assert decoded[row.doc_id] == library.decode(ids, skip_special_tokens=False)


# ---------------------------------------------------------------- shards


def test_shards_follow_keys_and_weights(spark):
    rows = [(i, "x") for i in range(4000)] + [(None, "y"), (5, "again")]
    records = spark.createDataFrame(rows, "doc_id long, shard string")
    weights = [1.0, 2.0, 0.0, 1.0]
    placed = shard_records(records, "doc_id", weights).select("record.doc_id", "shard", "slot").collect()
    assert len(placed) == len(rows)
    sizes = [sum(r.shard == s for r in placed) for s in range(4)]
    assert sizes[2] == 0 and all(abs(n - w / 4 * 4000) < 200 for n, w in zip(sizes, weights))
    assert all(sorted(r.slot for r in placed if r.shard == s) == list(range(sizes[s])) for s in range(4))
    grown = {r.doc_id: r.shard for r in shard_records(records, "doc_id", [*weights, 1.0]).select("record.doc_id", "shard").collect()}
    assert all(grown[r.doc_id] in (r.shard, 4) for r in placed)
    with pytest.raises(ValueError):
        shard_records(records, "doc_id", [])


# ---------------------------------------------------------------- mixing


def reshared(sizes: list[int], weights: list[float], share: float, passes: int) -> list[float]:
    """Targets by handing the excess on until no source is above its limit."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = share * sum(sizes)
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= passes * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(passes * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


@pytest.mark.parametrize("share", [0.0, 0.5, 1.5, 2.0, 9.0])
def test_sources_meet_their_targets(spark, share):
    rng = random.Random(10)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", "dé", None]), rng.randint(0, 50)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    names = ["a", "b", "c", "dé", None]
    sizes = [sum(s for _, source, s in rows if source == name) for name in names]
    expected = dict(zip(names, reshared(sizes, [5, 2, 1, 5, 2], share, 2)))
    targets = {r.source: r.target for r in source_targets(docs, (5, 2, 1), share, 2).collect()}
    assert targets == pytest.approx(expected)
    # Columns with the names of the operator's own stay as they are.
    clashing = docs.withColumns({name: F.lit("own") for name in ("weight", "target", "times", "record", "served", "cut")})
    stream = mixed_stream(mix(clashing, (5, 2, 1), share))
    assert stream.columns == clashing.columns and stream.where("weight <> 'own' or times <> 'own'").isEmpty()
    mixed = mix(docs, (5, 2, 1), share).select("record.*", "times", "record")
    taken = {r.source: r.taken for r in mixed.groupBy("source").agg(F.sum(F.size("times") * F.col("size")).alias("taken")).collect()}
    assert all(abs(taken[name] - expected[name]) <= 50 for name in names)
    assert mixed.where(F.size("times") > 2).count() == 0
    assert mixed_stream(mixed).count() == mixed.agg(F.sum(F.size("times"))).first()[0]


def test_mixing_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mix(nothing, (5, 2, 1), 1.5).count() == 0


# ---------------------------------------------------------------- pipeline


@pytest.mark.parametrize("dialects", [1, 12])
def test_language_stage_suits_few_and_many_languages(spark, dialects):
    import corpus_pipeline

    # Two groups of languages.  Those of a group have the same words, so each is as likely as the others.
    rng = random.Random(12)
    rows = []
    for i in range(200 * dialects):
        group = ("xx", "yy")[i % 2]
        rows.append((i, " ".join(rng.choices(WORDS[group].split(), k=8)), f"{group}{i // 2 % dialects}"))
    rows.append((-1, "lorka mobar venti", None))
    if dialects == 1:  # a text whose n-grams share no hashed slot with those of the languages
        rows.append((-2, "こんにちは世界", None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    stayed = corpus_pipeline.identify_language(spark, docs, "").where("doc_id < 0").collect()
    assert {r.doc_id for r in stayed} == {-1}


def test_copies_are_dropped_by_text_whatever_the_ids(spark):
    import corpus_pipeline

    rng = random.Random(13)
    a, b, c, d, e = (" ".join(rng.choices(WORDS["xx"].split() + WORDS["yy"].split(), k=200)) for _ in range(5))
    # No id: c, and d twice with other white space.  The id 5 stands for a copy of a and for e.
    rows = [(1, a), (5, a), (5, e), (2, b), (None, b), (None, c), (None, d), (None, d.replace(" ", "  "))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted([(1, a), (5, e), (2, b), (0, c), (0, d)])
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    near = corpus_pipeline.drop_near_copies(spark, docs, "")
    for kept in (exact, near):
        assert sorted((r.doc_id or 0, " ".join(r.text.split())) for r in kept.collect()) == expected


def stopped_and_continued(spark, monkeypatch, folder: str, work: str) -> list:
    """The result of a run that fails in its third stage and of one that goes on from there."""
    import corpus_pipeline

    stages, called = corpus_pipeline.STAGES, []

    def fails(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], ("near copies", fails), *stages[3:]])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, folder, work)
    noted = [(name, lambda *args, name=name, stage=stage: called.append(name) or stage(*args)) for name, stage in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", noted)
    rows = corpus_pipeline.run(spark, folder, work).collect()
    assert called == [name for name, _ in stages[2:]]
    return rows


def test_pipeline_keeps_clean_documents_once(spark, tmp_path, monkeypatch):
    import corpus_pipeline

    rng = random.Random(11)
    text = {i: " ".join(rng.choices(WORDS["xx" if i % 2 else "yy"].split(), k=80)) for i in range(60)}
    rows = [(i, t, "xx" if i % 2 else "yy", f"s{i % 3}", len(t)) for i, t in text.items()]
    rows += [(100, text[3] + " ", "xx", "s0", 1), (101, "123 456", None, None, 7), (102, None, "xx", "s1", None)]
    rows.append((None, " ".join(rng.choices(WORDS["xx"].split(), k=80)), "xx", "s1", 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    again = stopped_and_continued(spark, monkeypatch, str(tmp_path), str(tmp_path / "work"))
    assert sorted(map(repr, again)) == sorted(map(repr, encoded))
    assert None in {r.doc_id for r in encoded}
    assert {r.doc_id for r in encoded} <= {None, *text} and len({r.doc_id for r in encoded}) > 40
    assert all(r.n_tokens * 4 == len(r.token_ids) > 0 for r in encoded)
