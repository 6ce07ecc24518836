"""Find personal data: patterns first, then mentions that a document itself gives away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
that are written in full.  People repeat them in other forms: a phone number
without its country code, a card number with dots, an address without its
domain.  A skip-chain conditional random field finds those.

Its nodes are a document's mentions: everything the patterns found, whose
labels are fixed, and everything else that looks like a long number or like
the name part of an address.  Neighbouring mentions are linked in a chain, and
mentions that share their last digits or their name part are linked however
far apart they are.  Loopy message passing lets the labels of linked mentions
agree, and a mention that is probably personal data becomes a span too.

The potentials are trained piece by piece: each is the smoothed logarithm of a
share counted over all documents.  Patterns reject for a reason, such as a
wrong check digit, so a mention that nothing else in its document supports
stays unlabelled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)

NAME_CHARACTERS = "A-Za-z0-9._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME_BACKWARDS = re.compile(f"[{NAME_CHARACTERS}]*")
# Possessive repeats match the same texts and never step back, so long runs of digits stay cheap.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: A run of seven digits or more, parted as in any usual spelling, and a word that could be the name part of an address.
# It starts where no digit comes before, separators included, so every run is read once.  Neighbouring numbers share one.
RUN = re.compile(
    r"(?<![0-9])(?<![0-9][\x20().-])(?<![0-9][\x20().-]{2})[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
)
#: The groups of digits in a run that stand free of letters.
GROUP = re.compile("(?<![A-Za-z0-9])[0-9]++(?![A-Za-z])")
HANDLE = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z]++[0-9._%+-][A-Za-z0-9._%+-]*+")
DIGIT = re.compile("[0-9]")

#: Numbers are similar if their last digits are the same.
SHARED_DIGITS = 7

#: No card number has more digits.
LONGEST_NUMBER = 19

#: The most digits a country code has; people leave it out.
COUNTRY_CODE = 3

#: How often a mention that no pattern takes is personal data all the same, before its document is considered.
MISSED = 0.1

#: From this probability on, a mention becomes a span.
CONFIDENT = 0.5

ROUNDS = 20

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    """Every second digit from the right is doubled, less 9 if above 9; the sum must end in 0."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        digit <<= place % 2
        total += digit - 9 * (digit > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Matches of name, ``@`` and domain from the left, found from each ``@`` so that words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        window = 64
        while (length := NAME_BACKWARDS.match(text[max(done, at - window) : at][::-1]).end()) == window:
            window *= 2
        domain = DOMAIN.match(text, at + 1) if length else None
        if domain:
            yield "email", at - length, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Personal data written in full, by kind and then by place; ends are exclusive."""
    spans = list(_emails(text))
    if DIGIT.search(text):
        for match in IP.finditer(text):
            parts = [p.lstrip("0") for p in match[0].split(".")]
            if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts):
                spans.append(("ip", *match.span()))
        for match in CARD.finditer(text):
            if len(match[0]) >= 16 and 16 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
                spans.append(("card", *match.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


@dataclass
class Mention:
    """A node: its place, its label if a pattern fixed it, what it looks like, and what similar mentions share."""

    start: int
    end: int
    label: int | None
    shape: str
    shared: str | None


def _without(text: str, taken: list[tuple[int, int]]) -> str:
    """The text with line feeds in the places ``taken``, which are in order."""
    parts, at = [], 0
    for start, end in taken:
        parts += text[at:start], "\n" * (end - max(at, start))
        at = max(at, end)
    return "".join(parts) + text[at:]


def _repeats(ends: list[int], digits: str, known: set[str], endings: set[str]) -> Iterator[tuple[int, int]]:
    """First and last group of every number in a run that ends like a known one, from the right.

    ``digits`` are those of the whole run, and ``ends`` says where each group
    ends in them.  A number begins where a known one does, with or without its
    country code and leading zeros.  If only the endings agree, it has all
    groups back to the number before, or the fewest if one number cannot have
    so many."""
    begins = [0, *ends]
    similar = [i for i, end in enumerate(ends) if digits[max(0, end - SHARED_DIGITS) : end] in endings]
    free = len(ends)
    while similar:
        last = similar.pop()
        if last >= free:
            continue
        starts, first = [], last
        while first >= 0 and ends[last] - begins[first] <= LONGEST_NUMBER:
            if ends[last] - begins[first] >= SHARED_DIGITS:
                starts.append(first)
            first -= 1
        if not starts:
            continue
        whole = [i for i in starts if not known.isdisjoint((part := digits[begins[i] : ends[last]], part.lstrip("0")))]
        after = next((i + 1 for i in reversed(similar) if i < starts[0]), 0)
        free = whole[-1] if whole else after if after in starts else starts[0]
        yield free, last


def _numbers(text: str, found: set[str]) -> Iterator[Mention]:
    """Everything that looks like a long number; ``found`` has the digits of those that patterns found.

    A run that repeats some of them, in full or by their last digits, is split
    into these.  Any other run is one number, if it is not too long for that."""
    endings = {number[-SHARED_DIGITS:] for number in found}
    known = {number[cut:] for number in found for cut in range(COUNTRY_CODE + 1) if len(number) - cut >= SHARED_DIGITS}
    for run in RUN.finditer(text):
        groups = list(GROUP.finditer(text, run.start(), run.end() + 1))  # with the character that may be a letter
        digits = "".join(g[0] for g in groups)
        ends = list(accumulate(len(g[0]) for g in groups))
        numbers = list(_repeats(ends, digits, known, endings)) if endings else []
        if not numbers and len(digits) <= LONGEST_NUMBER and len(digits) == len(_digits(run[0])):
            numbers = [(0, len(groups) - 1)]
        for first, last in numbers:
            number = "".join(g[0] for g in groups[first : last + 1])
            yield Mention(groups[first].start(), groups[last].end(), None, f"{len(number)} digits", number[-SHARED_DIGITS:])


def mentions(text: str, spans: list[Span]) -> list[Mention]:
    """All nodes of a document in order.  Mentions that overlap a span of a pattern are that span."""
    nodes, names, numbers = [], set(), set()
    for kind, start, end in spans:
        found = text[start:end]
        if kind == "email":
            name = found.split("@")[0].strip(".").lower()
            names.add(name)
            nodes.append(Mention(start, end, 1, "name", f"name {name}"))
        else:
            digits = _digits(found)
            shape, shared = f"{min(len(digits), 20)} digits", digits[-SHARED_DIGITS:]
            if kind == "ip":
                shape, shared = "address", None
            else:
                numbers.add(digits)
            nodes.append(Mention(start, end, LABELS.index(kind), shape, shared))
    taken = sorted((n.start, n.end) for n in nodes)
    others = []
    if DIGIT.search(text):
        others += _numbers(_without(text, taken), numbers)
    if names:
        for match in HANDLE.finditer(text):
            name = match[0].rstrip(".")
            if name.lower() in names:
                others.append(Mention(match.start(), match.start() + len(name), None, "name", f"name {name.lower()}"))
    others.sort(key=lambda m: (m.start, m.end))
    at, last_end = 0, 0
    for other in others:
        while at < len(taken) and taken[at][1] <= other.start:
            at += 1
        if other.start >= last_end and (at == len(taken) or taken[at][0] >= other.end):
            nodes.append(other)
            last_end = other.end
    return sorted(nodes, key=lambda m: (m.start, m.end))


def similar_pairs(nodes: list[Mention]) -> list[tuple[int, int]]:
    """Skip links: each mention with the one before it that shares its key, and
    with the first that does, or the first that a pattern labelled."""
    hubs, latest, pairs = {}, {}, set()
    for i, node in enumerate(nodes):
        if node.shared and (node.shared not in hubs or node.label and not nodes[hubs[node.shared]].label):
            hubs[node.shared] = i
    for i, node in enumerate(nodes):
        if node.shared:
            for other in (hubs[node.shared], latest.get(node.shared, i)):
                if other != i:
                    pairs.add((min(other, i), max(other, i)))
            latest[node.shared] = i
    return sorted(pairs)


@dataclass(frozen=True)
class Potentials:
    """Log-potentials: kinds by shape, neighbouring labels, and labels of similar mentions."""

    shapes: dict[str, np.ndarray]
    neighbours: np.ndarray
    similar: np.ndarray


def _counts(text: str | None) -> Iterator[str]:
    nodes = mentions(text or "", pattern_spans(text or ""))
    labels = [n.label or 0 for n in nodes]
    yield from (f"shape {n.shape}|{n.label}" for n in nodes if n.label)
    yield from (f"neighbours {a}|{b}" for a, b in zip(labels, labels[1:]))
    # What patterns leave unlabelled may be personal data in another spelling,
    # so only pairs with two known labels tell how well similar mentions agree.
    yield from (f"similar {labels[a]}|{labels[b]}" for a, b in similar_pairs(nodes) if labels[a] and labels[b])


def learn_potentials(documents: DataFrame) -> Potentials:
    """Count shapes, neighbours and similar pairs over all ``documents`` and turn them into potentials."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(_counts(text.as_py()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["what", "times"]
        )

    counted = documents.select("text").mapInArrow(run, "what string, times long").groupBy("what").agg(F.sum("times"))
    shapes, pairs = {}, {"neighbours": np.ones((5, 5)), "similar": np.ones((5, 5))}
    for what, times in counted.collect():  # a few dozen shapes and 50 pairs of labels at most
        name, label = what.rsplit("|", 1)
        kind, rest = name.split(" ", 1)
        if kind == "shape":
            shapes.setdefault(rest, np.ones(5))[int(label)] += times
        else:
            pairs[kind][int(rest), int(label)] += times

    for shape, times in shapes.items():
        times[0] = 0
        shapes[shape] = np.log(np.concatenate([[1 - MISSED], MISSED * times[1:] / times.sum()]))
    beside = pairs["neighbours"] + pairs["neighbours"].T
    expected = np.outer(beside.sum(axis=0), beside.sum(axis=0)) / beside.sum()
    alike = pairs["similar"] + pairs["similar"].T
    alike[0, 0] += alike[1:, 1:].diagonal().sum()  # two unlabelled mentions agree as often as two labelled ones
    given = np.log(alike / alike.sum(axis=1, keepdims=True))
    return Potentials(shapes, np.log(beside / expected), (given + given.T) / 2)


def label_chances(nodes: list[Mention], potentials: Potentials) -> np.ndarray:
    """Each node's probability of every label, after loopy message passing."""
    unknown = np.log([1 - MISSED, *[MISSED / 4] * 4])
    own = np.stack([potentials.shapes.get(n.shape, unknown) for n in nodes])
    for i, node in enumerate(nodes):
        if node.label:
            own[i] = np.where(np.arange(5) == node.label, 0, -50.0)
    chain, skips = [(i, i + 1) for i in range(len(nodes) - 1)], similar_pairs(nodes)
    belief = own
    if chain:
        pairs = np.array(chain + skips)
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        tables = np.concatenate([np.repeat(potentials.neighbours[None], len(chain), 0), np.repeat(potentials.similar[None], len(skips), 0)])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = (np.arange(len(source)) + len(pairs)) % len(source)
        messages = np.zeros((len(source), 5))
        for _ in range(ROUNDS):
            sent = (belief[source] - messages[back])[:, :, None] + tables
            new = np.logaddexp.reduce(sent, axis=1)
            new -= np.logaddexp.reduce(new, axis=1)[:, None]
            settled = np.abs(new - messages).max() < 1e-3
            messages = (messages + new) / 2 if not settled else new
            belief = own.copy()
            np.add.at(belief, target, messages)
            if settled:
                break
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None])


def find_spans(text: str | None, potentials: Potentials) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those that the document's other mentions add."""
    text = text or ""
    spans = pattern_spans(text)
    nodes = mentions(text, spans)
    added = []
    if any(n.label is None for n in nodes):
        for node, chances in zip(nodes, label_chances(nodes, potentials)):
            if node.label is None and 1 - chances[0] >= CONFIDENT:
                added.append((KINDS[int(chances[1:].argmax())], node.start, node.end))
    return spans, added


def personal_data(text: str, potentials: Potentials) -> Column:
    """An expression for the personal data in a text column; NULL has none.

    A struct of ``found`` (by patterns) and ``added`` (by the random field),
    both arrays of ``kind``, ``start`` and ``end`` in code points, by kind and
    then by place."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("struct<found: array<struct<kind: string, start: long, end: long>>, added: array<struct<kind: string, start: long, end: long>>>")
    def found(texts: pa.Array) -> pa.Array:
        both = [find_spans(t.as_py(), potentials) for t in texts]
        columns = [
            pa.array(
                [[dict(zip(("kind", "start", "end"), s)) for s in sorted(b[i], key=_listed)] for b in both], pa.list_(span)
            )
            for i in (0, 1)
        ]
        return pa.StructArray.from_arrays(columns, names=["found", "added"])

    return found(F.col(text))


def _listed(span: Span) -> tuple[int, int, int]:
    return KINDS.index(span[0]), span[1], span[2]
