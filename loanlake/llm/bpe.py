"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Encoding a word by repeated merging has a useful property: the encoding of
every prefix ends in exactly one token, and it is the encoding of a shorter
prefix plus that token.  So one pass over the word is enough.  An automaton
over the vocabulary names the tokens that end at each position; of these, the
last token of the prefix is the one that can stand next to the last token of
the prefix before it.  Following these last tokens back from the end of the
word gives the ids.

Two tokens can stand side by side if no merge ever joins symbols across their
border.  That depends on the two tokens only and is remembered.

Token ids are stored as little-endian unsigned 32-bit integers, four bytes a
token, the form in which training jobs map token files into memory.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Ends a word inside the automaton; the vocabulary writes it as a suffix of several characters.
WORD_END = "\x00"

#: Token pairs, and recent words, that a Python worker remembers; of words, as many older ones too.
REMEMBERED = 150_000

#: Two ids make one number: the left one moves up by so many bits.
PAIR = 20

#: The left half of a pair whose right token begins a word.
START = (1 << PAIR) - 1 << PAIR

#: The rank of a merge that never comes.
NEVER = 1 << 60

#: Texts converted at a time.
ROWS = 256

_BEYOND_LATIN = re.compile(r"[^\x00-ɏ]")

#: The usual split into contractions, words, single digits and other signs, for Latin texts in
#: lower case.  The standard library takes raised digits and fractions for letters.
LATIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LATIN_WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w \t-\r\x85\xa0]|_)+")


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """A word-level BPE vocabulary with word-end suffix, from the text of its tokenizer file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or spec.get("decoder"):
            raise ValueError("expected a BPE vocabulary with a word-end suffix and no decoder")
        self.library = Tokenizer.from_str(text)
        suffix, ids = model["end_of_word_suffix"], model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.latin_words = _LATIN_WORDS if split == LATIN_SPLIT else self.words
        self.merges: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self.merges[pair[0] << PAIR | pair[1]] = rank
            self.parts.setdefault(ids[left + right], (*pair, rank))
        self.edges: tuple[dict, dict] = {}, {}
        self.automaton = ahocorasick.Automaton()
        for name, i in ids.items():
            if i not in self.parts or self._first_across(*self.parts[i][:2]) == self.parts[i][2]:
                symbols = name.removesuffix(suffix) + WORD_END if name.endswith(suffix) else name
                self.automaton.add_word(symbols, (i, len(symbols)))
        self.automaton.make_automaton()
        self.byte_symbols = _byte_symbols()
        self.known_words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.known_pairs: dict[int, bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that lie at one edge of ``token`` while it is being merged,
        from the single symbol up, each with the rank of the merge that ends it."""
        known = self.edges[side].get(token)
        if known is None:
            known, at = [(token, NEVER)], token
            while at in self.parts:
                ended, at = self.parts[at][2], self.parts[at][side]
                known.append((at, ended))
            self.edges[side][token] = known = known[::-1]
        return known

    def _first_across(self, left: int, right: int) -> int | None:
        """The rank of the first merge across the border of two neighbours, if there is any.

        Merges run by rank, and from the left within a rank."""
        merges = self.merges.get
        left_edge, right_edge = iter(self._edge(left, 1)), iter(self._edge(right, 0))
        (x, x_ends), (y, y_ends) = next(left_edge), next(right_edge)
        while True:
            rank = merges(x << PAIR | y)
            if rank is not None and rank < x_ends and rank <= y_ends:
                return rank
            if x_ends <= y_ends:
                if x_ends == NEVER:
                    return None
                x, x_ends = next(left_edge)
            else:
                y, y_ends = next(right_edge)

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens, the left one moved up, stay apart when they are neighbours."""
        if len(self.known_pairs) >= REMEMBERED:
            self.known_pairs.clear()
        fits = self.known_pairs[left | right] = left == START or self._first_across(left >> PAIR, right) is None
        return fits

    def encode_symbols(self, symbols: str) -> list[int]:
        """The ids of one word, given as byte symbols without the word end."""
        # last[i] is the last token of the prefix that ends at symbol i, moved up to
        # serve as the left half of a pair.  The empty prefix stands at index -1.
        size = len(symbols) + 1
        last, lengths = [None] * size + [START], [0] * size
        known = self.known_pairs.get
        for end, (token, length) in self.automaton.iter(symbols + WORD_END):
            if last[end] is None and (before := last[end - length]) is not None:
                fits = known(before | token)
                if fits or fits is None and self.fits(before, token):
                    last[end], lengths[end] = token << PAIR, length
        ids, at = [], size - 1
        while at >= 0:
            ids.append(last[at] >> PAIR)
            at -= lengths[at]
        return ids[::-1]

    def _pack(self, word: str) -> bytes:
        symbols = word if word.isascii() and word.isalnum() else word.encode().decode("latin-1").translate(self.byte_symbols)
        ids = self.encode_symbols(symbols)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_plain(self, text: str) -> list[bytes]:
        if _BEYOND_LATIN.search(text):
            # Other scripts: the library's own Unicode tables decide case, composition and word borders.
            words = self.words.findall(self.library.normalizer.normalize_str(text))
        else:
            words = self.latin_words.findall(unicodedata.normalize("NFC", text).lower())
        known, older = self.known_words, self.older_words
        packed = list(map(known.get, words))
        if None in packed:
            for i, word in enumerate(words):
                if packed[i] is None:
                    packed[i] = known.get(word) or older.get(word) or self._pack(word)
                    if len(word) <= 64:
                        known[word] = packed[i]
            if len(known) > REMEMBERED:
                # Words that are still in use come back from the older half.
                self.known_words, self.older_words = {}, known
        return packed

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a whole text; none for NULL.  Special tokens in the text keep their own ids."""
        if not text:
            return b""
        if self.split_special is None or not any(s in text for s in self.special):
            return b"".join(self._encode_plain(text))
        return b"".join(
            chain.from_iterable(
                [self.special[part].to_bytes(4, "little")] if part in self.special else self._encode_plain(part)
                for part in self.split_special.split(text)
            )
        )


def _byte_symbols() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte:
    printable Latin-1 characters stand for themselves, the others for U+0100 onwards in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


@lru_cache(maxsize=1)
def _encoder(text: str) -> Encoder:
    return Encoder(text)


@lru_cache(maxsize=1)
def _names(text: str) -> list[str]:
    """How each id is spelled."""
    spec = json.loads(text)
    names = {i: name for name, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [names.get(i, "") for i in range(max(names) + 1)]


def _spell_all(packed: list[bytes | None], tokenizer: str) -> pa.Array:
    """The tokens of each text with blanks between, as a vocabulary without decoder spells them."""
    name = _names(tokenizer).__getitem__
    return pa.array([" ".join(map(name, memoryview(p or b"").cast("I"))) for p in packed], pa.string())


def _converted(df: DataFrame, old: str, new: dict[str, str], convert) -> DataFrame:
    """Put the columns that ``convert(column old)`` returns in the place of ``old``."""
    kept = [f for f in df.schema if f.name != old and f.name not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):  # few texts are unpacked at a time
                part = batch.slice(start, ROWS)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], *convert(part.column(0))], names=[*part.schema.names[1:], *new]
                )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{name} {kind}" for name, kind in new.items()]
    return df.select(old, *[f"`{f.name}`" for f in kept]).mapInArrow(run, ", ".join(fields))


def encode(documents: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """Replace the column ``text`` by ``token_ids``, the packed ids of the whole text.

    ``tokenizer`` is the text of a tokenizer file; it travels with the job, so
    executors need no file.  NULL and blank texts have no tokens.  With
    ``decoded``, a column of that name holds what decoding the ids gives.  Given
    columns with the names of new ones are replaced; all others stay."""

    def convert(texts: pa.Array) -> list[pa.Array]:
        # Looking an encoder up compares the whole tokenizer file, so it is done once for many texts.
        encode_text = _encoder(tokenizer).encode
        packed = [encode_text(t.as_py()) for t in texts]
        spelled = [_spell_all(packed, tokenizer)] if decoded else []
        return [pa.array(packed, pa.binary()), *spelled]

    return _converted(documents, "text", {"token_ids": "binary"} | ({"decoded": "string"} if decoded else {}), convert)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the column ``token_ids`` by ``decoded``, the spelled tokens."""
    return _converted(
        encoded, "token_ids", {"decoded": "string"},
        lambda ids: [_spell_all(ids.to_pylist(), tokenizer)],
    )
