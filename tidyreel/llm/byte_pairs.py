"""Byte-pair encoding and decoding by forced boundaries.

No merge can join two bytes that stand side by side in no token of the vocabulary. Words are cut at
all such places, the fragments between them are encoded independently, each distinct one once, and
their tokens put end to end are those of the whole text.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from tidyreel.llm import words
from tidyreel.llm.tables import documents, identified_texts

#: How the supported tokenizer files cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Distinct fragments a task remembers before it starts afresh.
REMEMBERED = 1 << 20
#: Bytes of a fragment beyond which merging keeps a queue.
LONG = 100
#: Special tokens are held as surrogates, which no text contains, until they have their ids.
_SPECIAL = 0xD800
_UNKNOWN, _SPACE, _LETTER, _SYMBOL, _NUMBER, _MARK = range(6)
_CLOSED = np.uint64(0x9E3779B97F4A7C15)


def _byte_spellings() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(value if value in visible else next(others)) for value in range(256)]


@dataclass
class Vocabulary:
    """A tokenizer file as tables for encoding and decoding.

    ``single`` has the id of each byte, and from 256 on of each byte at the end of a word; ``pairs``
    has the pairs of ids that merge, as sorted numbers, ``ranks`` the place of each in the order of
    merges, and ``made`` the id that each merge makes.
    ``apart[a, b]`` tells that byte a never stands before b in a token, b counted from 256 on if the
    word ends with it.
    """

    normalizer: Normalizer
    pre_tokenizer: PreTokenizer
    single: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    made: np.ndarray
    apart: np.ndarray
    special: dict[str, int]
    tokens: pa.Array

    @classmethod
    def load(cls, tokenizer_file: str) -> Vocabulary:
        """Read a file of the tokenizers library: byte-level BPE over words, with an ending for their last byte."""
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        model, cutter = content["model"], content["pre_tokenizer"].get("pretokenizers", [{}])[0]
        ending, added = model["end_of_word_suffix"], content["added_tokens"]
        if model["type"] != "BPE" or not ending or cutter.get("pattern") != {"Regex": WORDS} or content["decoder"]:
            raise ValueError("only byte-level BPE files with word endings are supported")
        if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("special tokens are only found as they are written")
        ids, spellings = model["vocab"], _byte_spellings()
        single = np.array([ids[character + end] for end in ("", ending) for character in spellings])
        pairs, made = np.array([((ids[a] << 32) + ids[b], ids[a + b]) for a, b in model["merges"]]).T
        ranks = np.argsort(pairs)
        value = {character: i for i, character in enumerate(spellings)}
        apart = np.ones((256, 512), dtype=bool)
        for token in ids:
            own = [value[character] for character in token.removesuffix(ending)]
            if own and token.endswith(ending):
                own[-1] += 256
            apart[own[:-1], own[1:]] = False
        special = {token["content"]: token["id"] for token in added}
        by_id = {i: token for token, i in (ids | special).items()}
        library = Tokenizer.from_file(tokenizer_file)
        return cls(library.normalizer, library.pre_tokenizer, single, pairs[ranks], ranks, made, apart, special,
                   pa.array([by_id.get(i, "") for i in range(max(by_id) + 1)]))

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair of ids in the order of merges, or the number of merges for a pair that never merges."""
        pairs = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], len(self.made))

    def merged(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.LargeListArray]:
        """Ids of fragments, given as the ids of their bytes: which fragment, and its ids after all merges.

        All fragments advance together. Each step carries out one merge in every fragment, the
        earliest in the order of merges and the leftmost of these. Done fragments leave.
        """
        sizes, names = np.diff(bounds), np.arange(len(bounds) - 1)
        none, done = len(self.made), []
        ranks = np.full(len(ids), none)
        ranks[:-1] = self.merge_ranks(ids[:-1], ids[1:])
        ranks[bounds[1:] - 1] = none
        while len(names):
            starts = np.cumsum(sizes) - sizes
            least = np.minimum.reduceat(ranks, starts)
            on = least < none
            inside = np.repeat(on, sizes)
            done.append((names[~on], sizes[~on], ids[~inside]))
            names, sizes, ids, ranks, least = names[on], sizes[on], ids[inside], ranks[inside], least[on]
            if not len(names):
                break
            starts = np.cumsum(sizes) - sizes
            hits = np.flatnonzero(ranks == np.repeat(least, sizes))
            at = hits[np.searchsorted(hits, starts)]
            ids[at] = self.made[least]
            ranks[at] = ranks[at + 1]
            left = np.ones(len(ids), dtype=bool)
            left[at + 1] = False
            ids, ranks, sizes = ids[left], ranks[left], sizes - 1
            at -= np.arange(len(at))
            starts -= np.arange(len(starts))
            after, before = at[at + 1 < starts + sizes], at[at > starts] - 1
            for pair in (after, before):
                ranks[pair] = self.merge_ranks(ids[pair], ids[pair + 1])
        ends = np.cumsum(np.concatenate([[0], *(part for _, part, _ in done)]))
        values = np.concatenate([part for _, _, part in done]).astype(np.int32)
        return np.concatenate([part for part, _, _ in done]), pa.LargeListArray.from_arrays(pa.array(ends), pa.array(values))

    @cached_property
    def rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))

    def merged_by_queue(self, ids: list[int]) -> list[int]:
        """The same merges for a long fragment, whose pairs are not searched anew for each merge."""
        ranks = self.rank_of_pair
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(ranks[pair], at) for at, (a, b) in enumerate(zip(ids, ids[1:])) if (pair := (a << 32) + b) in ranks]
        heapq.heapify(waiting)
        while waiting:
            rank, at = heapq.heappop(waiting)
            right = after[at]
            if ids[at] < 0 or right == len(ids) or ranks.get((ids[at] << 32) + ids[right]) != rank:
                continue  # an earlier merge took one of the two
            ids[at], ids[right], after[at] = int(self.made[rank]), -1, after[right]
            if after[at] < len(ids):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(ids) and (found := ranks.get((ids[left] << 32) + ids[after[left]])) is not None:
                    heapq.heappush(waiting, (found, left))
        return [i for i in ids if i >= 0]


class Encoder:
    """Encodes texts, remembering the fragments met so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.kinds = np.full(0x110000, _UNKNOWN, dtype=np.uint8)
        self.kinds[_SPECIAL : _SPECIAL + len(vocabulary.special)] = _MARK
        self.marks = {mark: chr(_SPECIAL + i) for i, mark in enumerate(vocabulary.special)}
        # Of two special tokens that begin alike, the longer one is meant.
        self.special = re.compile("|".join(re.escape(mark) for mark in sorted(self.marks, key=len, reverse=True)) or r"(?!)")
        self.plain: set[str] = set()
        self.odd: set[str] = set()
        self._forget()

    def _forget(self) -> None:
        self.keys, self.places = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.ids = pa.array([], pa.large_list(pa.int32()))

    def _normalized(self, text: str) -> str:
        """A text as the vocabulary spells it. Special tokens are found before, and divide it."""
        if found := self.special.findall(text):
            parts = [self._normalized(part) for part in self.special.split(text)]
            return parts[0] + "".join(self.marks[mark] + part for mark, part in zip(found, parts[1:], strict=True))
        if text.isascii():
            return text.lower()
        for character in set(text).difference(self.plain, self.odd):
            (self.plain if self._is_plain(character) else self.odd).add(character)
        if self.odd.isdisjoint(text) and unicodedata.is_normalized("NFC", text):
            return text.replace("Σ", "σ").lower()
        return self.vocabulary.normalizer.normalize_str(text)

    def _is_plain(self, character: str) -> bool:
        """Do the tokenizer and Python, whose versions of Unicode differ, agree on a character's lower case?"""
        spelled = self.vocabulary.normalizer.normalize_str(character)
        return unicodedata.category(character) != "Cn" and spelled in (character.replace("Σ", "σ").lower(), " ")

    def _kinds_of(self, characters: np.ndarray) -> np.ndarray:
        """Kind of each character. New ones are shown to the tokenizer, twice between two letters."""
        kinds = self.kinds[characters]
        for code in np.unique(characters[kinds == _UNKNOWN]).tolist():
            pieces = self.vocabulary.pre_tokenizer.pre_tokenize_str(f"a{chr(code) * 2}a")
            self.kinds[code] = {1: _LETTER, 2: _SPACE, 3: _SYMBOL, 4: _NUMBER}[len(pieces)]
        return self.kinds[characters]

    def _fragments(self, texts: list[str]) -> tuple[words.Words, np.ndarray]:
        """Fragments of the texts between all certain boundaries, and which of them end a word."""
        joined = "\n".join([*texts, ""])
        characters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        kinds = self._kinds_of(characters)
        first = np.ones(len(characters) + 1, dtype=bool)
        first[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] >= _NUMBER)
        _join_contractions(characters, first)
        places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # byte of each character
        starts = places[np.flatnonzero(first)]
        closing = np.zeros(len(data), dtype=np.int64)
        closing[starts[1:] - 1] = 256
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = self.vocabulary.apart[data[:-1], data[1:] + closing[1:]]
        marks = places[np.flatnonzero(kinds == _MARK)]
        cut[np.concatenate([marks + 1, marks + 2])] = False
        cut[starts] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        blank = np.repeat(kinds == _SPACE, np.diff(places))
        starts, ends = starts[~blank[starts]], ends[~blank[starts]]
        lengths = np.array([len(text) + 1 for text in texts], dtype=np.int64)
        offsets = places[np.concatenate([[0], np.cumsum(lengths)])]
        return words.Words(data, starts, ends, np.searchsorted(starts, offsets)), closing[ends - 1] > 0

    def encode(self, texts: list[str]) -> pa.LargeListArray:
        """Token ids of each text."""
        found, closed = self._fragments([self._normalized(text) for text in texts])
        hashes = words.mix(found.hashes() + closed * _CLOSED)
        keys, example, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > REMEMBERED:
            self._forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            self._learn(keys[new], found, closed, example[new])
        ids = self.ids.take(pa.array(self.places[np.searchsorted(self.keys, keys)][place]))
        return pa.LargeListArray.from_arrays(ids.offsets.take(pa.array(found.bounds)), ids.values)

    def _learn(self, keys: np.ndarray, found: words.Words, closed: np.ndarray, which: np.ndarray) -> None:
        """Encode new fragments and add them to those remembered."""
        starts, sizes = found.starts[which], (found.ends - found.starts)[which]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        data = found.data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)].astype(np.int64)
        data[bounds[1:] - 1] += np.where(closed[which], 256, 0)
        # No other fragment has the first byte of a surrogate together with these second ones.
        alone = np.flatnonzero((sizes > LONG) | (data[bounds[:-1]] == 0xED) & (sizes == 3) & (data[np.minimum(bounds[:-1] + 1, len(data) - 1)] >= 0xA0))
        ids = self.vocabulary.single[data]
        own = [self._special_or_long(data[a:b], ids[a:b]) for a, b in zip(bounds[alone].tolist(), bounds[alone + 1].tolist(), strict=True)]
        together = np.ones(len(which), dtype=bool)
        together[alone] = False
        rest = np.flatnonzero(together)
        names, merged = self.vocabulary.merged(ids[np.repeat(together, sizes)], np.concatenate([[0], np.cumsum(sizes[rest])]))
        self.keys = np.concatenate([self.keys, keys[rest[names]], keys[alone]])
        self.places = np.concatenate([self.places, len(self.ids) + np.arange(len(which))])
        self.ids = pa.concat_arrays([self.ids, merged, pa.array(own, pa.large_list(pa.int32()))])
        order = np.argsort(self.keys)
        self.keys, self.places = self.keys[order], self.places[order]

    def _special_or_long(self, data: np.ndarray, ids: np.ndarray) -> list[int]:
        if len(data) > LONG:
            return self.vocabulary.merged_by_queue(ids.tolist())
        mark = (data & 0xFF).astype(np.uint8).tobytes().decode("utf-8", "surrogatepass")
        return [list(self.vocabulary.special.values())[ord(mark) - _SPECIAL]]

    def decode(self, ids: pa.LargeListArray) -> pa.Array:
        """The tokens of each text, joined by spaces."""
        return pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets, self.vocabulary.tokens.take(ids.values)), " ")


def _join_contractions(characters: np.ndarray, first: np.ndarray) -> None:
    """Let ``'s``, ``'re`` and the like begin at their apostrophe, if that does not continue other symbols."""
    at = np.flatnonzero((characters == ord("'")) & first[:-1])
    near = np.append(characters, [0, 0])
    one, two = near[at + 1], near[at + 2]
    long = np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
    short = np.isin(one, [ord(letter) for letter in "stmd"])
    first[at[long | short] + 1] = False
    first[at[long] + 3] = True
    first[at[short] + 2] = True


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Batches of ``doc_id`` and ``text`` as ``doc_id``, ``token_ids`` and the ``text`` decoded from them."""
    encoder = Encoder(vocabulary)
    for batch in batches:
        for first, _, offsets in words.text_slices(batch.column("text"), 1 << 20):
            part = batch.slice(first, len(offsets) - 1)
            ids = encoder.encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, encoder.decode(ids)], names=["doc_id", "token_ids", "text"])


def byte_pair_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``token_ids``, and the ``text`` decoded from them.

    Ids and decoded texts equal those of the tokenizers library without added special tokens; names
    of special tokens within a text count as these. A null, empty or blank text has no tokens and
    decodes to an empty text.
    """
    known = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(tokenizer_file))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encoded(batches, known.value):
            yield batch.set_column(1, "token_ids", batch.column("token_ids").cast(pa.list_(pa.int32())))

    return identified_texts(docs, id_col, text_col).mapInArrow(rows, "doc_id long, token_ids array<int>, text string")


def default_tokenizer() -> str:
    """The tokenizer file with word endings in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each text of the documents table, with digests of its ids and of the decoded text.

    Ids are hashed as little-endian 32-bit integers.
    """
    known = spark.sparkContext.broadcast(Vocabulary.load(default_tokenizer()))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encoded(batches, known.value):
            ids = batch.column("token_ids")
            data, bounds = ids.values.to_numpy().astype("<u4").tobytes(), ids.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)),
                 pa.array([hashlib.sha256(data[4 * a : 4 * b]).hexdigest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]),
                 pa.array([hashlib.sha256(text.encode()).hexdigest() for text in batch.column("text").to_pylist()])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (identified_texts(documents(spark, folder), "doc_id", "text")
            .mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
