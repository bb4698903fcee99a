"""SentencePiece encoding and decoding in numpy, for BPE models with byte fallback.

Texts are cut into words, each with the spaces before it, which no piece of such a model crosses.
A task encodes each distinct word once. Words of equal length advance together through a Viterbi
lattice: hashes of their substrings are looked up among the pieces, and for every position the best
piece ending there is stored as backpointer.

A BPE model fixes the order of merges instead of a score to be summed, so the lattice only admits a
piece next to one that merging would leave beside it. That leaves one path, the one that merging
finds, and the ids equal those of the SentencePiece library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tidyreel.llm import words
from tidyreel.llm.tables import documents, identified_texts

SPACE = "▁"
#: Distinct words a task remembers before it starts afresh.
REMEMBERED_WORDS = 1 << 20
#: Characters unknown to the model are held as this number plus their code point, until cut into bytes.
_UNKNOWN = 1 << 24


class Lookup:
    """A hash table from 64-bit keys to numbers, probed for whole arrays. Absent keys give -1."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.mask = np.uint64((1 << max(4, int(len(keys) * 4).bit_length())) - 1)
        self.keys = np.zeros(int(self.mask) + 1, dtype=np.uint64)
        self.values = np.full(int(self.mask) + 1, -1, dtype=np.int64)
        keys, values, slots = keys.astype(np.uint64), np.asarray(values), words.mix(keys.astype(np.uint64)) & self.mask
        while len(keys):
            free = self.values[slots] < 0
            _, first = np.unique(slots[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            rest = np.ones(len(keys), dtype=bool)
            rest[placed] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + np.uint64(1)) & self.mask

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = words.mix(keys.astype(np.uint64)) & self.mask
        out = self.values[slots]
        on = np.flatnonzero((out >= 0) & (self.keys[slots] != keys))
        while len(on):
            slots[on] = (slots[on] + np.uint64(1)) & self.mask
            out[on] = self.values[slots[on]]
            on = on[(out[on] >= 0) & (self.keys[slots[on]] != keys[on])]
        return out


def _extended(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Hashes of substrings made longer by one character each."""
    return words.mix(hashes * np.uint64(0x9E3779B97F4A7C15) + characters.astype(np.uint64) + np.uint64(1))


@dataclass
class Pieces:
    """A model's pieces, as tables for encoding and decoding.

    ``substrings`` maps every beginning of a piece to the piece's id plus one, or to 0 if it is only
    a beginning. ``ranks`` has the place of a piece in the order of merges, -1 for what no merge
    makes; ``halves`` the two pieces it is merged from; ``merges`` the piece that two pieces make.
    """

    substrings: Lookup
    ranks: np.ndarray
    halves: np.ndarray
    merges: Lookup
    byte_ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a SentencePiece model file (BPE, byte fallback, a space put before each text)."""
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = {i for i in range(len(model)) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        byte_ids = np.array([model.piece_to_id(f"<0x{value:02X}>") for value in range(256)])
        text = {i: model.id_to_piece(i) for i in range(len(model)) if i not in special and not model.is_byte(i)}
        if any(SPACE in piece.lstrip(SPACE) for piece in text.values()):
            raise ValueError("the model has pieces that cross a space")
        ids = {piece: i for i, piece in text.items()}
        order = {i: rank for rank, i in enumerate(sorted(text, key=lambda i: (-model.get_score(i), i)))}
        ranks, halves = np.full(len(model), -1), np.zeros((len(model), 2), dtype=np.int64)
        values, made = [], set()
        for i, piece in text.items():
            if len(piece) == 1:
                made.add(i)
            elif pair := _last_merge(piece, ids, order):
                made.add(i)
                ranks[i], halves[i] = order[i], pair
            values += [((ids[piece[:cut]] << 32) + ids[piece[cut:]], i) for cut in range(1, len(piece))
                       if piece[:cut] in ids and piece[cut:] in ids]
        beginnings: dict[int, int] = {}
        numbers, spellings = np.array(list(text)), np.array(list(text.values()))
        lengths, hashes = np.array([len(piece) for piece in text.values()]), np.zeros(len(text), dtype=np.uint64)
        codes = spellings.view("<u4").reshape(len(text), -1)
        for at in range(codes.shape[1]):
            on = lengths > at
            numbers, lengths, codes, hashes = numbers[on], lengths[on], codes[on], _extended(hashes[on], codes[on, at])
            for key, i, whole in zip(hashes.tolist(), numbers.tolist(), (lengths == at + 1).tolist(), strict=True):
                beginnings[key] = i + 1 if whole and i in made else beginnings.get(key, 0)
        spelled = [text[i].replace(SPACE, " ").encode() if i in text else b"" for i in range(len(model))]
        for value, i in enumerate(byte_ids):
            spelled[i] = bytes([value])
        merges = np.array(values, dtype=np.int64).reshape(-1, 2)
        return cls(Lookup(np.array(list(beginnings), dtype=np.uint64), np.array(list(beginnings.values()))), ranks, halves,
                   Lookup(merges[:, 0], merges[:, 1]), byte_ids, np.frombuffer(b"".join(spelled), dtype=np.uint8),
                   np.concatenate([[0], np.cumsum([len(s) for s in spelled])]))

    def adjoining(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Would merging leave these two pieces side by side?

        Undoes the merges that made them, latest first, and looks for an earlier merge across.
        """
        good, on = np.ones(len(left), dtype=bool), np.flatnonzero((left < _UNKNOWN) & (right < _UNKNOWN))
        left, right, limit = left[on], right[on], np.full(len(on), len(self.ranks) + 1)
        while len(on):
            across = self.merges[(left << 32) + right]
            bad = (across >= 0) & (self.ranks[across] < limit)
            good[on[bad]] = False
            a, b = self.ranks[left], self.ranks[right]
            go = ~bad & ((a >= 0) | (b >= 0))
            on, left, right, a, b = on[go], left[go], right[go], a[go], b[go]
            later = a > b
            limit = np.where(later, a, b + 1)
            left, right = np.where(later, self.halves[left, 1], left), np.where(later, right, self.halves[right, 0])
        return good

    def encode_equal(self, characters: np.ndarray) -> np.ndarray:
        """Ids of words of one length, given as a matrix of code points.

        Returns a matrix with each piece at its first character, and -1 elsewhere.
        """
        count, length = characters.shape
        ending: list[list[tuple[np.ndarray, np.ndarray, int]]] = [[] for _ in range(length + 1)]
        row, start = np.divmod(np.arange(count * length), length)
        hashes, size = np.zeros(count * length, dtype=np.uint64), 0
        while len(row):
            hashes, size = _extended(hashes, characters[row, start + size]), size + 1
            piece = self.substrings[hashes] - 1
            known = piece >= -1
            if size == 1:
                piece = np.where(piece < 0, _UNKNOWN + characters[row, start], piece)
            found = np.flatnonzero(piece >= 0)
            by_end = found[np.argsort(start[found], kind="stable")]
            cuts = np.searchsorted(start[by_end], np.arange(length + 1))
            for first in np.unique(start[by_end]).tolist():
                part = by_end[cuts[first] : cuts[first + 1]]
                ending[first + size].append((row[part], piece[part], size))
            on = known & (start + size < length)
            row, start, hashes = row[on], start[on], hashes[on]
        last = np.full((count, length + 1), -1, dtype=np.int64)
        back = np.zeros((count, length + 1), dtype=np.int64)
        for end in range(1, length + 1):
            rows = np.concatenate([r for r, _, _ in ending[end]])
            pieces = np.concatenate([p for _, p, _ in ending[end]])
            sizes = np.concatenate([np.full(len(r), s) for r, _, s in ending[end]])
            before = last[rows, end - sizes]
            allowed = (end == sizes) | (before >= 0)
            middle = np.flatnonzero(allowed & (end > sizes))
            allowed[middle] = self.adjoining(before[middle], pieces[middle])
            last[rows[allowed], end], back[rows[allowed], end] = pieces[allowed], sizes[allowed]
            ending[end] = []
        out = np.full((count, length), -1, dtype=np.int64)
        at, rows = np.full(count, length), np.arange(count)
        while len(rows):
            begin = at - back[rows, at]
            out[rows, begin] = last[rows, at]
            rows, at = rows[begin > 0], begin[begin > 0]
        return out

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of each text from its ids, with their bounds. The space put before it is left out."""
        data, ends = _gathered(self.data, self.bounds, ids)
        offsets = ends[bounds]
        keep = np.ones(len(data), dtype=bool)
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        keep[heads[data[heads] == 0x20]] = False
        return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def _last_merge(piece: str, ids: dict[str, int], order: dict[int, int]) -> tuple[int, int] | None:
    """The two pieces whose merge completes ``piece``; None if merging its characters does not lead to it."""
    parts, pair = list(piece), None
    while len(parts) > 1:
        options = [(order[ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
        if not options:
            return None
        _, i = min(options)
        pair = parts[i], parts[i + 1]
        parts[i : i + 2] = ["".join(pair)]
    return ids.get(pair[0], -1), ids.get(pair[1], -1)


def _gathered(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen rows of a ragged array end to end, with their bounds."""
    sizes = bounds[rows + 1] - bounds[rows]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(bounds[rows] - ends[:-1], sizes)], ends


class Encoder:
    """Encodes texts, remembering the words met so far."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self._forget()

    def _forget(self) -> None:
        self.keys, self.places = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.ids, self.bounds = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that each begin with a space, end to end, with the bounds of each text."""
        space = data == 0x20
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(first)
        found = words.Words(data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets))
        keys, example, place = np.unique(found.hashes(), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > REMEMBERED_WORDS:
            self._forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            self._learn(keys[new], found, example[new])
        rows = self.places[np.searchsorted(self.keys, keys)][place]
        ids, ends = _gathered(self.ids, self.bounds, rows)
        return ids, ends[found.bounds]

    def _learn(self, keys: np.ndarray, found: words.Words, which: np.ndarray) -> None:
        """Encode new words and add them to those remembered."""
        spans = np.stack([found.starts[which], found.ends[which]], axis=1)
        raw, ends = _gathered(found.data, spans.ravel(), np.arange(len(which)) * 2)
        heads = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # characters before each byte
        starts, lengths = heads[ends[:-1]], np.diff(heads[ends])
        data = np.frombuffer(raw.tobytes().decode().replace(" ", SPACE).encode("utf-32-le"), dtype="<u4")
        order = np.argsort(lengths, kind="stable")
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(lengths[order])) + 1, [len(order)]])
        flat, sizes = [], np.zeros(len(which), dtype=np.int64)
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            rows = order[low:high]
            out = self.pieces.encode_equal(data[starts[rows][:, None] + np.arange(lengths[rows[0]])].astype(np.int64))
            own, sizes[rows] = self._with_bytes(out)
            flat.append(own)
        self.places = np.concatenate([self.places, (len(self.bounds) - 1) + np.argsort(order)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes[order])])
        self.ids = np.concatenate([self.ids, *flat])
        self.keys = np.concatenate([self.keys, keys])
        order = np.argsort(self.keys)
        self.keys, self.places = self.keys[order], self.places[order]

    def _with_bytes(self, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids row by row and their number per row, unknown characters spelled as byte pieces."""
        row, column = np.nonzero(out >= 0)
        ids = out[row, column]
        unknown = np.flatnonzero(ids >= _UNKNOWN)
        if len(unknown):
            spelled = [chr(c).encode("utf-8", "replace") for c in (ids[unknown] - _UNKNOWN).tolist()]
            copies = np.ones(len(ids), dtype=np.int64)
            copies[unknown] = [len(s) for s in spelled]
            row, ids = np.repeat(row, copies), np.repeat(ids, copies)
            ids[ids >= _UNKNOWN] = self.pieces.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        return ids.astype(np.int32), np.bincount(row, minlength=len(out))


def _led_by_space(texts: pa.Array) -> pa.Array:
    """Texts as the model sees them: a space before each that is not empty."""
    texts = pc.replace_substring(texts, SPACE, " ")
    return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))


def tokenized(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens``, ``token_ids``, and the text decoded from them.

    A null or empty text has no tokens and decodes to an empty text. As in the library, the
    character U+2581 stands for a space and is decoded as one; every other text comes back exactly.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces.load(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces.value)
        for batch in batches:
            for first, data, offsets in words.text_slices(_led_by_space(batch.column("text")), 2 << 20):
                ids, bounds = encoder.encode(data, offsets)
                restored, ends = encoder.pieces.decode(ids, bounds)
                text = pa.Array.from_buffers(pa.string(), len(ends) - 1,
                                             [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(restored.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(ends) - 1), pa.array(np.diff(bounds).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)), text],
                    names=["doc_id", "n_tokens", "token_ids", "text"])

    return identified_texts(docs, id_col, text_col).mapInArrow(encode, "doc_id long, n_tokens int, token_ids array<int>, text string")


def default_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the documents table."""
    return tokenized(documents(spark, folder), default_model())
