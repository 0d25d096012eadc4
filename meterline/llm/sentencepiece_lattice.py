"""SentencePiece encoding as a lattice join, and decoding.

A text is cut into words at its spaces and line breaks, which no piece spans.
The distinct words of a task are relations of a lattice: every substring up to
the longest piece's length is joined to the piece table, the matches are the
edges of the word, and a fold over its end positions keeps the best-scored path
to each (Viterbi). The tables are columns of arrays inside a task, so no word
leaves it: a join over all occurrences of all words would move several times the
corpus. A task reads its texts in small slices and keeps the paths of the words
it has met, so its memory does not grow with its texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.words import Fingerprints, slices, text_buffer

# A task forgets the words it has met once their paths have this many pieces.
_KNOWN_PIECES = 1 << 19
# Bytes of words whose lattice is laid out at once; it has an edge score for every
# byte and piece length.
_CHUNK = 1 << 16
_FILTER_BITS = 22
# What a character without a piece costs beyond the worst piece.
_UNKNOWN_PENALTY = 10.0


class Pieces:
    """The pieces of a SentencePiece model with their scores. A space stands
    for the model's word mark."""

    def __init__(self, strings: list[bytes], ids: list[int], scores: list[float], byte_ids: list[int]):
        self._given = strings, ids, scores, byte_ids
        self.strings = dict(zip(ids, strings)) | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        data = np.frombuffer(b"".join(strings), np.uint8)
        ends = np.cumsum([len(s) for s in strings])
        keys = Fingerprints(data).of(np.append(0, ends[:-1]), ends)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(ids, np.int32)[order]
        self.scores = np.array(scores, np.float64)[order]
        self.longest = max(map(len, strings))
        # Beginnings of pieces, to stop extending a substring that none has.
        begins = np.repeat(ends - [len(s) for s in strings], [len(s) for s in strings])
        starts = Fingerprints(data).of(begins, np.arange(len(data)) + 1)
        self.begun = np.zeros(1 << _FILTER_BITS, bool)
        self.begun[starts >> np.uint64(64 - _FILTER_BITS)] = True
        self.whole = np.zeros(1 << _FILTER_BITS, bool)
        self.whole[keys >> np.uint64(64 - _FILTER_BITS)] = True
        self.byte_ids = np.array(byte_ids, np.int32)
        self.unknown = min(scores) - _UNKNOWN_PENALTY

    def __reduce__(self):
        # The tables are many times larger than what they are made from.
        return Pieces, self._given

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file that has a piece for every byte."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        usual = [i for i in range(model.get_piece_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        return cls([model.id_to_piece(i).replace("▁", " ").encode() for i in usual], usual,
                   [model.get_score(i) for i in usual], [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of the piece with each hash, or -1."""
        found = np.full(len(hashes), -1, np.int64)
        some = np.flatnonzero(self.whole[hashes >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.keys, hashes[some]), len(self.keys) - 1)
        found[some] = np.where(self.keys[at] == hashes[some], at, -1)
        return found

    def may_begin(self, hashes: np.ndarray) -> np.ndarray:
        """Whether a piece may begin with the hashed string."""
        return self.begun[hashes >> np.uint64(64 - _FILTER_BITS)]


def best_paths(data: np.ndarray, lengths: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best-scored path through every word, and their number per
    word. ``data`` holds the words end to end, longest first."""
    count, width = len(lengths), min(pieces.longest, int(lengths[0]))
    begins = np.cumsum(lengths) - lengths
    # Every word has a node before its first byte and one after each byte.
    base = begins + np.arange(count)
    word = np.repeat(np.arange(count), lengths)
    node = np.arange(len(data)) + word + 1
    edge_score = np.full((len(data) + count, width), -np.inf)
    edge_piece = np.full((len(data) + count, width), -1, np.int32)
    prints, left = Fingerprints(data), (begins + lengths)[word] - np.arange(len(data))
    lead = (data & 0xC0) != 0x80
    size = np.select([data < 0x80, data >= 0xF0, data >= 0xE0], [1, 4, 3], 2)
    unknown, open_starts = lead.copy(), np.flatnonzero(lead)
    for k in range(1, width + 1):
        open_starts = open_starts[left[open_starts] >= k]
        hashes = prints.of(open_starts, open_starts + k)
        begun = pieces.may_begin(hashes)
        open_starts = open_starts[begun]
        found = pieces.find(hashes[begun])
        start, found = open_starts[found >= 0], found[found >= 0]
        end = node[start + k - 1]
        edge_score[end, k - 1] = pieces.scores[found]
        edge_piece[end, k - 1] = pieces.ids[found]
        unknown[start[size[start] == k]] = False
    alone = unknown[np.maximum.accumulate(np.where(lead, np.arange(len(data)), 0))]
    edge_score[node[alone], 0] = np.where(lead[alone], pieces.unknown, 0)
    edge_piece[node[alone], 0] = pieces.byte_ids[data[alone]]

    best = np.full(len(data) + count, -np.inf)
    best[base] = 0
    step = np.zeros(len(best), np.int64)
    back = np.arange(1, width + 1)
    longer = count - np.searchsorted(lengths[::-1], np.arange(1, lengths[0] + 1))
    for end in range(1, int(lengths[0]) + 1):
        at = base[:longer[end - 1]] + end
        reach = min(width, end)
        total = best[at[:, None] - back[:reach]] + edge_score[at, :reach]
        step[at] = total.argmax(1)
        best[at] = total[np.arange(len(at)), step[at]]
    at, active = base + lengths, np.arange(count)
    tokens, owners = [], []
    while len(active):
        here = at[active]
        tokens.append(edge_piece[here, step[here]])
        owners.append(active)
        at[active] = here - step[here] - 1
        active = active[at[active] > base[active]]
    owners, tokens = np.concatenate(owners[::-1]), np.concatenate(tokens[::-1])
    order = np.argsort(owners, kind="stable")
    return tokens[order], np.bincount(owners, minlength=count)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buffer, first bytes, hashes and row of every word; a word begins with
    the spaces before it, and a line break is a word."""
    data, offsets = text_buffer(texts)
    space, line = data == 32, data == 10
    new = line.copy()
    new[1:] |= (space[1:] & ~space[:-1]) | line[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    begins = np.flatnonzero(new)
    hashes = Fingerprints(data).of(begins, np.append(begins[1:], len(data)))
    return data, begins, hashes, np.searchsorted(offsets, begins, side="right") - 1


class KnownWords:
    """Piece ids of the words met so far, by the words' hashes."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._starts, self._counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _learn(self, data: np.ndarray, begins: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> None:
        """Encode new words, given by ascending hashes."""
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = begins[order], lengths[order]
        chunk = (np.cumsum(lengths) - lengths) // _CHUNK
        ids, counts = [self._ids], []
        for begin, end in zip(*(np.searchsorted(chunk, np.unique(chunk), side) for side in ("left", "right"))):
            size = lengths[begin:end]
            at = np.repeat(begins[begin:end] - np.cumsum(size) + size, size) + np.arange(size.sum())
            found, number = best_paths(data[at], size, self.pieces)
            ids.append(found)
            counts.append(number)
        counts = np.concatenate(counts)
        starts = len(self._ids) + np.cumsum(counts) - counts
        place = np.argsort(order)
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._starts = np.insert(self._starts, at, starts[place])
        self._counts = np.insert(self._counts, at, counts[place])
        self._ids = np.concatenate(ids)

    def ids(self, data: np.ndarray, begins: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the words that ``data`` consists of, and their number
        per word."""
        if len(self._ids) > _KNOWN_PIECES:
            self._forget()
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self._hashes, assume_unique=True)
        if new.any():
            lengths = np.diff(np.append(begins, len(data)))
            self._learn(data, begins[first[new]], lengths[first[new]], distinct[new])
        at = np.searchsorted(self._hashes, distinct)[which]
        number = self._counts[at]
        return self._ids[np.repeat(self._starts[at] - np.cumsum(number) + number, number) + np.arange(number.sum())], number


def encode_texts(texts: pa.Array, known: KnownWords) -> pa.Array:
    """Piece ids of every text; null for a null text."""
    marked = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, ""))
    data, begins, hashes, rows = _words(marked)
    ids, number = known.ids(data, begins, hashes)
    ends = np.append(0, np.cumsum(np.bincount(rows, number, minlength=len(texts)).astype(np.int64)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids), mask=texts.is_null())


def _encode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords(cloudpickle.loads(shared.value))
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), encode_texts(texts, known)], ["doc_id", "ids"])
    return run


def _decode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = cloudpickle.loads(shared.value).strings
        table = [strings.get(i, b"") for i in range(max(strings) + 1)]
        size = np.array([len(x) for x in table])
        data, begins = np.frombuffer(b"".join(table), np.uint8), np.cumsum(size) - size
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                tokens = part.column(1).flatten().to_numpy()
                number = size[tokens]
                ends = np.append(0, np.cumsum(number))
                raw = data[np.repeat(begins[tokens] - ends[:-1], number) + np.arange(ends[-1])].tobytes()
                counts = part.column(1).value_lengths()
                cuts = ends[np.append(0, np.cumsum(counts.fill_null(0).to_numpy(zero_copy_only=False)))].tolist()
                # The first byte is the mark before the first word.
                texts = pa.array([raw[a + 1:b].decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:])],
                                 pa.string(), mask=counts.is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["doc_id", "ids", "text"])
    return run


def encode(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: (doc_id, ids), one row per row of ``docs``.

    The ids are those of the path with the highest total score; characters
    without a piece become bytes, so decoding gives the text back exactly. An
    empty text has no ids and a null text null. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(pieces))
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _encode(shared), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add the text that ``ids`` stand for: (doc_id, ids, text)."""
    shared = encoded.sparkSession.sparkContext.broadcast(cloudpickle.dumps(pieces))
    return encoded.select("doc_id", "ids").mapInArrow(_decode(shared), "doc_id long, ids array<int>, text string")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document and the text decoded from them."""
    pieces = Pieces.load(default_model())
    return decode(encode(spark.read.parquet(f"{root}/documents.parquet"), pieces), pieces)
