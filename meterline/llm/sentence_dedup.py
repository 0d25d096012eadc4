"""Removal of repeated passages by sliding runs of sentences.

Every run of consecutive sentences is hashed, runs are joined over the whole
corpus, and a sentence goes when any run over it has occurred before. Runs of
very short sentences are longer. Letter case of A-Z and white space make no
difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.llm.words import Fingerprints, mix, slices, text_buffer, word_hashes

# Sentences of more words count as several, so that text without stops is cut too.
LONGEST_SENTENCE = 25
# They are cut before words whose hash is the smallest among so many on either side.
CUT_REACH = 3
# Fewer words than this are too common to show that text was copied: such runs go on.
FEWEST_WORDS = 8

_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?")] = True
_CLOSERS = np.zeros(256, bool)
_CLOSERS[list(b"\"')]")] = True


def _low_points(hashes: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Words with the smallest hash around them in their sentence. They depend
    on the words alone, so a copy has the same ones wherever it stands."""
    low = np.ones(len(hashes), bool)
    for k in range(1, CUT_REACH + 1):
        apart = sentence[k:] != sentence[:-k]
        low[k:] &= apart | (hashes[k:] <= hashes[:-k])
        low[:-k] &= apart | (hashes[:-k] <= hashes[k:])
    return low


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentences of every row: hash, number of words and first byte in the
    batch's buffer, and per row the index of its first sentence (one more entry
    at the end).

    A sentence ends after a word that ends in a stop (and closing quotes or
    brackets) and at a line break. One of more than ``LONGEST_SENTENCE`` words
    is cut at places that its words choose.
    """
    hashes, begins, ends, rows = word_hashes(texts)
    if not len(hashes):
        none = np.zeros(0, np.int64)
        return hashes, none, none, np.zeros(len(texts) + 1, np.int64)
    data, _ = text_buffer(texts)
    last = ends - 1
    last = np.where(_CLOSERS[data[last]] & (last > begins), last - 1, last)
    breaks = np.append(0, np.cumsum(data == 10))
    new = np.zeros(len(hashes), bool)
    new[1:] = _STOPS[data[last[:-1]]] | (breaks[begins[1:]] > breaks[ends[:-1]])
    new[rows[:-1][np.diff(rows) > 0]] = True
    sentence = np.cumsum(new) - 1
    new |= (np.bincount(sentence) > LONGEST_SENTENCE)[sentence] & _low_points(hashes, sentence)
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(new)))
    within = (np.arange(len(new)) - np.repeat(starts, counts)).astype(np.uint64)
    digests = mix(np.add.reduceat(mix(hashes + within * np.uint64(0xD6E8FEB86659FD93)), starts))
    return digests, counts, begins[starts], np.searchsorted(starts, rows)


def _run_ends(words: np.ndarray, width: int) -> np.ndarray:
    """The end of the run that starts at each sentence: after ``width``
    sentences, or as many more as it takes to have ``FEWEST_WORDS``."""
    total = np.append(0, np.cumsum(words))
    return np.maximum(np.arange(len(words)) + width, np.searchsorted(total, total[:-1] + FEWEST_WORDS))


def _find_runs(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, texts in slices(batch.column(1)):
                digests, words, _, rows = sentences(texts)
                if not len(digests):
                    continue
                row = np.repeat(np.arange(len(texts)), np.diff(rows))
                ends = _run_ends(words, width)
                at = np.flatnonzero(ends <= rows[row + 1])
                runs = Fingerprints(np.arange(len(digests)), digests).of(at, ends[at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.view(np.int64)), pa.array(ids[start + row[at]]), pa.array(at - rows[row[at]])],
                    ["run", "doc_id", "sentence"])
    return run


def _drop_sentences(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                _, words, begins, rows = sentences(texts)
                data, offsets = text_buffer(texts)
                runs = batch.column(2).slice(start, len(texts))
                row = np.repeat(np.arange(len(texts)), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                first = runs.flatten().to_numpy(zero_copy_only=False)
                at = rows[row] + first
                row, at = row[at < rows[row + 1]], at[at < rows[row + 1]]
                marks = np.zeros(len(begins) + 1, np.int64)
                np.add.at(marks, at, 1)
                np.add.at(marks, np.minimum(_run_ends(words, width)[at], rows[row + 1]), -1)
                gone = np.cumsum(marks[:-1]) > 0
                owner = np.repeat(np.arange(len(texts)), np.diff(rows))
                until = np.append(begins[1:], len(data))
                until = np.minimum(until, offsets[1:][owner])
                edges = np.zeros(len(data) + 1, np.int64)
                edges[begins[gone]] += 1
                edges[until[gone]] -= 1
                keep = np.cumsum(edges[:-1]) == 0
                left = np.append(0, np.cumsum(keep))[offsets]
                rest = data[keep].tobytes()
                kept = pa.array([rest[a:b].decode() for a, b in zip(left[:-1], left[1:])], pa.string(),
                                mask=texts.is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), kept, pa.array(np.diff(rows)),
                     pa.array(np.bincount(owner[gone], minlength=len(texts)).astype(np.int64))],
                    ["doc_id", "text", "n_sentences", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, width: int = 3, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove sentences covered by a run of ``width`` sentences seen before.

    The first occurrence of a run by (id, position) stays. Returns one row per
    row of ``docs``: (doc_id, text, n_sentences, n_removed). Texts with fewer
    sentences than ``width`` are kept whole; a null text stays null. Rows that
    repeat an id count as one document, so a place is no copy of itself. Rows
    without an id are returned whole. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = stored(texts.where("doc_id is not null").mapInArrow(
        _find_runs(width), "run long, doc_id long, sentence long"), "sentence-runs")
    place = F.struct("doc_id", "sentence")
    repeated = (runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first <> last").select("run", "first"))
    later = runs.join(repeated, "run").where(place != F.col("first"))
    marked = later.groupBy("doc_id").agg(F.collect_set("sentence").alias("runs"))
    return texts.join(marked, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _drop_sentences(width), "doc_id long, text string, n_sentences long, n_removed long")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` without passages of three sentences that occurred before."""
    return remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
