"""Quality rules for documents: countable faults, and likeness to trusted text.

Two multinomials over hashed character n-grams are counted, one over trusted
documents and one over the whole corpus. A document's score is the logarithm of
the ratio of its likelihoods under the two, per n-gram, so length does not
matter. Documents that look less like trusted text than almost every trusted
document does are dropped; equal texts always get equal verdicts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.key_marks import key_slot, marked
from meterline.llm.storage import stored
from meterline.llm.words import Fingerprints, byte_class, combine, mix, slices, text_buffer, word_hashes

# Characters of an n-gram, and the number of hash buckets as a power of two.
GRAM = 3
BUCKET_BITS = 14
# This share of trusted documents may score below the threshold.
TRUSTED_TAIL = 0.001
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
_WINDOW = 5

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED[[*range(0x09, 0x0E)]] = 0x20


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` between neighbouring offsets."""
    sums = np.zeros(len(marks) + 1, marks.dtype if marks.dtype.kind == "f" else np.int64)
    np.cumsum(marks, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _within_row(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Make equal hashes of different rows differ."""
    return mix(values ^ mix(row.astype(np.uint64) + np.uint64(1)))


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their row."""
    breaks = np.flatnonzero(data == 0x0A)
    begins = np.union1d(offsets[:-1], breaks + 1)
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))
    # A line ends before its line feed, which a row's last line lacks.
    ends = ends - ((data[ends - 1] == 0x0A) & (ends > begins))
    row = np.searchsorted(offsets, begins, side="right") - 1
    words = np.concatenate([[0], np.cumsum(in_word)])
    real = words[ends] > words[begins]
    begins, ends, row = begins[real], ends[real], row[real]
    lines = np.bincount(row, minlength=len(offsets) - 1)
    first = np.unique(_within_row(Fingerprints(data).of(begins, ends), row), return_index=True)[1]
    return lines - np.bincount(row[first], minlength=len(offsets) - 1)


def _repeated_words(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Words of every row that lie in a window of five found twice or more."""
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    windows = combine(hashes, _WINDOW)
    if not len(windows):
        return np.zeros(len(rows) - 1, np.int64)
    inside = np.flatnonzero(owner[:len(windows)] == owner[_WINDOW - 1:])
    _, which, found = np.unique(_within_row(windows[inside], owner[inside]), return_inverse=True,
                                return_counts=True)
    begins = inside[found[which] > 1]
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, begins, 1)
    np.add.at(steps, begins + _WINDOW, -1)
    return _per_row(np.cumsum(steps[:-1]) > 0, rows)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_counts(texts: pa.Array) -> list[np.ndarray]:
    """The figures named in ``COUNTS``, of every whole text.

    Words are runs without ASCII white space and keep their case. A null text
    is empty; all its figures are 0.
    """
    data, offsets = text_buffer(texts)
    if not len(data):
        return [np.zeros(len(texts), np.int64) for _ in COUNTS]
    hashes, begins, ends, rows = word_hashes(texts, fold=False)
    steps = np.zeros(len(data) + 1, np.int8)
    steps[begins] += 1
    steps[ends] -= 1
    in_word = np.cumsum(steps[:-1], dtype=np.int8) > 0
    starts_character = (data & 0xC0) != 0x80
    return [np.diff(rows), _per_row(in_word & starts_character, offsets), _per_row(_SYMBOLS[data], offsets),
            _repeated_lines(data, offsets, in_word), _repeated_words(hashes, rows)]


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, and the offsets of the rows among them. A-Z are
    lower-cased and all white space is alike."""
    data, offsets = text_buffer(texts)
    count = len(data) - GRAM + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    codes, gram = _FOLDED[data], np.zeros(count, np.uint64)
    for k in range(GRAM):
        gram = (gram << np.uint64(8)) | codes[k:k + count]
    row = np.searchsorted(offsets, np.arange(count), side="right")
    inside = np.arange(GRAM - 1, len(data)) < offsets[row]
    buckets = (mix(gram) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)[inside]
    return buckets, np.searchsorted(row[inside], np.arange(1, len(texts) + 2))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of a task's whole share per bucket: (bucket, corpus, trusted)."""
    corpus, trusted = (np.zeros(1 << BUCKET_BITS, np.int64) for _ in range(2))
    for batch in batches:
        marks = batch.column(1).to_numpy(zero_copy_only=False)
        for start, texts in slices(batch.column(0)):
            buckets, rows = _grams(texts)
            corpus += np.bincount(buckets, minlength=len(corpus))
            chosen = np.repeat(marks[start:start + len(texts)], np.diff(rows))
            trusted += np.bincount(buckets[chosen], minlength=len(trusted))
    used = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(corpus[used]), pa.array(trusted[used])],
                                     ["bucket", "corpus", "trusted"])


def log_ratios(texts: DataFrame) -> np.ndarray | None:
    """Per bucket, the logarithm of its share among trusted n-grams over its
    share in the corpus, both smoothed by one. ``texts`` has a text and whether
    it is trusted. None if no trusted text has an n-gram."""
    found = (texts.mapInArrow(_count_grams, "bucket long, corpus long, trusted long")
             .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")))
    counts = np.ones((2, 1 << BUCKET_BITS))
    for row in found.collect():  # one row per bucket
        counts[:, row.bucket] += row.corpus, row.trusted
    if counts[1].sum() == counts.shape[1]:
        return None
    corpus, trusted = counts / counts.sum(axis=1, keepdims=True)
    return np.log(trusted / corpus)


def _with_trust(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Every text, and whether its ``doc_id`` is among the distinct ``_trusted``
    ids. Only ids are shuffled, and the texts whose slot holds ids of both kinds."""
    is_trusted, trusted = F.col("doc_id") == F.col("_trusted"), F.col("_trusted").isNotNull().alias("trusted")
    known = stored(texts.select("doc_id").join(ids, is_trusted, "left")
                   .select(key_slot("doc_id").alias("slot"), trusted), "quality-trust")
    placed = texts.select("doc_id", "text", marked(known.where("trusted"), "doc_id").alias("trusted"),
                          marked(known.where("not trusted"), "doc_id").alias("other"))
    unsure = placed.where("trusted and other").select("doc_id", "text").join(ids, is_trusted, "left")
    return placed.where("not (trusted and other)").select("text", "trusted").union(unsure.select("text", trusted))


def judge(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          tail: float = TRUSTED_TAIL) -> DataFrame:
    """One row per document: ``doc_id``, the base figures, ``base_failed``,
    ``kept``, and the ``score`` and ``threshold`` behind the verdict.

    ``trusted_ids`` has one column of ids; every document with one of them is
    trusted. A document fails the base rules if it has fewer than ten words, or if
    over a fifth of them repeat. Any other document is kept if its score reaches the
    threshold, below which a share of at most ``tail`` of the trusted documents lies.
    A null or empty text has no words and fails; repeated rows are judged alike;
    without trusted documents the base rules alone decide. Other columns are not read.
    """
    spark = docs.sparkSession
    ids = trusted_ids.toDF("_trusted").where("_trusted is not null").distinct()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    is_trusted = F.col("doc_id") == F.col("_trusted")
    ratios = spark.sparkContext.broadcast(log_ratios(_with_trust(texts, ids)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ratios.value
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                values = np.zeros(len(texts))
                if table is not None:
                    buckets, rows = _grams(texts)
                    values = _per_row(table[buckets], rows) / np.maximum(np.diff(rows), 1)
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, base_counts(texts)), pa.array(values)],
                    ["doc_id", *COUNTS, "score"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    scored = stored(texts.mapInArrow(
        score, f"doc_id {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, score double"), "quality-scores")
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    scores = scored.where("not base_failed").join(ids, is_trusted, "left_semi").select("score")
    lowest = scores.orderBy("score").limit(math.ceil(tail * scores.count()))
    threshold = lowest.agg(F.max("score")).first()[0]
    threshold = F.lit(threshold).cast("double")
    passed = F.coalesce(F.col("score") >= threshold, F.lit(True))
    return scored.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & passed).alias("kept"),
                         "score", threshold.alias("threshold"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict on every document, by the labelled good ones."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return judge(spark.read.parquet(f"{root}/documents.parquet"),
                 labels.where("quality = 1 and toxic = 0").select("doc_id"))
