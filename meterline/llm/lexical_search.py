"""Ranked lexical search: the best documents for every item, exactly.

A document is a vector of impacts, one per term, and an item's score is the sum
of the impacts of its terms. Vectors are stored longest first. An item needs only
the buckets whose longest vector can reach its current 50th best score, by the
Cauchy-Schwarz inequality; within a bucket, terms are added from the heaviest on,
and vectors drop out once the rest cannot lift them to that score. What remains is
scored in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.llm.words import byte_class, slices, word_hashes

TOP = 50
TERM_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
# Items are searched for in blocks of about this many bytes of text, which bounds
# what is sent to every task.
BLOCK_BYTES = 1 << 18
# Cells of the table of impacts that a task holds for one bucket.
_CELLS = 1 << 22
# Terms added between two checks of what can still reach the threshold.
_STEP = 6
# This share of the vectors, the longest, is searched first for a threshold.
_HEAD = 0.02


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of every row: (row, hash, occurrences), and the number of
    terms with repeats per row."""
    hashes, _, _, rows = word_hashes(texts, TERM_BYTES)
    owner = np.repeat(np.arange(len(texts)), np.diff(rows))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(first)
    return owner[starts], hashes[starts], np.diff(np.append(starts, len(hashes))), np.diff(rows)


def item_blocks(items: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and terms of the items (id, text), in blocks of bounded size. Rows of
    one id are one item."""
    ids, terms, held = [], [], 0
    rows = items.where("id is not null and text is not null").orderBy("id", "text")
    for row in rows.toLocalIterator():
        found = _distinct_terms(pa.array([row.text]))[1]
        if ids and ids[-1] == row.id:
            terms[-1] = np.union1d(terms[-1], found)
        else:
            if held > BLOCK_BYTES:
                yield ids, terms
                ids, terms, held = [], [], 0
            ids.append(row.id)
            terms.append(found)
        held += len(row.text.encode())
    if ids:
        yield ids, terms


def _occurrences(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, terms, tf) of every document with a term; ``terms`` are
    the places in ``vocabulary`` of those it holds."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                row, hashes, tf, n_terms = _distinct_terms(texts)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[place] == hashes
                offsets = pa.array(np.searchsorted(row[hit], np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(n_terms, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(place[hit], pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(tf[hit], pa.int64()))],
                    ["doc_id", "n_terms", "terms", "tf"]).filter(pa.array(n_terms > 0))

    return docs.mapInArrow(find, "doc_id long, n_terms long, terms array<int>, tf array<long>")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a task's whole share that hold each term: (term, df)."""
    df = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(df))
        counts[:len(df)] += df
        df = counts
    used = np.flatnonzero(df)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(df[used])], ["term", "df"])


def _weights(found: DataFrame, n_docs: int, size: int) -> np.ndarray:
    """Weight of every term by the number of documents that hold it."""
    df = np.zeros(size, np.int64)
    counts = found.select("terms").mapInArrow(_count_terms, "term long, df long").groupBy("term").agg(
        F.sum("df").alias("df"))
    for row in counts.collect():  # one row per term of the block
        df[row.term] = row.df
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)


def _impacts(found: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """(doc_id, terms, impacts, length), longest vectors first.

    An impact is the term's weight times its share in the document, which grows
    ever more slowly with its occurrences and falls with the document's size.
    """
    shared = found.sparkSession.sparkContext.broadcast(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, tf = batch.column(2), batch.column(3).flatten().to_numpy()
            size = 50 + 50 * batch.column(1).to_numpy() * n_docs // n_terms
            offsets = terms.offsets.to_numpy() - terms.offsets[0].as_py()
            size = np.repeat(size, np.diff(offsets))
            impacts = shared.value[terms.flatten().to_numpy()] * (10**9 * tf // (1000 * tf + 20 * size))
            squares = np.concatenate([[0.0], np.cumsum(impacts.astype(float)**2)])
            # Sums over a whole batch lose digits of short vectors, hence the slack.
            length = np.sqrt(squares[offsets[1:]] - squares[offsets[:-1]] + 1e-12 * squares[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), terms, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(impacts)),
                 pa.array(length)], ["doc_id", "terms", "impacts", "length"])

    vectors = found.mapInArrow(weigh, "doc_id long, terms array<int>, impacts array<long>, length double")
    # Copies have the same length, so the id shares them out among tasks.
    return (vectors.where("doc_id is not null and length > 0")
            .repartitionByRange(F.col("length").desc(), F.xxhash64("doc_id"))
            .sortWithinPartitions(F.col("length").desc()))


class _Best:
    """The best documents of one item so far."""

    def __init__(self, least: int):
        self.least, self.scores, self.docs = least, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray, top: int) -> None:
        scores, docs = np.append(self.scores, scores), np.append(self.docs, docs)
        order = np.lexsort((docs, -scores))[:top]
        self.scores, self.docs = scores[order], docs[order]
        if len(order) == top:
            self.least = max(self.least, int(self.scores[-1]))


def _search_bucket(table: np.ndarray, lengths: np.ndarray, docs: np.ndarray, items: list[np.ndarray],
                   best: list[_Best], top: int) -> None:
    """Offer a bucket's vectors to all items. ``table`` has a row per term of the
    block and a column per vector."""
    highest = table.max(axis=1)
    for terms, found in zip(items, best):
        if lengths[0] * math.sqrt(len(terms)) < found.least:
            continue  # by Cauchy-Schwarz; the item is a vector of ones
        terms = terms[highest[terms] > 0]
        terms = terms[np.argsort(-highest[terms], kind="stable")]
        # What the terms from each step on can add at most.
        rest = np.append(np.cumsum(highest[terms][::-1])[::-1], 0)
        alive, scores = np.arange(len(docs)), np.zeros(len(docs), np.int64)
        for begin in range(0, len(terms), _STEP):
            scores = scores + table[terms[begin:begin + _STEP]][:, alive].sum(axis=0)
            left = max(len(terms) - begin - _STEP, 0)
            bound = np.minimum(rest[min(begin + _STEP, len(terms))], lengths[alive] * math.sqrt(left))
            able = scores + bound >= max(found.least, 1)
            alive, scores = alive[able], scores[able]
        if len(terms) and len(alive):
            found.add(scores, docs[alive], top)


def _search(vectors: DataFrame, items: list[np.ndarray], least: list[int], size: int, top: int) -> DataFrame:
    """(item, doc_id, score): every task's best documents of each item that score
    at least ``least``."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, least = shared.value
        best = [_Best(score) for score in least]
        width = max(_CELLS // size, 1)
        for batch in batches:
            for start in range(0, len(batch), width):
                part = batch.slice(start, width)
                terms, impacts = part.column(1), part.column(2)
                vector = np.repeat(np.arange(len(part)), np.diff(terms.offsets.to_numpy()))
                table = np.zeros((size, len(part)), np.int64)
                table[terms.flatten().to_numpy(), vector] = impacts.flatten().to_numpy()
                lengths = part.column(3).to_numpy() * (1 + 1e-9)
                _search_bucket(table, lengths, part.column(0).to_numpy(), wanted, best, top)
        item = np.repeat(np.arange(len(best)), [len(b.docs) for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(np.concatenate([b.docs for b in best])),
             pa.array(np.concatenate([b.scores for b in best]))], ["item", "doc_id", "score"])

    return vectors.mapInArrow(search, "item int, doc_id long, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _best_documents(docs: DataFrame, items: list[np.ndarray], top: int) -> DataFrame:
    vocabulary = np.unique(np.concatenate(items))
    size = len(vocabulary)
    if not size:
        return docs.sparkSession.createDataFrame([], "item int, doc_id long, score long, rank int")
    places = [np.searchsorted(vocabulary, terms) for terms in items]
    found = stored(_occurrences(docs, vocabulary), "search-terms")
    n_docs, n_terms = found.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = _weights(found, n_docs, size)
    vectors = stored(_impacts(found, weights, n_docs, n_terms), "search-vectors")
    cut = vectors.agg(F.percentile_approx("length", F.lit(1 - _HEAD))).first()[0] or 0.0
    # The longest vectors give every item a score that its last one must reach.
    head = _ranked(_search(vectors.where(F.col("length") >= cut), places, [0] * len(items), size, top), top)
    head = stored(head.drop("rank"), "search-head")
    least = [0] * len(items)
    for row in head.groupBy("item").agg(F.count("*").alias("n"), F.min("score").alias("low")).collect():
        least[row.item] = row.low if row.n == top else 0
    # Buckets that no item needs are left out of the scan.
    needed = min(low / math.sqrt(max(len(terms), 1)) for low, terms in zip(least, places))
    rest = vectors.where((F.col("length") < cut) & (F.col("length") >= needed * (1 - 1e-9)))
    return _ranked(head.unionByName(_search(rest, places, least, size, top)), top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents of every item: (item_id, rank, doc_id, score), best
    first, equal scores by id.

    Terms are runs of letters, digits and other characters beyond ASCII, with A-Z
    lower-cased. Null texts have none; a document without an id counts for the
    weights of terms but is not listed; repeated rows are documents of their own
    and take a rank each. Rows of one item id are one item, and rows without one
    are left out. Only documents that score above 0 are listed, so an item without
    terms has no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    wanted = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    kind = wanted.schema["id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for ids, terms in item_blocks(wanted):
        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {kind}")
        out = out.unionByName(_best_documents(texts, terms, top).join(F.broadcast(names), "item").drop("item"))
    return out


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The best 50 of all documents for every benchmark item."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
