"""Exact set-similarity join of documents on word shingles.

Every document becomes the set of its distinct word shingles; two documents
are linked when the Jaccard similarity of their sets reaches a threshold. The
join is exact and skips work by what is known about sets already:

* equal sets are one set, whatever their number of copies;
* shingles are put in one global order, rare ones first, and a set is indexed
  under its first few only, as two similar sets must share one of those;
* the entries of an index list are kept in blocks by position, and a pair of
  blocks whose positions rule out a match is skipped as a whole;
* a set first meets only the head of each list. What is linked to the same set
  then has its answer: blocks and sets of one component are not compared again,
  so a group of many near copies costs about one comparison per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.components import components
from meterline.llm.key_marks import key_slot, marked
from meterline.llm.storage import stored
from meterline.llm.words import mix, shingle_sets, slices

# Shingles are counted in this many hashed counters (4 MB), which only decide
# the order in which shingles are indexed, never a result.
COUNTER_BITS = 20
_COUNTER_BLOCK = 1 << 14
_LOW_BITS = np.uint64((1 << 44) - 1)
# Positions of an index list that form one block.
POSITIONS_PER_BLOCK = 4
_PARITY = ("b0", "b1", "b2", "b3")


def _count_shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int32)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                values, _ = shingle_sets(texts, width)
                counts += np.bincount((values >> np.uint64(64 - COUNTER_BITS)).astype(np.int64),
                                      minlength=len(counts)).astype(np.int32)
        blocks = counts.reshape(-1, _COUNTER_BLOCK)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(blocks), dtype=np.int32)),
             pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "counts"])
    return run


def _add_counters(key, frame):
    total = np.zeros(_COUNTER_BLOCK, np.int64)
    for part in frame["counts"]:
        total += np.frombuffer(part, np.int32)
    frame = frame.iloc[:1].copy()
    frame["counts"] = [np.minimum(total, (1 << 20) - 1).astype(np.int32).tobytes()]
    return frame


def _counters(texts: DataFrame, width: int) -> np.ndarray:
    """How often shingles of every hash prefix occur; a table of fixed size."""
    schema = "block int, counts binary"
    rows = (texts.mapInArrow(_count_shingles(width), schema)
            .groupBy("block").applyInPandas(_add_counters, schema).collect())
    counts = np.zeros((1 << COUNTER_BITS) // _COUNTER_BLOCK * _COUNTER_BLOCK, np.int32).reshape(-1, _COUNTER_BLOCK)
    for row in rows:
        counts[row.block] = np.frombuffer(row.counts, np.int32)
    return counts.ravel()


def _set_keys(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of every set; equal sets have equal ones."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _describe_sets(width: int, percent: int, counters):
    """Per document: set size, fingerprint, a 256-bit parity sketch and the
    first shingles of the set in the global order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counters.value.astype(np.uint64)
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                values, offsets = shingle_sets(texts, width)
                sizes = np.diff(offsets)
                ranked = (counts[values >> np.uint64(64 - COUNTER_BITS)] << np.uint64(44)) | (values & _LOW_BITS)
                first = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                heads = []
                for begin, size, most in zip(offsets[:-1].tolist(), sizes.tolist(), first.tolist()):
                    one = ranked[begin:begin + size]
                    one.sort()
                    heads.append(one[:most])
                owner = np.repeat(np.arange(len(sizes)), sizes)
                odd = np.bincount(owner * 256 + (mix(values) & np.uint64(255)).astype(np.int64),
                                  minlength=256 * len(sizes)) & 1
                parity = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, 4)
                tokens = np.concatenate(heads) if heads else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), batch.column(2).slice(start, len(texts)),
                     pa.array(sizes), pa.array(_set_keys(values, offsets)),
                     *(pa.array(np.ascontiguousarray(parity[:, i])) for i in range(4)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(first)), pa.int32()),
                                              pa.array(tokens.view(np.int64)))],
                    ["doc_id", "text_key", "size", "set_key", *_PARITY, "tokens"])
    return run


def _key_of_text(width: int):
    """Fingerprint of a text's shingle set."""
    def find(found: pa.Array) -> pa.Array:
        keys = [_set_keys(*shingle_sets(texts, width)) for _, texts in slices(found)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *keys]))

    find.__annotations__ = {"found": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, "long")


def _shared_shingles(width: int):
    """How many shingles the sets of two texts share."""
    def count(left: pa.Array, right: pa.Array) -> pa.Array:
        shared: list[int] = []
        for start, texts in slices(left):
            a, of_a = shingle_sets(texts, width)
            b, of_b = shingle_sets(right.slice(start, len(texts)), width)
            shared += [len(np.intersect1d(a[i:j], b[k:m], assume_unique=True))
                       for i, j, k, m in zip(of_a[:-1], of_a[1:], of_b[:-1], of_b[1:])]
        return pa.array(shared, pa.int64())

    count.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "long")


def _apart(percent: int) -> Column:
    """Most shingles that two linked sets of sizes ``n`` and ``m`` hold apart."""
    return F.expr(f"(n + m) * {100 - percent} div {100 + percent}")


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Keep pairs (a, b) whose sizes and parity sketches allow a link. A
    sketch never differs in more bits than the sets do in shingles."""
    a = sketches.select(F.col("set_key").alias("a"), F.col("size").alias("n"),
                        *(F.col(b).alias(f"a_{b}") for b in _PARITY))
    b = sketches.select(F.col("set_key").alias("b"), F.col("size").alias("m"), *_PARITY)
    differ = sum((F.bit_count(F.col(f"a_{x}").bitwiseXOR(F.col(x))) for x in _PARITY), F.lit(0))
    return (pairs.join(a, "a").join(b, "b")
            .where((F.least("n", "m") * 100 >= F.greatest("n", "m") * percent) & (differ <= _apart(percent)))
            .select("a", "b", "n", "m"))


def _verified(pairs: DataFrame, texts: DataFrame, owners: DataFrame, width: int, percent: int) -> DataFrame:
    """Keep the pairs whose whole sets reach the similarity. The texts travel
    to the pairs, as they are smaller than the hashes of their shingles."""
    wanted = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    chosen = owners.join(wanted, "set_key").select(key_slot("owner_id", "owner_key").alias("slot"))
    # Texts that no pair needs are left out before any are shuffled. The others go
    # straight to their pairs, by a set key found anew; equal keys have equal sets.
    # Never null, or the joins' null check would find the keys of all texts first.
    set_key = F.coalesce(_key_of_text(width)("text"), F.lit(0))
    held = (texts.where(marked(chosen, "doc_id", "text_key"))
            .select(set_key.alias("set_key"), "text").dropDuplicates(["set_key"]))
    both = (pairs.join(held.select(F.col("set_key").alias("a"), F.col("text").alias("of_a")), "a")
            .join(held.select(F.col("set_key").alias("b"), F.col("text").alias("of_b")), "b")
            .select("a", "b", "n", "m", _shared_shingles(width)("of_a", "of_b").alias("shared")))
    return both.where(F.expr(f"100 * shared >= {percent} * (n + m - shared)")).select("a", "b")


def _pairs_of_open_blocks(lists: DataFrame, labels: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs from blocks of index lists that may still hold an unknown link."""
    entries = (lists.select("token", "set_key", "position").join(sketches, "set_key").join(labels, "set_key", "left")
               .withColumn("component", F.coalesce("component", "set_key"))
               .withColumn("block", F.expr(f"position div {POSITIONS_PER_BLOCK}")))
    entries = stored(entries, "jaccard-entries")
    blocks = entries.groupBy("token", "block").agg(
        F.min("size").alias("low"), F.max("size").alias("high"), F.min("position").alias("at"),
        F.min("component").alias("first"), F.max("component").alias("last"))
    x, y = blocks.alias("x"), blocks.alias("y")
    open_pairs = (x.join(y, "token").where(
        F.expr(f"""x.block <= y.block
            and not (x.first = x.last and y.first = y.last and x.first = y.first)
            and x.low * {percent} <= y.high * 100 and y.low * {percent} <= x.high * 100
            and x.at + y.at <= (x.high + y.high) * {100 - percent} div {100 + percent}"""))
        .select("token", F.col("x.block").alias("block"), F.col("y.block").alias("other")))
    left = open_pairs.join(entries, ["token", "block"]).select(
        "token", F.col("other").alias("block"), F.col("block").alias("from"), F.col("set_key").alias("a"),
        F.col("size").alias("n"), F.col("position").alias("i"), F.col("component").alias("of_a"),
        *(F.col(b).alias(f"a_{b}") for b in _PARITY))
    differ = sum((F.bit_count(F.col(f"a_{x}").bitwiseXOR(F.col(x))) for x in _PARITY), F.lit(0))
    right = entries.withColumnRenamed("size", "m")
    met = left.join(right, ["token", "block"]).where(
        (F.col("of_a") != F.col("component")) & ((F.col("from") != F.col("block")) | (F.col("a") < F.col("set_key")))
        & (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)
        & (F.col("i") + F.col("position") <= _apart(percent)) & (differ <= _apart(percent)))
    return met.select(F.least("a", "set_key").alias("a"), F.greatest("a", "set_key").alias("b"),
                      F.when(F.col("a") < F.col("set_key"), F.col("n")).otherwise(F.col("m")).alias("n"),
                      F.when(F.col("a") < F.col("set_key"), F.col("m")).otherwise(F.col("n")).alias("m")).distinct()


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are linked, directly or in a chain.

    Two documents are linked when ``100 * shared >= percent * union`` over
    their sets of ``width``-word shingles. A text with fewer words is one
    shingle. A text without words, or null, is linked with nothing. Returns
    one row per row of ``docs``: (doc_id, n_shingles, component_id, text_key,
    stays), where the component is the smallest id in the group, the row's own
    included, and ``stays`` marks the one text of the group that a corpus without
    near copies keeps. ``text_key``, the text's ``xxhash64``, tells rows that
    repeat an id apart; they are in one group if their texts are linked. Rows
    without an id link like others, but only a group of nothing else has no
    component id. Other columns of ``docs`` are not read.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        # Tells rows that repeat an id apart.
                        F.xxhash64(text_col).alias("text_key"))
    counters = spark.sparkContext.broadcast(_counters(texts.select("text"), width))
    parity = ", ".join(f"{b} long" for b in _PARITY)
    described = stored(texts.mapInArrow(
        _describe_sets(width, percent, counters),
        f"doc_id long, text_key long, size long, set_key long, {parity}, tokens array<long>"), "jaccard-documents")
    filled = described.where("size > 0")
    # A row without an id owns its set only if no other row has it.
    owner = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("owner_id"),
                     F.col("text_key").alias("owner_key"))
    owners = filled.groupBy("set_key").agg(F.min(owner).alias("owner")).select("set_key", "owner.*")
    sets = stored(filled.drop("doc_id", "text_key").dropDuplicates(["set_key"]), "jaccard-distinct")
    sketches = sets.select("set_key", "size", *_PARITY)

    # A shingle's entries meet once, to be counted and to find the head of its list.
    same_token = Window.partitionBy("token")
    lists = stored(sets.select("set_key", F.posexplode("tokens").alias("position", "token"))
                   .select("token", F.struct("position", "set_key").alias("entry"))
                   .select("*", F.count("*").over(same_token).alias("entries"), F.min("entry").over(same_token).alias("head"))
                   .where("entries > 1").select("token", "entry.*", F.col("head.set_key").alias("head")), "jaccard-lists")

    heads = lists.where("set_key <> head").select(
        F.least("set_key", "head").alias("a"), F.greatest("set_key", "head").alias("b")).distinct()
    first = stored(_plausible(heads, sketches, percent), "jaccard-heads")
    links = stored(_verified(first, texts, owners, width, percent), "jaccard-links")
    labels = components(links, "a", "b").withColumnRenamed("node", "set_key")

    rest = stored(_pairs_of_open_blocks(lists, labels, sketches, percent), "jaccard-rest")
    rest = rest.join(first.select("a", "b"), ["a", "b"], "left_anti")
    links = links.union(_verified(rest, texts, owners, width, percent))

    labels = stored(components(links, "a", "b"), "jaccard-components")
    members = owners.join(labels.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    smallest = members.groupBy("component").agg(
        F.min(F.struct("unnamed", "owner_id", "owner_key")).alias("first"))
    classes = members.join(smallest, "component").select("set_key", "first")
    alone = F.col("n_shingles") == 0
    return (described.select("doc_id", F.col("size").alias("n_shingles"), "text_key", "set_key")
            .join(classes, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("first.owner_id")).alias("component_id"), "text_key",
                    (alone | (F.col("doc_id").eqNullSafe(F.col("first.owner_id"))
                              & (F.col("text_key") == F.col("first.owner_key")))).alias("stays")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near copies in ``documents``: 3-word shingles, similarity of 0.9."""
    groups = similar_documents(spark.read.parquet(f"{root}/documents.parquet"), width=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")
