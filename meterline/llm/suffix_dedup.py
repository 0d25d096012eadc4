"""Removal of long repeated byte strings across a whole corpus.

A longest-previous-factor array says, for every position, how long the string
starting there has been seen before. It follows from the suffix order: the
neighbours of a suffix that start earlier give its earlier matches. For the
removal of strings of at least ``min_bytes``, suffixes only have to be ordered
to that depth, so each is represented by a fingerprint of its first
``min_bytes`` bytes: equal ones are neighbours, and the smallest position among
them is the first occurrence.

Ordering every suffix of a corpus would move many times its size. Positions are
therefore cut into runs by a content-defined anchor (the smallest fingerprint
of the half-length blocks in the string that starts there), so that equal
strings lie in runs of equal anchors:

1. runs whose anchor occurs once hold no repeated string;
2. runs whose whole content recurs are repeated at every position;
3. only the positions of the remaining runs, around the ends of repeated
   passages, enter the suffix order one by one.

Rows are combined within each batch before every shuffle: a string that recurs
there is sent once, so a passage found in a third of all documents does not
meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.llm.words import Fingerprints, slices, text_buffer

# An anchor with more different runs than this in one batch of documents has
# its runs compared position by position without meeting in the shuffle.
RUNS_PER_ANCHOR = 32
_LATER, _OPEN, _SENT = 0, 1, 2


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _runs(texts: pa.Array, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: row, first start, number of
    starts, anchor, fingerprint of all bytes the strings cover, and whether the
    anchor recurs inside the run, as it does in periodic text."""
    data, offsets = text_buffer(texts)
    block = min_bytes // 2
    if len(data) < min_bytes:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, none > 0
    prints = Fingerprints(data)
    blocks = prints.every(block)
    anchors = _sliding_minimum(blocks, min_bytes - block + 1)
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(len(lengths)), lengths)[:len(anchors)]
    valid = np.arange(len(anchors)) + min_bytes <= offsets[1:][rows]
    change = np.ones(len(anchors), bool)
    change[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]) | (valid[1:] != valid[:-1])
    begins = np.flatnonzero(change)
    ends = np.append(begins[1:], len(anchors))
    passed = np.append(0, np.cumsum(blocks[:len(anchors)] == anchors))
    periodic = passed[ends - 1] > passed[begins]
    keep = valid[begins]
    periodic, begins, ends = periodic[keep], begins[keep], ends[keep]
    row = rows[begins]
    return (row, begins - offsets[row], ends - begins, anchors[begins].view(np.int64),
            prints.of(begins, ends - 1 + min_bytes).view(np.int64), periodic)


def _combine(ids: np.ndarray, begins: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows have a key and place that no other row stands for already,
    as equal texts under one id do; of rows with equal keys, which comes first
    by (id, position); and whether the key has another place in this batch."""
    order = np.lexsort((begins, ids, keys))
    k, i, b = keys[order], ids[order], begins[order]
    new = np.ones(len(k), bool)
    new[1:] = k[1:] != k[:-1]
    group = np.cumsum(new) - 1
    moved = np.zeros(len(k), bool)
    moved[1:] = ~new[1:] & ((i[1:] != i[:-1]) | (b[1:] != b[:-1]))
    several = np.bincount(group, moved, minlength=group[-1] + 1 if len(group) else 0) > 0
    once, first, repeated = (np.empty(len(k), bool) for _ in range(3))
    once[order], first[order], repeated[order] = new | moved, new, several[group] if len(group) else several
    return once, first, repeated


def _find_runs(min_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            parts = []
            for start, texts in slices(batch.column(1)):
                row, *rest = _runs(texts, min_bytes)
                parts.append((ids[start + row], *rest))
            if not parts:
                continue
            doc, begin, count, anchor, content, periodic = map(np.concatenate, zip(*parts))
            if not len(doc):
                continue
            once, *flags = _combine(doc, begin, content)
            doc, begin, count, anchor, content, periodic, first, repeated = (
                x[once] for x in (doc, begin, count, anchor, content, periodic, *flags))
            kind = np.where(first, _SENT, _LATER)
            heads = np.flatnonzero(first)
            _, where, many = np.unique(anchor[heads], return_inverse=True, return_counts=True)
            crowded = many[where] > RUNS_PER_ANCHOR
            _, witness = np.unique(anchor[heads[crowded]], return_index=True)
            kind[heads[crowded]] = _OPEN
            kind[heads[crowded][witness]] = _SENT
            # What is decided already needs no meeting place: spread it evenly.
            key = np.where(kind == _SENT, anchor, content ^ (doc * 31 + begin))
            crowded = periodic | np.isin(anchor, anchor[heads[crowded]])
            # Flags and count share a column: these rows are most of what is shuffled.
            detail = count * 16 + crowded * 8 + repeated * 4 + kind
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key, content, doc, begin, detail)],
                                             ["anchor", "content", "doc_id", "begin", "detail"])
    return run


def _find_strings(min_bytes: int):
    """Fingerprints of the strings at every start of the given runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids, runs = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
            parts = []
            for start, texts in slices(batch.column(1)):
                own = runs.slice(start, len(texts))
                data, offsets = text_buffer(texts)
                if len(data) < min_bytes:
                    continue
                rows = np.repeat(np.arange(len(texts)), own.value_lengths().to_numpy(zero_copy_only=False))
                flat = own.flatten()
                begin, count = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                rows = np.repeat(rows, count)
                at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                inside = offsets[rows] + at + min_bytes <= offsets[rows + 1]
                rows, at = rows[inside], at[inside]
                here = offsets[rows] + at
                parts.append((ids[start + rows], at, Fingerprints(data).of(here, here + min_bytes).view(np.int64)))
            if not parts:
                continue
            doc, at, string = map(np.concatenate, zip(*parts))
            once, *flags = _combine(doc, at, string)
            doc, at, string, first, repeated = (x[once] for x in (doc, at, string, *flags))
            key = np.where(first, string, string ^ (doc * 31 + at))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key, doc, at * 4 + repeated * 2 + first)],
                                             ["string", "doc_id", "detail"])
    return run


def _cut(texts: pa.Array, runs: pa.Array, min_bytes: int) -> list[pa.Array]:
    """Length, removed ranges and remaining bytes of texts without the strings
    that start in the given runs."""
    data, offsets = text_buffer(texts)
    counts = runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows, flat = np.repeat(np.arange(len(texts)), counts), runs.flatten()
    begin, starts = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    ends = np.minimum(offsets[rows] + begin + starts - 1 + min_bytes, offsets[rows + 1])
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, np.minimum(offsets[rows] + begin, ends), 1)
    np.add.at(edges, ends, -1)
    gone = np.cumsum(edges[:-1]) > 0
    left = np.append(0, np.cumsum(~gone))[offsets]
    opens, closes = gone.copy(), gone.copy()
    opens[1:] &= ~gone[:-1]
    closes[:-1] &= ~gone[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens[cuts], closes[cuts - 1] = gone[cuts], gone[cuts - 1]
    a, b = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    owner = np.searchsorted(offsets, a, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(a - offsets[owner]), pa.array(b - offsets[owner])], ["begin", "end"])
    kept = data[~gone].tobytes()
    return [pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(np.searchsorted(a, offsets), pa.int32()), spans),
            pa.array([kept[x:y] for x, y in zip(left[:-1], left[1:])], pa.binary())]


def without_runs(text: Column, runs: Column, min_bytes: int) -> Column:
    """Take the strings that start in ``runs`` out of a text: a struct of
    (n_bytes, removed, kept)."""
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        parts = [_cut(part, runs.slice(start, len(part)), min_bytes) for start, part in slices(texts)]
        if not parts:
            parts = [_cut(texts, runs, min_bytes)]
        return pa.StructArray.from_arrays([pa.concat_arrays(x) for x in zip(*parts)], ["n_bytes", "removed", "kept"])

    cut.__annotations__ = {"texts": pa.Array, "runs": pa.Array, "return": pa.Array}
    return F.arrow_udf(cut, "struct<n_bytes:long,removed:array<struct<begin:long,end:long>>,kept:binary>")\
        .asNondeterministic()(text.cast("binary"), runs)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def repeated_runs(docs: DataFrame, min_bytes: int = 200, keep_first: bool = True,
                  id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """Where repeated strings of ``min_bytes`` bytes start: (doc_id, runs), one
    row per document with any, ``runs`` holding first starts and their number.
    See :func:`remove_repeats`. A caller that joins the result to all columns of
    ``docs`` asks to ``carry`` them, so that both joins share one shuffle."""
    texts = _texts(docs, id_col, text_col)
    runs = texts.where("doc_id is not null").mapInArrow(
        _find_runs(min_bytes), "anchor long, content long, doc_id long, begin long, detail long")
    place = F.struct("doc_id", "begin")
    of_anchor = Window.partitionBy("anchor")
    of_content = Window.partitionBy("anchor", "content")
    flags = {"starts": F.shiftright("detail", 4), "kind": F.col("detail").bitwiseAND(3),
             "repeated": F.col("detail").bitwiseAND(4) != 0, "crowded": F.col("detail").bitwiseAND(8) != 0}
    judged = (runs.repartition("anchor").withColumns(flags)
              .withColumn("shared", (F.min("content").over(of_anchor) != F.max("content").over(of_anchor))
                          | F.max("crowded").over(of_anchor))
              .withColumn("first", F.min(place).over(of_content))
              .withColumn("again", F.max("repeated").over(of_content) | (F.max(place).over(of_content) != F.col("first"))))
    later = (F.col("kind") == _LATER) | ((F.col("kind") == _SENT) & F.col("again") & (place != F.col("first")))
    gone = later if keep_first else later | F.col("repeated") | ((F.col("kind") == _SENT) & F.col("again"))
    judged = stored(judged.select(
        "doc_id", "begin", "starts", gone.alias("gone"),
        (~later & ((F.col("kind") == _OPEN) | F.col("shared"))).alias("open")).where("gone or open"), "suffix-runs")

    run = F.struct("begin", "starts")
    unsure = judged.where("open").groupBy("doc_id").agg(F.collect_list(run).alias("runs"))
    # The same shuffle of texts serves the removal of what is found.
    if carry:
        unsure = unsure.withColumnsRenamed({"doc_id": "_found_id", "runs": "_found_runs"})
        asked = docs.join(unsure, docs[id_col] == unsure["_found_id"], "left").select(
            docs[id_col].cast("long"), docs[text_col], unsure["_found_runs"],
            *(docs[c] for c in docs.columns if c not in (id_col, text_col)))
        asked = asked.toDF("doc_id", "text", "runs", *(f"_{k}" for k in range(len(asked.columns) - 3)))
    else:
        asked = texts.join(unsure, "doc_id", "left").select("doc_id", "text", "runs")
    strings = asked.mapInArrow(_find_strings(min_bytes), "string long, doc_id long, detail long")
    strings = strings.repartition("string").select(
        "string", "doc_id", F.shiftright("detail", 2).alias("begin"), (F.col("detail").bitwiseAND(1) != 0).alias("sent"),
        (F.col("detail").bitwiseAND(2) != 0).alias("repeated"))
    in_order = Window.partitionBy("string")
    matched = strings.withColumn("first", F.min(place).over(in_order)).withColumn(
        "again", F.col("repeated") | F.max("repeated").over(in_order) | (F.max(place).over(in_order) != F.col("first")))
    if keep_first:
        matched = matched.where(~F.col("sent") & F.col("repeated") | (F.col("again") & (place != F.col("first"))))
    else:
        matched = matched.where("again")
    every = judged.where("gone").select("doc_id", "begin", "starts").union(
        matched.select("doc_id", "begin", F.lit(1).cast("long")))
    return every.groupBy("doc_id").agg(F.collect_list(run).alias("runs"))


def remove_repeats(docs: DataFrame, min_bytes: int = 200, keep_first: bool = True,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove strings of ``min_bytes`` bytes that occur elsewhere in the corpus.

    Texts are taken as UTF-8 bytes; strings never cross documents and may
    overlap. With ``keep_first`` the first occurrence by (id, position) stays,
    otherwise every occurrence goes. What is repeated is judged on the input,
    not on what is left of it. Returns one row per row of ``docs``: (doc_id,
    n_bytes, removed, kept), where ``removed`` lists the maximal removed byte
    ranges and ``kept`` holds the remaining bytes. A null text is an empty one.
    Rows that repeat an id are one document: a place is no copy of itself.
    Rows without an id are returned whole. Other columns are not read.
    """
    texts = _texts(docs, id_col, text_col)
    found = texts.join(repeated_runs(docs, min_bytes, keep_first, id_col, text_col), "doc_id", "left")
    return found.select("doc_id", without_runs(F.col("text"), F.col("runs"), min_bytes).alias("cut")).select("doc_id", "cut.*")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of ``documents`` without strings of 200 bytes that occur
    more than once, with a digest of the remaining bytes."""
    cut = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"), 200, keep_first=False)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
