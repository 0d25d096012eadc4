"""How far the vocabulary of each source is from the others of its language.

Every group (a language and a source) has a segment tree over the language's term
ids whose leaves are its counts. Equal subtrees, within a group or among groups,
are one node. Two groups are compared by walking their trees together from the
top; a pair of nodes met again, at any place, is walked and priced once, times how
often it was met. Rare terms have few different counts, so most of a large
vocabulary is shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.llm.words import byte_class, mix, slices, text_buffer, word_hashes

TERM_BYTES = byte_class(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]")
# A language's terms are those that this many of its documents have.
FEWEST_DOCUMENTS = 30
TOP_TERMS = 50
# Terms of one tree. A larger vocabulary is cut into trees of about this size,
# whose prices Spark adds up.
TREE_TERMS = 4096
_PAD = -1
_MERGED_ROWS = 1 << 18


def _lowered(data: np.ndarray) -> np.ndarray:
    return data + np.where((data >= ord("A")) & (data <= ord("Z")), 32, 0).astype(np.uint8)


def _strings(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges of a buffer as strings."""
    lengths = ends - begins
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    places = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], lengths)
    return pa.Array.from_buffers(pa.string(), len(begins), [
        None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data[places].tobytes())])


def _merged(parts: list[tuple]) -> tuple:
    """One part with a row per key: key, group, occurrences, documents, term."""
    key, group, *counts = (np.concatenate([part[k] for part in parts]) for k in range(4))
    key, first, which = np.unique(key, return_index=True, return_inverse=True)
    return (key, group[first], *(np.bincount(which, v).astype(np.int64) for v in counts),
            pa.concat_arrays([part[4] for part in parts]).take(pa.array(first)))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term per group of a batch."""
    for batch in batches:
        langs, sources = (column.dictionary_encode() for column in batch.columns[:2])
        width = len(sources.dictionary)
        group = langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy()
        parts = []
        for start, texts in slices(batch.column(2)):
            hashes, begins, ends, rows = word_hashes(texts, TERM_BYTES)
            if not len(hashes):
                continue
            row = np.repeat(np.arange(start, start + len(texts)), np.diff(rows))
            key = mix(hashes ^ mix(group[row].astype(np.uint64)))
            order = np.argsort(key, kind="stable")  # the rows of a term stay in order
            key, row = key[order], row[order]
            new = np.append(True, key[1:] != key[:-1])
            starts, in_new_row = np.flatnonzero(new), np.append(True, row[1:] != row[:-1]) | new
            data, first = _lowered(text_buffer(texts)[0]), order[starts]
            parts.append((key[starts], group[row[starts]], np.diff(np.append(starts, len(key))),
                          np.add.reduceat(in_new_row.astype(np.int64), starts),
                          _strings(data, begins[first], ends[first])))
            # Merging as rows double bounds what a batch holds at once.
            if sum(len(part[0]) for part in parts[1:]) > max(len(parts[0][0]), _MERGED_ROWS):
                parts = [_merged(parts)]
        if not parts:
            continue
        _, group_of, count, documents, terms = _merged(parts)
        lang, source = np.divmod(group_of, width)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
             terms, pa.array(count), pa.array(documents)],
            ["lang", "source", "term", "count", "documents"])


class SharedTrees:
    """Segment trees over the rows of ``counts``, in which equal subtrees are one
    node. ``-1`` fills the rows up to a power of two."""

    def __init__(self, counts: np.ndarray):
        self.leaves, nodes = np.unique(counts, return_inverse=True)
        nodes, total = nodes.reshape(counts.shape), len(self.leaves)
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            pairs, above = np.unique(nodes[:, ::2] * total + nodes[:, 1::2], return_inverse=True)
            self.children.append(np.divmod(pairs, total))
            nodes, total = above.reshape(len(counts), -1), len(pairs)
        self.roots = nodes[:, 0]

    def distances(self, tree: int, others: np.ndarray, prices: np.ndarray) -> np.ndarray:
        """Sum of absolute differences between the leaves of ``tree`` and of each
        of ``others``; ``prices`` has the value of every leaf in every tree."""
        which, times = np.arange(len(others)), np.ones(len(others), np.int64)
        near, far = np.full(len(others), self.roots[tree]), self.roots[others]
        for left, right in reversed(self.children):
            size = len(left)
            # Both halves of all pairs; a pair met twice is walked once from here.
            _, first, met = np.unique((which * size + near) * size + far, return_index=True, return_inverse=True)
            times = np.tile(np.bincount(met, times).astype(np.int64), 2)
            which, near, far = np.tile(which[first], 2), near[first], far[first]
            near, far = np.append(left[near], right[near]), np.append(left[far], right[far])
        cost = times * np.abs(prices[tree, near] - prices[others[which], far])
        out = np.zeros(len(others), np.int64)
        np.add.at(out, which, cost)
        return out


def _compare_groups(rows: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over the terms of one tree. A row without
    a term names a source and the share of a term that it lacks."""
    rows = rows.combine_chunks()
    is_term = rows["term"].is_valid().to_numpy()
    heads, terms = rows.filter(pa.array(~is_term)), rows.filter(pa.array(is_term))
    names = heads["source"].to_pylist()
    place = {name: k for k, name in enumerate(names)}
    group = np.array([place[name] for name in terms["source"].to_pylist()], np.int64)
    _, first, term = np.unique(terms["term"].to_numpy(), return_index=True, return_inverse=True)
    # Terms of like frequency lie side by side, so that more subtrees are equal.
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(-terms["in_lang"].to_numpy()[first], kind="stable")] = np.arange(len(first))
    counts = np.full((len(names), 1 << max(len(first) - 1, 0).bit_length()), _PAD, np.int64)
    counts[:, :len(first)] = 0
    counts[group, rank[term]] = terms["count"].to_numpy()
    trees = SharedTrees(counts)
    prices = np.zeros((len(names), len(trees.leaves)), np.int64)
    prices[:, trees.leaves == 0] = heads["share"].to_numpy()[:, None]
    prices[group, np.searchsorted(trees.leaves, terms["count"].to_numpy())] = terms["share"].to_numpy()
    one, other, value = [], [], []
    for k in range(len(names) - 1):
        others = np.arange(k + 1, len(names))
        one += [names[k]] * len(others)
        other += names[k + 1:]
        value.append(trees.distances(k, others, prices))
    return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(one), pa.string()),
                     "source": pa.array(one, pa.string()), "item": pa.array(other, pa.string()),
                     "value": pa.array(np.concatenate(value) if value else [], pa.int64())})


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term in billionths; decimals, so that no count overflows."""
    return F.expr(f"1 + (cast({count} + 5 as decimal(20,0)) * 1000000000) div nullif({total} + 5 * n_terms, 0)")


def divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
               fewest: int = FEWEST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every group of ``docs``.

    Part ``pair`` has the distance to each other source of the language: the sum of
    absolute differences between the terms' shares, in billionths. Part ``term``
    has the ``top`` terms whose share in the group exceeds that in the language
    most. Terms are runs of letters and characters beyond ASCII, with A-Z
    lower-cased, that at least ``fewest`` documents of the language have.

    Null languages, sources and texts are empty strings. A group without terms is
    compared like any other; in a language without terms all distances are 0. Each
    repeated row counts. Other columns are not read. The result has a row per pair
    of sources, so their number bounds the work and not the size of the corpus.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = (texts.mapInArrow(_count_terms, "lang string, source string, term string, count long, documents long")
              .groupBy("lang", "source", "term")
              .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    same_term = Window.partitionBy("lang", "term")
    kept = stored(counts.select(
        "lang", "source", "term", "count", F.sum("count").over(same_term).alias("in_lang"),
        F.sum("documents").over(same_term).alias("documents"),
        (F.col("source") == F.min("source").over(same_term)).alias("leads")).where(F.col("documents") >= fewest),
        "audit-terms")
    langs = kept.groupBy("lang").agg(F.count_if("leads").alias("n_terms"), F.sum("count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = stored(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                    .join(langs, "lang", "left").fillna(0), "audit-groups")

    shares = kept.join(groups, ["lang", "source"]).withColumns({
        "share": _share("count", "total"), "lang_share": _share("in_lang", "lang_total")})
    trees = F.greatest(F.ceil(F.col("n_terms") / TREE_TERMS), F.lit(1)).cast("int")
    leaves = shares.select("lang", F.pmod(F.hash("term"), trees).alias("tree"), "source", "term", "count", "in_lang",
                           "share")
    heads = groups.select("lang", F.explode(F.sequence(F.lit(0), trees - 1)).alias("tree"), "source",
                          F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("count"),
                          F.lit(0).cast("long").alias("in_lang"),
                          F.coalesce(_share("0", "total"), F.lit(0)).alias("share"))
    once = (leaves.unionByName(heads).groupBy("lang", "tree")
            .applyInArrow(_compare_groups, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    once = stored(once, "audit-pairs")
    pairs = once.unionByName(once.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    over = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(order)}).select(columns)
            .unionByName(over.withColumns({"part": F.lit("term"), "rank": F.row_number().over(order)})
                         .where(F.col("rank") <= top).select(columns)))


def audited_sources(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of ``documents``, and the terms behind them."""
    return divergence(spark.read.parquet(f"{root}/documents.parquet"))
