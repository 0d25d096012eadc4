"""Benchmark passages in documents, exact or slightly edited.

By the q-gram lemma two strings within ``k`` edits share all but ``k * q`` of
their q-grams, and the shared ones lie on nearby diagonals (position in the
document less position in the benchmark item). Shared q-grams are counted in
overlapping diagonal bands; only regions that reach the lemma's bound are
aligned, within their band.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.words import Fingerprints, slices, text_buffer

GRAM = 10
# Benchmark items are searched in windows of this many characters (bytes of
# normalised text), one every WINDOW_STEP; a shorter item is one window.
WINDOW = 100
WINDOW_STEP = 20
# Edits allowed in a window, as a share of its length.
EDIT_SHARE = 0.08
# Benchmark text that is sent to the tasks at once. A larger benchmark is
# searched in several passes.
BENCHMARK_BYTES = 16 << 20

_FILTER_BITS = 22
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


def normalise(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case A-Z, turn runs of ASCII signs and white space into one space;
    with the place of every remaining byte."""
    plain = _PLAIN[data]
    keep = np.ones(len(plain), bool)
    keep[1:] = (plain[1:] != 32) | (plain[:-1] != 32)
    return plain[keep], np.flatnonzero(keep)


class Windows:
    """The windows of benchmark items and an index of the items' q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        plain = [normalise(np.frombuffer(text.encode(), np.uint8))[0] for _, text in items]
        items = [(item, p) for (item, _), p in zip(items, plain) if len(p) >= 2 * GRAM]
        self.item_ids = np.array([item for item, _ in items], np.int64)
        grams, owner, place, self.of_item = [], [], [], []
        patterns, item_of, starts = [], [], []
        for k, (_, text) in enumerate(items):
            found = Fingerprints(text).every(GRAM)
            grams.append(found)
            owner.append(np.full(len(found), k))
            place.append(np.arange(len(found)))
            begins = sorted({*range(0, max(len(text) - WINDOW, 0) + 1, WINDOW_STEP), max(len(text) - WINDOW, 0)})
            patterns += [text[b:b + WINDOW] for b in begins]
            item_of += [k] * len(begins)
            starts += begins
        self.empty = not items
        if self.empty:
            return
        grams, owner, place = map(np.concatenate, (grams, owner, place))
        order = np.argsort(grams, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.grams >> np.uint64(64 - _FILTER_BITS)] = True
        self.item, self.start = np.array(item_of), np.array(starts)
        self.length = np.array([len(p) for p in patterns])
        self.pattern = np.zeros((len(patterns), WINDOW), np.uint8)
        for k, p in enumerate(patterns):
            self.pattern[k, :len(p)] = p
        self.edits = (self.length * EDIT_SHARE).astype(np.int64)
        self.least = self.length - GRAM + 1 - self.edits * GRAM
        self.first_window = np.searchsorted(self.item, np.arange(len(items)))
        self.windows_of = np.bincount(self.item, minlength=len(items))


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of the ranges ``first`` .. ``first + count``, with the
    index of its range."""
    which = np.repeat(np.arange(len(count)), count)
    return which, np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(which))


def align(text: np.ndarray, begins: np.ndarray, patterns: np.ndarray, lengths: np.ndarray,
          width: int) -> np.ndarray:
    """Fewest edits between each pattern and a part of ``text`` whose diagonals
    lie in a band of ``width`` from ``begins`` on."""
    padded = np.concatenate([np.zeros(width, np.uint8), text, np.zeros(patterns.shape[1] + width, np.uint8)])
    band = np.arange(width)
    cost = np.zeros((len(begins), width), np.int64)
    for i in range(patterns.shape[1]):
        at = np.clip(begins[:, None] + band + i + width, 0, len(padded) - 1)
        moved = cost + (padded[at] != patterns[:, i:i + 1])
        moved[:, :-1] = np.minimum(moved[:, :-1], cost[:, 1:] + 1)
        moved = np.minimum.accumulate(moved - band, 1) + band
        cost = np.where((i < lengths)[:, None], moved, cost)
    return cost.min(1)


def find_windows(data: np.ndarray, offsets: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """Windows found in a buffer of texts: row, window, first byte in the row,
    byte after the last, edits."""
    none = np.zeros(0, np.int64)
    text, source = normalise(data)
    # Rows are set apart by bytes that no text has, one more than a window may have edits.
    breaks = np.repeat(offsets[1:-1], int(WINDOW * EDIT_SHARE) + 1)
    places = np.searchsorted(source, breaks)
    text, source = np.insert(text, places, 0xFF), np.insert(source, places, breaks)
    if windows.empty or len(text) < GRAM:
        return none, none, none, none, none
    grams = Fingerprints(text).every(GRAM)
    at = np.flatnonzero(windows.maybe[grams >> np.uint64(64 - _FILTER_BITS)])
    known = np.minimum(np.searchsorted(windows.grams, grams[at]), len(windows.grams) - 1)
    hit = windows.grams[known] == grams[at]
    at, known = at[hit], known[hit]
    which, entry = _spread(windows.first[known], windows.count[known])
    at, item, place = at[which], windows.owner[entry], windows.place[entry]

    # Each band covers two strips of diagonals, each strip lies in two bands.
    strip = max(int(WINDOW * EDIT_SHARE), 1)
    diagonal = at - place + (1 << 20)
    band = np.concatenate([diagonal // strip, diagonal // strip - 1])
    item, place = np.tile(item, 2), np.tile(place, 2)
    # A region needs enough hits in its band and item at all: most have few.
    key = band * len(windows.item_ids) + item
    order = np.argsort(key, kind="stable")
    key, band, item, place = key[order], band[order], item[order], place[order]
    begins = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else none
    sizes = np.diff(np.append(begins, len(key)))
    enough = np.repeat(sizes >= np.minimum.reduceat(windows.least, windows.first_window)[item[begins]], sizes)
    band, item, place = band[enough], item[enough], place[enough]
    which, window = _spread(windows.first_window[item], windows.windows_of[item])
    inside = (place[which] >= windows.start[window]) & (
        place[which] + GRAM <= windows.start[window] + windows.length[window])
    region, shared = np.unique(band[which][inside] * len(windows.item) + window[inside], return_counts=True)
    band, window = region // len(windows.item), region % len(windows.item)
    kept = shared >= windows.least[window]
    band, window = band[kept], window[kept]

    begin = band * strip - (1 << 20) + windows.start[window]
    edits = align(text, begin, windows.pattern[window], windows.length[window], 2 * strip)
    good = edits <= windows.edits[window]
    begin, window, edits = begin[good], window[good], edits[good]
    first = source[np.clip(begin + strip, 0, len(source) - 1)]
    last = source[np.clip(begin + strip + windows.length[window] - 1, 0, len(source) - 1)] + 1
    middle = (first + last) // 2
    row = np.searchsorted(offsets, middle, side="right") - 1
    return (row, window, np.maximum(first, offsets[row]) - offsets[row],
            np.minimum(last, offsets[row + 1]) - offsets[row], edits)


_MATCH = "struct<item_id:long,begin:long,end:long,edits:long>"
_MATCH_TYPE = pa.struct([(name, pa.int64()) for name in ("item_id", "begin", "end", "edits")])


def _search(shared):
    def search(texts: pa.Array) -> pa.Array:
        windows = cloudpickle.loads(shared.value)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for start, part in slices(texts):
            data, offsets = text_buffer(part)
            matches: dict[tuple[int, int], list[int]] = {}
            for row, window, begin, end, edits in zip(*(x.tolist() for x in find_windows(data, offsets, windows))):
                key = start + row, int(windows.item_ids[windows.item[window]])
                old = matches.get(key, [begin, end, edits])
                matches[key] = [min(old[0], begin), max(old[1], end), min(old[2], edits)]
            for (row, item), (begin, end, edits) in sorted(matches.items()):
                found[row].append({"item_id": item, "begin": begin, "end": end, "edits": edits})
        return pa.array(found, pa.list_(_MATCH_TYPE))

    search.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(search, f"array<{_MATCH}>").asNondeterministic()


def benchmark_passages(benchmark: DataFrame, text: Column, item_col: str = "item_id",
                       item_text_col: str = "text") -> Column:
    """Benchmark passages in a whole text.

    Letter case, punctuation and white space make no difference. Any stretch of
    ``WINDOW + WINDOW_STEP`` characters of an item, or a whole shorter item of
    20 characters or more, is found if it has at most ``EDIT_SHARE`` edits. The
    result lists items with their rough byte range in the text and the fewest
    edits of a window; it is empty for a null or empty text. Null items are
    ignored.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("body")).where(
        "item is not null and body is not null")
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    passes, found = -(-size // BENCHMARK_BYTES) or 1, []
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("body"), F.lit(passes)) == number)
        windows = Windows(sorted((r.item, r.body) for r in part.collect()))
        found.append(_search(benchmark.sparkSession.sparkContext.broadcast(cloudpickle.dumps(windows)))(text))
    return F.concat(*found) if passes > 1 else found[0]


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(doc_id, contaminated, matches), one row per row of ``docs``; see
    :func:`benchmark_passages`. Other columns are not read."""
    found = benchmark_passages(benchmark, F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("matches")).select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    return find_contamination(spark.read.parquet(f"{root}/documents.parquet"),
                              spark.read.parquet(f"{root}/benchmark.parquet"))
