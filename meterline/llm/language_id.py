"""Language identification in two steps: family first, language within it.

Texts are described by hashed character n-grams. One linear support vector
machine per pair of families votes for the family; within it, one per pair of
languages separates the close relatives. All machines are fitted here, on a
bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.words import mix, slices, text_buffer

# Languages that are told apart within one family, by ISO 639-1 code. A
# language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
}
UNDETERMINED = "und"
# Labelled texts of each language that the machines are fitted on, about.
TRAINING_TEXTS = 500
FEATURE_BITS = 12
_GRAM_LENGTHS = (1, 2, 3, 4)


def _fold_case() -> np.ndarray:
    table = np.arange(256, dtype=np.uint64)
    table[ord("A"):ord("Z") + 1] += 32
    table[:33] = 32
    for symbol in range(33, 127):
        if not chr(symbol).isalpha():
            table[symbol] = 32
    return table


_FOLDED = _fold_case()


def features(texts: pa.Array) -> np.ndarray:
    """A unit vector per row: square roots of hashed n-gram counts. Digits,
    signs and white space are all one separator, so they say nothing."""
    data, offsets = text_buffer(texts)
    size = 1 << FEATURE_BITS
    out = np.zeros((len(texts), size), np.float32)
    codes = _FOLDED[data]
    row = np.repeat(np.arange(len(texts)) * size, np.diff(offsets))
    gram = np.zeros(len(data), np.uint64)
    for length in _GRAM_LENGTHS:
        count = len(data) - length + 1
        if count <= 0:
            break
        gram = (gram[:count] << np.uint64(8)) | codes[length - 1:]
        bucket = (mix(gram + np.uint64(length << 40)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        inside = (row[:count] == row[length - 1:]) & (gram != 0x20202020 >> 8 * (4 - length))
        out += np.bincount((row[:count] + bucket)[inside], minlength=out.size).reshape(out.shape)
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Linear support vector machine with squared hinge loss; the last weight
    is the offset. ``y`` is 1 or -1; both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    weights = np.zeros(x.shape[1], np.float32)
    ahead, rate = weights.copy(), 1 / (4 + penalty)
    for step in range(steps):
        slack = np.maximum(1 - y * (x @ ahead), 0)
        moved = ahead + rate * (2 * (x.T @ (share * y * slack)) - penalty * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


class LanguageModel:
    """Machines for all pairs of families and of languages within a family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        family_of = {lang: name for name, members in FAMILIES.items() for lang in members}
        self.families: dict[str, list[str]] = {}
        for lang in sorted(set(languages)):
            self.families.setdefault(family_of.get(lang, lang), []).append(lang)
        family = np.array([family_of.get(lang, lang) for lang in languages])
        self.between = self._fit(x, family, sorted(self.families))
        self.within = {name: self._fit(x, languages, members) for name, members in self.families.items()}

    @staticmethod
    def _fit(x, labels, names):
        machines = {}
        for a, b in combinations(names, 2):
            rows = (labels == a) | (labels == b)
            machines[a, b] = fit_machine(x[rows], np.where(labels[rows] == a, 1, -1).astype(np.float32))
        return machines

    @staticmethod
    def _vote(x, machines, names) -> tuple[np.ndarray, np.ndarray]:
        """The name with the most won pairs, and how surely it won each."""
        if len(names) == 1:
            return np.zeros(len(x), np.int64), np.ones(len(x))
        chance = np.full((len(x), len(names), len(names)), np.nan)
        for (a, b), weights in machines.items():
            i, j = names.index(a), names.index(b)
            chance[:, i, j] = 1 / (1 + np.exp(-4 * (x @ weights[:-1] + weights[-1])))
            chance[:, j, i] = 1 - chance[:, i, j]
        won = (chance > 0.5).sum(2) + np.nanmean(chance, 2) / 2
        best = won.argmax(1)
        return best, np.nanmin(chance[np.arange(len(x)), best], 1)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score from 0 to 1 of every feature row."""
        names = sorted(self.families)
        family, sure = self._vote(x, self.between, names)
        languages = np.empty(len(x), object)
        for k, name in enumerate(names):
            rows = np.flatnonzero(family == k)
            if len(rows):
                which, score = self._vote(x[rows], self.within[name], self.families[name])
                languages[rows] = np.array(self.families[name], object)[which]
                sure[rows] = np.minimum(sure[rows], score)
        return languages, sure


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in slices(batch.column(1)):
            rows = features(texts).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["lang", "features"])


def fit(labelled: DataFrame, key_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang", per_language: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fit on about ``per_language`` whole texts of every language.

    The sample is drawn by a hash of the row's key, the same for every run;
    rare languages give all their rows. Rows without language or letters are
    left out. None if nothing is left.
    """
    usable = labelled.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"),
                             F.col(lang_col).alias("lang")).where("lang is not null")
    counts = usable.groupBy("lang").count()
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / F.lit(1 << 30)
    # One row per language, so the texts need not be shuffled.
    sample = (usable.join(F.broadcast(counts), "lang").where(chance * F.col("count") < per_language)
              .where(F.col("text").rlike(r"\p{L}")).select("lang", "text"))
    rows = sample.mapInArrow(_training_rows, "lang string, features binary").collect()
    if not rows:
        return None
    rows.sort()
    x = np.stack([np.frombuffer(r.features, np.float16) for r in rows]).astype(np.float32)
    return LanguageModel(x, np.array([r.lang for r in rows], object))


def language_of(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """Language of a whole text as a struct (lang_pred, score).

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if there was nothing to learn from.
    """
    shared = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def predict(texts: pa.Array, readable: pa.Array) -> pa.Array:
        machines, known = cloudpickle.loads(shared.value), readable.to_numpy(zero_copy_only=False)
        languages, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        for start, part in slices(texts) if machines else ():
            for begin in range(start, start + len(part), 512):
                rows = slice(begin, min(begin + 512, start + len(part)))
                languages[rows], scores[rows] = machines.predict(features(texts[rows]))
        languages[~known], scores[~known] = UNDETERMINED, 0
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    predict.__annotations__ = {"texts": pa.Array, "readable": pa.Array, "return": pa.Array}
    column = F.arrow_udf(predict, "struct<lang_pred:string,score:double>").asNondeterministic()
    return column(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score), one row per row of ``docs``; see
    :func:`language_of`. Other columns are not read."""
    found = language_of(docs.sparkSession, model, F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept for measuring accuracy, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
