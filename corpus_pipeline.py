"""From raw documents to token ids, in five stages.

Every stage takes ``(spark, docs, sf_dir)`` and returns what it keeps, with all
columns of ``docs``; the last one returns token ids. ``run`` applies them to the
``documents`` table and stores each result for the next stage, so a stage first
deletes the intermediate tables of the one before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import (decontamination, jaccard_join, language_id, sentencepiece_lattice, suffix_dedup)
from meterline.llm.storage import discard, noted, stored

# A passage of this many bytes that was seen before is removed.
REPEATED_BYTES = 200
_LEFT: list[str] = []


def _stage(work: Callable) -> Callable:
    """A stage that frees what the stage before it no longer needs."""
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        discard(spark, _LEFT)
        with noted(_LEFT):
            return work(spark, docs, sf_dir)
    return run_stage


def _beside(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` does not have; letter case makes no difference."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


@_stage
def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, null and empty texts among
    them. Repeated rows are judged alike; without any labelled text to learn from,
    no language is known and nothing is kept."""
    found, name = language_id.language_of(spark, language_id.fit(docs), F.col("text")), _beside(docs, "language")
    known = docs.withColumn(name, found).where(f"{name}.lang_pred <> 'und' and {name}.score >= 0.5")
    return known.drop(name)


@_stage
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the text with the smallest id of every group of similar documents.

    Rows that share an id are judged by their own texts; wholly equal ones are one
    document and stay together. A row without an id goes if a similar one has an
    id. Texts without words are similar to none.
    """
    groups = jaccard_join.similar_documents(docs, width=5, percent=80)
    copies = groups.where("not stays").select(F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_key")).distinct()
    same = docs["doc_id"].eqNullSafe(copies["copy_id"]) & (F.xxhash64(docs["text"]) == copies["copy_key"])
    return docs.join(copies, same, "left_anti")


@_stage
def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages that an earlier document, or place, has.

    All documents stay, also those that lose their whole text; null texts stay null
    and rows without an id stay whole.
    """
    key, found, left = (_beside(docs, name) for name in ("run_id", "runs", "cut"))
    # The length is counted anew, so it is not read.
    runs = suffix_dedup.repeated_runs(docs.drop("n_chars"), REPEATED_BYTES, keep_first=True, carry=True).select(
        F.col("doc_id").alias(key), F.col("runs").alias(found))
    cut = docs.join(runs, docs["doc_id"] == F.col(key), "left").withColumn(
        left, suffix_dedup.without_runs(F.col("text"), F.col(found), REPEATED_BYTES))
    # A range may begin or end inside a character, whose other bytes go too.
    whole = F.replace(F.make_valid_utf8(F.col(f"{left}.kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    rest = F.when(F.col(found).isNull(), F.col("text")).otherwise(whole)
    changed = {"text": rest} | ({"n_chars": F.length(rest).cast(docs.schema["n_chars"].dataType)}
                                if "n_chars" in docs.columns else {})
    return cut.withColumns(changed).select(docs.columns)


@_stage
def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages. Null and empty texts hold none."""
    found = decontamination.benchmark_passages(spark.read.parquet(f"{sf_dir}/benchmark.parquet"), F.col("text"))
    name = _beside(docs, "matches")
    return docs.withColumn(name, found).where(F.size(name) == 0).drop(name)


@_stage
def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts: (doc_id, ids), a row per document. A null text
    has null ids and an empty one none."""
    return sentencepiece_lattice.encode(docs, sentencepiece_lattice.Pieces.load(sentencepiece_lattice.default_model()))


STAGES = [
    ("language identification", with_known_language),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_passages),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
