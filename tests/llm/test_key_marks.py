"""Rows told apart by bitmaps of their keys, and how much of the texts is shuffled."""

import random
from pathlib import Path

import pytest

from meterline.llm import jaccard_join, key_marks, quality_rules


@pytest.fixture
def shuffled_bytes(spark):
    """Bytes in shuffle files written since the test began, with joins that shuffle."""
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [Path(str(folder)) for folder in manager.localDirs()]

    def files():
        return {f: f.stat().st_size for folder in folders for f in folder.glob("*/shuffle_*.data")}

    before, name = files(), "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield lambda: sum(size for file, size in files().items() if file not in before)
    spark.conf.set(name, usual)


def long_texts(count: int) -> list[tuple[int, str]]:
    """Made-up texts of 20,000 random letters and spaces each."""
    rng = random.Random(5)
    return [(i, "".join(rng.choices("abcdefgh ", k=20_000))) for i in range(count)]


def test_texts_stay_in_place_when_trusted_ones_are_counted(spark, shuffled_bytes):
    docs = spark.createDataFrame(long_texts(200), "doc_id long, text string")
    assert quality_rules.judge(docs, docs.where("doc_id % 2 = 0").select("doc_id")).count() == 200
    assert shuffled_bytes() < 1_000_000


def test_only_texts_of_candidate_pairs_are_shuffled(spark, shuffled_bytes):
    texts = long_texts(200)
    texts[7] = (7, texts[3][1] + " end")
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "xxhash64(text) as text_key")
    keyed = docs.select("*", jaccard_join._key_of_text(3)("text").alias("set_key"))
    owners = keyed.selectExpr("set_key", "doc_id as owner_id", "text_key as owner_key")
    sizes = {r.doc_id: (r.set_key, len({tuple(w[k:k + 3]) for k in range(len(w) - 2)}))
             for r in keyed.where("doc_id in (3, 7, 9)").collect() for w in [r.text.split()]}
    (near, n), (copy, m), (other, o) = sizes[3], sizes[7], sizes[9]
    pairs = spark.createDataFrame([(near, copy, n, m), (near, other, n, o)], "a long, b long, n long, m long")
    found = jaccard_join._verified(pairs, docs, owners, 3, 90).collect()
    assert [(r.a, r.b) for r in found] == [(near, copy)]
    assert shuffled_bytes() < 1_000_000


def test_ids_that_share_a_slot_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(key_marks, "SLOT_BITS", 15)
    docs = spark.range(20_000).selectExpr("if(id = 5, null, id) as doc_id", "string(id) as text")
    ids = spark.range(0, 20_000, 3).toDF("_trusted")
    rows = quality_rules._with_trust(docs, ids).collect()
    assert sorted((int(r.text), r.trusted) for r in rows) == [(i, i % 3 == 0) for i in range(20_000)]
