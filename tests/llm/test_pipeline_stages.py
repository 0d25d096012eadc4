"""Stages of the corpus pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from meterline.llm.decontamination import find_contamination
from meterline.llm.jaccard_join import similar_documents
from meterline.llm.warc import deduplicate, read_archives, write_archives

# Columns named like those that the stages add for themselves.
COLUMNS = "doc_id long, text string, lang string, n_chars long, language string, matches string, copy_id string, runs string"


def prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghij", k=chance.randint(2, 8))) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", len(t or ""), "L", "M", "C", "R") for i, t in texts], COLUMNS)


def kept(frame):
    assert frame.columns == [part.split()[0] for part in COLUMNS.split(", ")]
    rows = frame.collect()
    assert all((r.language, r.matches, r.copy_id, r.runs) == ("L", "M", "C", "R") for r in rows)
    return Counter((r.doc_id, r.text) for r in rows)


def test_rows_without_letters_have_no_known_language(spark):
    texts = [(1, prose(1, 30)), (2, None), (3, ""), (4, "12 34"), (1, prose(1, 30)), (None, prose(2, 30))]
    found = kept(corpus_pipeline.with_known_language(spark, table(spark, texts), ""))
    assert found == Counter([texts[0], texts[0], texts[5]])


def test_one_text_of_each_group_of_near_copies_stays(spark):
    base, other = prose(3, 80), prose(4, 80)
    near = base + " end"
    texts = [(1, base), (2, near), (5, near), (5, other), (7, other), (None, base), (None, "only here " + prose(5, 20)),
             (8, None), (9, ""), (10, prose(6, 80)), (10, prose(6, 80))]
    found = kept(corpus_pipeline.without_near_copies(spark, table(spark, texts), ""))
    # A text that shares its id with a near copy is not lost with it.
    assert found == Counter([texts[0], texts[3], texts[6], texts[7], texts[8], texts[9], texts[10]])


def test_repeated_passages_leave_all_rows(spark):
    passage = prose(7, 90)
    texts = [(1, "first " + passage), (2, "secondé " + passage), (3, None), (4, ""), (None, passage), (5, passage), (5, passage)]
    found = kept(corpus_pipeline.without_repeated_passages(spark, table(spark, texts), ""))
    assert sum(found.values()) == len(texts) and found[texts[0]] == found[texts[4]] == 1
    assert found[2, "secondé"] == 1 and found[5, ""] == 2


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:3]])
def test_stages_take_empty_tables(spark, stage):
    assert not kept(stage(spark, table(spark, [(1, "x")]).limit(0), ""))


def test_benchmark_passages_and_tokens(spark, scratch):
    item = prose(8, 40)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [(1, prose(9, 50) + item), (2, item[:len(item) // 2]), (3, prose(10, 50)), (4, None), (5, "")]
    clean = corpus_pipeline.without_benchmark_passages(spark, table(spark, texts), scratch)
    assert kept(clean) == Counter(texts[2:])
    tokens = {r.doc_id: r.ids for r in corpus_pipeline.as_token_ids(spark, clean, scratch).collect()}
    assert len(tokens[3]) > 50 and tokens[4] is None and tokens[5] == []


def test_a_passage_split_over_two_documents_is_no_match(spark):
    item = prose(11, 40)
    middle = len(item) // 2
    docs = spark.createDataFrame([(1, prose(12, 9) + item[:middle]), (2, item[middle:] + prose(13, 9)), (3, "x" + item)],
                                 "doc_id long, text string").coalesce(1)
    found = find_contamination(docs, spark.createDataFrame([(1, item[middle - 50:middle + 50])], "item_id long, text string"))
    assert {r.doc_id: r.contaminated for r in found.collect()} == {1: False, 2: False, 3: True}


def test_rows_without_an_id_do_not_own_a_group(spark):
    text = prose(14, 60)
    docs = spark.createDataFrame([(None, text), (4, text), (6, text + " more"), (None, "alone")], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.component_id, r.stays) for r in similar_documents(docs).collect()), key=str)
    assert found == [(0, 4, False), (0, None, True), (4, 4, True), (6, 4, False)]


def test_archives_keep_other_payloads_of_a_repeated_id(spark, scratch):
    pages = spark.createDataFrame([(1, None, "shared"), (2, None, "shared"), (2, None, "its own"), (1, None, "of one")],
                                  "page_id long, url string, html string")
    write_archives(deduplicate(pages), f"{scratch}/warc")
    found = sorted((r.page_id, r.payload_bytes, r.record_type) for r in read_archives(spark, f"{scratch}/warc").collect())
    assert found == [(1, 6, "response"), (1, 6, "response"), (2, 6, "revisit"), (2, 7, "response")]
