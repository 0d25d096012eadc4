"""Language, tokens and benchmark passages. All texts are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from meterline.llm import language_id
from meterline.llm.decontamination import find_contamination
from meterline.llm.sentencepiece_lattice import Pieces, _encode, decode, default_model, encode


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language_id.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.98


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 + 3 = 15", "de"), (4, "words", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.fit(docs)).collect()}
    assert len(found) == 4 and all(r.lang_pred == "und" and r.score == 0 for r in found.values())


def best_score(word: str, scores: dict[str, float], unknown: float) -> float:
    best = [0.0] + [float("-inf")] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(max(0, end - 30), end):
            piece = word[start:end]
            score = scores.get(piece, unknown if end - start == 1 else float("-inf"))
            best[end] = max(best[end], best[start] + score)
    return best[-1]


def test_encoding_is_reversible_and_optimal(spark):
    pieces = Pieces.load(default_model())
    texts = ["", None, "one", "  two  spaces\n\nand lines ", "日本語 und Ümläute 🎉", "▁ \x00\ttab", "long" * 4000,
             "internationalisation of uncommon wordlets"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in decode(encode(docs, pieces), pieces).collect()}
    assert [found[i].text for i in range(len(texts))] == texts
    score = dict(zip(pieces.ids.tolist(), pieces.scores.tolist()))
    strings = {pieces.strings[i].decode(): s for i, s in score.items()}
    for i in (2, 7):
        total = sum(score[t] for t in found[i].ids)
        assert abs(total - best_score(" " + texts[i], strings, pieces.unknown)) < 1e-6


def test_encoding_many_texts_takes_little_memory():
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdefghij", k=chance.randint(2, 8))) for _ in range(20000)]
    texts = [" ".join(chance.choices(words, k=500)) for _ in range(2000)]
    batch = pa.record_batch({"doc_id": range(2000), "text": texts})
    encode_batches = _encode(SimpleNamespace(value=cloudpickle.dumps(Pieces.load(default_model()))))
    # Neither the model nor what was computed from it travels whole with the function.
    assert len(cloudpickle.dumps(encode_batches)) < 2 << 20
    tracemalloc.start()
    try:
        assert sum(len(found) for found in encode_batches(iter([batch]))) == 2000
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()


def test_edited_passages_are_found(spark):
    chance = random.Random(3)
    text = lambda n: " ".join("".join(chance.choices("abcdefghij", k=chance.randint(2, 8))) for _ in range(n))
    items = [(k, text(45)) for k in range(5)] + [(9, None), (10, "")]
    edited = list(items[1][1])
    for at in range(10, len(edited), 40):
        edited[at] = "z"
    docs = [(1, f"{text(60)} {items[0][1].upper()}! {text(9)}"), (2, f"{text(5)}\n{''.join(edited)}"), (3, text(300)),
            (4, None), (5, ""), (6, items[2][1][:60])]
    found = {r.doc_id: r for r in find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert {i: [m.item_id for m in r.matches] for i, r in found.items()} == {1: [0], 2: [1], 3: [], 4: [], 5: [], 6: []}
