"""Archives, url rules, quotations and neighbours. All rows are made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from meterline.llm import neighbour_graph
from meterline.llm.neighbour_graph import NeighbourGraph
from meterline.llm.quote_threads import rebuild_conversations
from meterline.llm.url_templates import SITE_RULES, Rule, judge
from meterline.llm.warc import deduplicate, read_archives, write_archives


def test_archives_take_less_room_than_their_payloads(spark, scratch):
    body = "<p>a made up page</p>" * 1000
    pages = spark.createDataFrame([(1, "http://a.example/", body)], "page_id long, url string, html string")
    write_archives(deduplicate(pages), f"{scratch}/warc")
    files = spark.read.format("binaryFile").load(f"{scratch}/warc").collect()
    assert 0 < sum(f.length for f in files) < len(body) / 10


def test_archives_keep_each_payload_once(spark, scratch):
    bodies = {1: "same\r\n\r\nWARC/1.0\r\n", 2: "é", 3: "same\r\n\r\nWARC/1.0\r\n", 4: None, 5: "", 6: "same\r\n\r\nWARC/1.0\r\n"}
    pages = spark.createDataFrame([(i, "http://a.b/\nX: y" if i == 2 else None, html) for i, html in bodies.items()],
                                  "page_id long, url string, html string")
    write_archives(deduplicate(pages), f"{scratch}/warc")
    found = {r.page_id: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    first = {1: None, 2: None, 3: 1, 4: None, 5: 4, 6: 1}
    assert {i: r.refers_to for i, r in found.items()} == first
    for i, html in bodies.items():
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest, found[i].record_type) == (
            len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if first[i] else "response")


def test_longest_rule_decides(spark):
    urls = {1: "http://X.Example.com/en/1", 2: "https://www.example.com/en/2?q", 3: "http://a.net/es/3", 4: "http://b.com/x#y",
            5: None, 6: "no scheme", 7: "http://notnet/es/", 8: "http://c.com", 9: "http://a.net/fr"}
    found = {r.page_id: r for r in judge(
        spark.createDataFrame([(i, u, "x") for i, u in urls.items()], "page_id long, url string, host string"), SITE_RULES).collect()}
    assert {i: r.rule for i, r in found.items()} == {
        1: "example.com/en/", 2: "www.example.com/en/", 3: "net/es/", 4: "com/", 5: None, 6: None, 7: None, 8: None, 9: None}
    assert (found[1].host, found[1].path, found[1].verdict) == ("x.example.com", "/en/1", "block")
    assert found[2].verdict == found[4].verdict == "allow" and found[5].host == found[6].path == ""


def test_templates_follow_their_labels(spark):
    rules = (Rule.parse("block", "net/buy/a"),)
    names = [f"{a}{b}" for a in "klmnop" for b in "qrstu"]
    pages = [(k, f"http://bad.net/buy/a{name}") for k, name in enumerate(names)] + [
        (100, "http://bad.net/buy/other"), (101, "http://fine.org/buy/other")]
    found = {r.page_id: r.verdict for r in judge(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert found[100] == "block" and found[101] == "allow"


def test_templates_without_labels_are_not_rejected(spark):
    pages = [(k, f"http://bad.net/{('es', 'fr')[k % 2]}/{k}") for k in range(40)] + [
        (100, "http://bad.net/de/7"), (101, "http://fine.org/de/7"), (102, "http://bad.net/en/7")]
    found = {r.page_id: r.verdict for r in judge(spark.createDataFrame(pages, "page_id long, url string"), SITE_RULES).collect()}
    assert found[0] == found[1] == "block" and found[100] == found[101] == found[102] == "allow"


def test_conversations_from_quotes(spark):
    messages = [(1, "Shall we meet?\nOn Monday?"), (2, "Yes.\n\n> Shall we meet?\n> On Monday?"),
                (3, "Fine!\n> Yes.\n>> Shall  we MEET?"), (4, "Another matter."), (5, None), (6, ""),
                (7, "Lost parent.\n> never seen\n> > Another matter.")]
    found = {r.message_id: r for r in rebuild_conversations(
        spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.depth, r.parent_id) for i, r in found.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, 0, None), 5: (5, 0, None), 6: (6, 0, None), 7: (4, 1, 4)}
    assert found[2].text == "Yes." and found[5].text is None


def test_common_lines_and_copied_conversations_keep_their_replies(spark):
    talks = [["Hello", "Thanks"], ["Hello", "Thanks", "Bye"], ["Hello", "Thanks", "Bye"], ["Other start", "Thanks", "Bye"]]
    messages, parents = [], {}
    for talk, turns in enumerate(talks):
        for turn, text in enumerate(turns):
            number = talk * 10 + turn
            quoted = "".join(f"\n{'>' * k} {turns[turn - k]}" for k in range(1, turn + 1))
            messages.append((number, text + quoted))
            parents[number] = number - 1 if turn else None
    # a reply that quotes one line of two, and one to a text that only it has
    messages += [(100, "First line.\nSecond line."), (101, "Hello\nSecond line, too"), (102, "Indeed\n> Second line."),
                 (103, "> quotes itself\nquotes itself")]
    parents |= {100: None, 101: None, 102: 100, 103: None}
    found = {r.message_id: r for r in rebuild_conversations(
        spark.createDataFrame(messages, "message_id long, text string").repartition(5)).collect()}
    assert {i: r.parent_id for i, r in found.items()} == parents
    assert found[22].conversation_id == 20 and found[32].conversation_id == 30 and found[32].text == "Bye"
    assert rebuild_conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 12)).astype(np.float32)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [0.0] * 12), (402, [float("nan")] * 12), (403, [None] * 12), (404, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = NeighbourGraph(frame).search(F.col("id") % 20 == 0, 10).toPandas()
    scores, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    np.fill_diagonal(scores, -np.inf)
    for query, part in found.groupby("query_id"):
        best = np.lexsort((np.arange(400), -scores[query].round(9)))[:10]
        part = part.sort_values("rank")
        assert np.allclose(part["score"], scores[query][part["vec_id"]])
        hits += len(set(best) & set(part["vec_id"]))
    assert found["query_id"].nunique() == 20 and hits >= 0.9 * 200


def test_rows_that_share_an_id_are_asked_and_found_as_one(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [0.9, 0.1]), (2, [0.2, 0.7]), (2, [0.5, 0.5]), (2, [0.2, 0.7]), (3, [-1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = NeighbourGraph(frame).search(F.col("id") == 0, 5).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 0.9), (0, 2, 2, 0.7), (0, 3, 3, 0.0)]
    nothing = NeighbourGraph(frame.where("vec_id > 9")).search(F.col("id") == 0, 5)
    assert nothing.columns == ["query_id", "rank", "vec_id", "score"] and nothing.count() == 0


def test_search_goes_on_until_neighbours_settle(spark, monkeypatch):
    """Small trees and steps stand for a table that is large beside them."""
    for name, value in {"TREES": 2, "LEAF": 40, "DESCENT_BREADTH": 3, "SEARCH_BREADTH": 4}.items():
        monkeypatch.setattr(neighbour_graph, name, value)
    vectors = np.random.default_rng(8).normal(size=(3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found, hits = NeighbourGraph(frame).search(F.col("id") % 50 == 0, 10).toPandas(), 0
    for query, part in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(part["vec_id"]))
    assert hits >= 0.9 * 600
