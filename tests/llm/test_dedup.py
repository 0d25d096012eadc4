"""De-duplication against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from meterline.llm.jaccard_join import similar_documents
from meterline.llm.sentence_dedup import remove_repeated_passages
from meterline.llm.suffix_dedup import remove_repeats

COLUMNS = "doc_id long, text string, runs string, set_key string, component string"


def rows(texts):
    """Rows with extra columns named like the operators' own."""
    return [(i, text, "x", None, "y") for i, text in texts]


def made_up_texts(seed: int) -> list[tuple[int, str | None]]:
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcdeéß", k=chance.randint(1, 7))) for _ in range(300)]
    base = [" ".join(chance.choices(words, k=chance.randint(40, 90))) for _ in range(6)]
    texts: list[str | None] = [None, "", " \n\t ", "One", "one", "a b", "A  B", "ab" * 300, "ab" * 300, "x" * 500]
    for _ in range(40):
        text = chance.choice(base).split()
        for _ in range(chance.choice([0, 0, 1, 1, 2, 6])):
            text[chance.randrange(len(text))] = chance.choice(words)
        cut = chance.randrange(len(text))
        texts.append(" ".join(text if chance.random() < 0.6 else text[cut:] + chance.choices(words, k=20)))
    return list(enumerate(texts, 1))


def strings_gone(texts, size: int, keep_first: bool) -> dict[int, set[int]]:
    places = defaultdict(list)
    for i, text in texts:
        data = (text or "").encode()
        for at in range(len(data) - size + 1):
            places[data[at:at + size]].append((i, at))
    gone = {i: set() for i, _ in texts}
    for found in places.values():
        if len(found) > 1:
            for i, at in sorted(found)[1 if keep_first else 0:]:
                gone[i].update(range(at, at + size))
    return gone


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_strings_equal_brute_force(spark, keep_first):
    texts = made_up_texts(1)
    found = {r.doc_id: r for r in remove_repeats(
        spark.createDataFrame(rows(texts), COLUMNS).repartition(5), 40, keep_first).collect()}
    gone = strings_gone(texts, 40, keep_first)
    assert len(found) == len(texts)
    for i, text in texts:
        data = (text or "").encode()
        assert bytes(found[i].kept) == bytes(b for at, b in enumerate(data) if at not in gone[i]), i
        assert {at for a, b in found[i].removed for at in range(a, b)} == gone[i]
        assert found[i].n_bytes == len(data)


@pytest.mark.parametrize("keep_first", [True, False])
def test_equal_rows_are_no_copies_of_each_other(spark, keep_first):
    shared = " ".join(f"shared{i}" for i in range(9))
    text = f"{' '.join(f'own{i}' for i in range(20))} {shared} end"
    texts = [(1, text), (2, f"Other. {shared}")]
    docs = spark.createDataFrame([(0, "first"), *texts[:1] * 2, *texts[1:]], "doc_id long, text string").coalesce(1)
    gone = strings_gone(texts, 40, keep_first)
    found = remove_repeats(docs, 40, keep_first).where("doc_id > 0").collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == sorted(
        (i, bytes(b for at, b in enumerate(t.encode()) if at not in gone[i])) for i, t in [*texts[:1] * 2, *texts[1:]])


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_documents_equal_brute_force(spark, width, percent):
    texts = made_up_texts(2)
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = similar_documents(spark.createDataFrame(rows(texts), COLUMNS), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_later_sentence_runs_go(spark):
    shared = "This passage was copied by many. It has three sentences. They are all quite long enough."
    texts = [(1, f"A first text begins here. {shared} Then it ends."), (2, f"Another one.\n{shared.upper()}\nIts own end."),
             (3, "Nothing in this one is repeated. Not a thing. Really nothing."), (4, None), (5, ""), (6, shared)]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows(texts), COLUMNS)).collect()}
    assert found[1].text == texts[0][1] and found[3].text == texts[2][1]
    assert found[2].text == "Another one.\nIts own end." and found[2].n_removed == 3
    assert found[4].text is None and found[5].text == found[6].text == ""


def test_copies_without_stops_go_at_any_offset(spark):
    shared = " ".join(f"shared{i}" for i in range(60))
    texts = [(1, f"Start. {shared} end")] + [
        (k, f"Start. {' '.join(f'own{k}x{i}' for i in range(k))} {shared} tail{k}") for k in range(2, 27)]
    found = remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    left = {r.doc_id: r.text.count("shared") for r in found}
    assert left.pop(1) == 60 and max(left.values()) <= 30


def test_copies_of_very_short_lines_go(spark):
    shared = "\n".join(f"line{i}" for i in range(40))
    texts = [(1, f"one\n{shared}\nend"), (2, f"two\n{shared}\nlast"), (3, "ha\n" * 300), (4, "a\nb\nc"), (5, "a\nb\nc")]
    found = {r.doc_id: r.text for r in remove_repeated_passages(
        spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: texts[0][1], 2: "two\nlast", 3: "ha\n", 4: "a\nb\nc", 5: "a\nb\nc"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert remove_repeats(none).count() == similar_documents(none).count() == remove_repeated_passages(none).count() == 0


def test_rows_that_repeat_an_id_keep_their_own_links(spark):
    first, second = (" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b"))
    docs = spark.createDataFrame([(1, first), (1, second), (2, first + " end"), (3, second + " end"), (4, "alone")],
                                 "doc_id long, text string")
    found = sorted((r.doc_id, r.component_id) for r in similar_documents(docs).collect())
    assert found == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]
