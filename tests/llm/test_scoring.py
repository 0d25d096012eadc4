"""Quality rules, ranked search and the source audit against plain Python."""

import math
import re
from collections import Counter, defaultdict

import pytest

from meterline.llm import lexical_search, quality_rules, source_audit


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# Texts are made up for the tests: words that repeat, lines that repeat, symbols,
# characters beyond ASCII, nothing at all, and one very long text.
TEXTS = [None, "", " \n\t", "one", "One one ONE", "a b c d e a b c d e f", "a b c d e\na b c d e\n\na b c d e",
         "x\nx\nx \n x\n", "Größe 10 % <b> größe", "# * $ % & | < > ^ ~", "a a a a a a a a a a a a",
         " non breaking", "no break\r\nno break\r\n", "long " * 300_000 + "end"]


def base_figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    found, covered, seen, repeated = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered.update(range(i, i + 5))
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered))


def test_base_figures_match_plain_python(spark):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(TEXTS)], "doc_id long, text string, score double")
    trusted = spark.createDataFrame([], "doc_id long")
    rows = {r.doc_id: r for r in quality_rules.judge(docs, trusted).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        expected = base_figures(text)
        assert tuple(rows[i][c] for c in quality_rules.COUNTS) == expected, i
        failed = expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        # Without trusted documents the base rules decide alone.
        assert (rows[i].base_failed, rows[i].kept) == (failed, not failed)


def test_documents_unlike_trusted_text_are_dropped(spark):
    nouns = "river stone garden window letter morning".split()
    prose = [" ".join(f"the {nouns[(i * 7 + k * k) % 6]} {nouns[(i + k) % 6]}{k} was seen" for k in range(12))
             for i in range(40)]
    junk = [" ".join(f"{w}{k}%%%$$$" for k, w in enumerate(text.split())) for text in prose[:10]]
    rows = list(enumerate(prose + junk)) + [(0, prose[0]), (None, prose[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(20)] + [(None,)], "doc_id long")
    found = quality_rules.judge(docs, trusted).collect()
    assert len(found) == len(rows)
    assert all(r.kept == (r.doc_id is None or r.doc_id < 40) for r in found)


def test_every_trusted_document_counts(spark):
    # When all documents are trusted, no n-gram is more common among trusted ones.
    docs = spark.range(20_500).selectExpr("id AS doc_id", "concat('made up text of ten words for number ', id, ' and ', 7 * id) AS text")
    rows = quality_rules.judge(docs, docs.select("doc_id"))
    assert rows.where("score = 0 and threshold = 0 and kept").count() == 20_500


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert quality_rules.judge(docs, docs.select("doc_id")).count() == 0
    assert lexical_search.search(docs, items).count() == 0
    assert source_audit.divergence(docs).count() == 0


def ranked(docs, items, top):
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(i, Counter(terms.findall(lowered(t)))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(terms.findall(lowered(text)))
    out = []
    for item, words in wanted.items():
        scores = []
        for doc, count in counted:
            size = 50 + 50 * sum(count.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (10**9 * count[w] // (1000 * count[w] + 20 * size)) for w in words if w in count)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 50])
def test_search_matches_plain_python(spark, monkeypatch, top):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 30)  # several blocks of items
    words = "alpha beta gamma delta Épsilon zeta eta 42 theta".split()
    docs = [(i, " ".join(words[(i * k + k * k) % 9] for k in range(1, 3 + i % 17))) for i in range(120)]
    # Copies tie, one row is repeated, one has no id, and some have no terms.
    docs += [(200 + i, docs[7][1]) for i in range(60)] + [docs[5], (None, "alpha zeta"), (300, None), (301, "!?"),
                                                          (302, "alpha " * 200_000)]
    items = [(1, "Alpha, BETA!"), (1, "42"), (2, "épsilon theta zeta eta"), (3, None), (4, "absent"), (5, ""),
             (6, "gamma delta alpha beta zeta eta theta 42"), (None, "alpha")]
    found = lexical_search.search(spark.createDataFrame([(*d, 1.5) for d in docs], "doc_id long, text string, score double"),
                                  spark.createDataFrame(items, "item_id long, text string"), top)
    expected = ranked(docs, [i for i in items if i[0] is not None], top)
    assert sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == expected


def audited(docs, fewest, top):
    terms = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        found = terms.findall(lowered(text))
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = []
    for lang, df in documents.items():
        kept = [w for w, n in df.items() if n >= fewest]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}
        shared = {s: shares(c) for s, c in groups.items()}
        overall = shares(sum(groups.values(), Counter()))
        for s, p in shared.items():
            pairs = sorted((-sum(abs(p[w] - q[w]) for w in kept), o.encode()) for o, q in shared.items() if o != s)
            over = sorted((overall[w] - p[w], w.encode()) for w in kept if groups[s][w] and p[w] > overall[w])[:top]
            for part, rows in (("pair", pairs), ("term", over)):
                out += [(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(rows)]
    return sorted(out)


@pytest.mark.parametrize("tree_terms", [4, 4096])
def test_source_audit_matches_plain_python(spark, monkeypatch, tree_terms):
    monkeypatch.setattr(source_audit, "TREE_TERMS", tree_terms)
    words = [f"{a}{b}" for a in "abcdeé" for b in "xyzß"]
    docs = [(("en", "de", None)[i % 3], ("web", "news", "Ärzte", None, "")[i % 5],
             " ".join(words[(i * k + k) % (24 - i % 7)].title() for k in range(i % 29))) for i in range(240)]
    docs += [("fr", "web", "seul"), ("fr", "news", None), ("en", "silent", ""), ("en", "web", "word1word " * 200_000),
             docs[4], docs[4]]
    found = source_audit.divergence(
        spark.createDataFrame([(*d, 7) for d in docs], "lang string, source string, text string, share int"),
        fewest=8, top=5)
    assert sorted(map(tuple, found.collect())) == audited(docs, 8, 5)
