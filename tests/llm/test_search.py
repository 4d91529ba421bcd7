"""Ranked search against scores worked out for every pair of document and item."""

import math
import re
from collections import Counter

from weaklabel.llm import search

TEXTS = [
    (1, "red fox red den"), (2, "Red FOX, red den"), (3, "a red fox"), (4, None), (5, ""), (6, "?! ..."), (7, "été rouge, été 42"),
    (8, "den " * 50 + "fox"), (9, "blue whale"), (9, "blue whale"), (None, "red fox red den"), (10, "ÉTÉ rouge"), (11, "fox"), (12, "x" * 3000 + " fox den"),
]
ITEMS = [(1, "red fox"), (2, "fox fox den 42"), (3, None), (4, "--"), (5, "nothing shared"), (None, "blue"), (6, "été"), (1, "red fox"), (7, "den whale")]


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(texts, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in texts]
    counts = [(doc, c) for doc, c in counts if c]
    n_docs, n_words = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def test_equals_scoring_every_pair(spark, monkeypatch):
    docs = spark.createDataFrame([(d, t, "s", 1) for d, t in TEXTS], "doc_id long, text string, item string, score int").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for k in (2, 10):
        found = search.best_documents(docs, items, k)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=repr) == ranked(TEXTS, ITEMS, k)
    monkeypatch.setattr(search, "BLOCK_BYTES", 20)  # several passes over the documents
    assert sorted(map(tuple, search.best_documents(docs, items, 3).collect()), key=repr) == ranked(TEXTS, ITEMS, 3)


def test_long_texts_are_counted_whole():
    text = ("Fox den42 " * 300_000).encode()
    assert search.term_counts(text) == {b"fox": 300_000, b"den42": 300_000}


def test_no_documents_or_items(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search.best_documents(docs, items).collect() == []
    assert search.best_documents(spark.createDataFrame(TEXTS, docs.schema), items.limit(0)).collect() == []
