"""Corpus queries over empty tables, and the pipeline over rows with nulls, repeats and clashing columns."""

import pytest

import corpus_pipeline
from weaklabel.llm import decontaminate, language, main_text, mixing, quality, repeats, search, simhash, url_rules, vectors, warc

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES = [
    decontaminate.contaminated_documents, main_text.page_texts, simhash.similar_documents, vectors.linked_vectors,
    mixing.mixed_documents, url_rules.judged_pages, repeats.deduplicated_bytes, language.identified_documents,
    warc.archived_pages, quality.judged_documents, search.documents_for_items, corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = f"file://{tmp_path_factory.mktemp('empty')}"
    for name, schema in {"documents": DOCUMENTS, "benchmark": "item_id long, text string", "pages": "page_id long, url string, html string",
                         "embeddings": "vec_id long, embedding array<float>, label int", "labels": "doc_id long, quality int, toxic int"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__module__.split(".")[-1])
def test_empty_tables_give_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, "Some text", None), (2, "12 ?", None), (3, None, None), (4, "Ein Text", None)]
    kept = corpus_pipeline.wanted_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_documents_in_other_languages_go(spark):
    words = {"en": "the and thing with", "it": "gli della perche questo"}
    rows = [(i, f"{words[code]} {i} {words[code][::3]}", code) for i, code in enumerate(["en", "it"] * 40)]
    rows += [(90, "the thing and the thing with", None), (91, "perche gli della questo", None), (92, "?", "en")]
    kept = corpus_pipeline.wanted_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(0, 80, 2), 90]


def test_pipeline_stages(spark, tmp_path):
    names = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath", "inlet", "jetty"]
    words = lambda seed, n: " ".join(names[(seed * 7 + i * i * (seed + 3) + i // 5) % 10] + str((seed * i) % 97) for i in range(n))
    shared, leaked = words(1, 60), words(2, 14)
    texts = {
        1: words(3, 80), 2: words(3, 80), 3: words(4, 50) + " " + shared, 4: words(5, 50) + " " + shared, 5: words(6, 40) + " " + leaked,
        6: None, 7: "", 8: "12 34 ?", 9: words(7, 300), 10: words(8, 30), None: words(9, 30),
    }
    rows = [(i, t, "en" if i != 9 else None, "web" if i != 10 else None, len(t or ""), 1, 2, "x", None) for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[-2:-1], DOCUMENTS + ", copies int, Fingerprint int, lang_pred string, kept string")
    docs.write.parquet(f"file://{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked), (None, None)], "item_id long, text string").write.parquet(f"file://{tmp_path}/benchmark.parquet")
    folder, ids = f"file://{tmp_path}", {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, folder), name)
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and len(docs.columns) == 9
        ids[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(ids["wanted_languages"]) == {1, 2, 3, 4, 5, 9, 10, None}
    assert set(ids["one_of_near_duplicates"]) == {1, 3, 4, 5, 9, 10, None}
    assert all(shared not in t for t in ids["without_repeated_passages"].values())
    assert ids["without_repeated_passages"][3].startswith(words(4, 49)) and ids["without_repeated_passages"][9] == texts[9]
    assert set(ids["without_benchmarks"]) == {1, 3, 4, 9, 10, None}
    assert set(ids["mixed_sources"]) <= set(ids["without_benchmarks"])
