"""Odd rows that parsers, writers, models and augmentation must get right."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from weaklabel.functions.text import clean_text
from weaklabel.operators import augment, models
from weaklabel.operators.annotations import parse_relationships
from weaklabel.operators.naive_bayes import fit_bernoulli_nb, predict_bernoulli_nb
from weaklabel.operators.similarity import ALPHABET
from weaklabel.plans import features
from weaklabel.sources.files import read_labeled_lines
from weaklabel.sources.tables import read_table

COMMENT = "comment_id long, author string, posted_at timestamp, text string, video string, label int"


def test_annotations_with_other_fields_and_trailing_text(spark):
    one = '{"predicate":1,"subject":{"category":3,"bbox":[1,2,3,4]},"object":{"category":2,"bbox":[1,2,3,4]}%s}'
    rows = {
        "plain": f"[{one % ''}]", "extra": "[%s]" % (one % ',"score":0.97,"file":"img1.jpg"'), "none": " [] ",
        "fraction": f"[{one % ''}]".replace('"category":3', '"category":3.5'), "exponent": f"[{one % ''}]".replace('"category":3', '"category":3e0'),
        "trailing": f"[{one % ''}] junk", "second": f"[{one % ''}],[]", "cut": f"[{one % ''}", "object": "{}", "empty": "", "null": None,
    }
    good, bad = parse_relationships(spark.createDataFrame(list(rows.items()), "image_name string, annotation_json string"))
    assert sorted(r.image_name for r in good.collect()) == ["extra", "plain"]
    assert {r.image_name for r in bad.collect()} == set(rows) - {"plain", "extra", "none"}


def test_cleaned_text_holds_only_characters_of_the_alphabet(spark):
    points = [n for n in range(0x11000) if not 0xD800 <= n < 0xE000] + [0x1D400, 0x1F600, 0x10FFFF]
    texts = spark.createDataFrame([(n, f"a{chr(n)}b") for n in points], "n int, text string")
    for r in texts.select("n", clean_text(F.col("text")).alias("text")).collect():
        assert r.text == (f"a{chr(r.n)}b" if chr(r.n) in ALPHABET else "a b")
    odd = spark.createDataFrame([(None,), ("",), (" !\u00e9\n ",)], "text string")
    assert [r.text for r in odd.select(clean_text(F.col("text")).alias("text")).collect()] == [None, "", ""]


def test_csv_keeps_padded_empty_and_null_authors(spark, tmp_path):
    rows = [(i, a, None, f"text {i}", "v", None) for i, a in enumerate([" Bob ", "", None, 'say "hi",\nthen go', "\t"])]
    spark.createDataFrame(rows, COMMENT).write.parquet(f"{tmp_path}/in/comments.parquet")
    back = features.comment_csv_cleaning_job(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert sorted(map(tuple, back)) == rows


def test_csv_rows_are_computed_once(spark, tmp_path, monkeypatch):
    # Rows that differ each time they are computed can only equal those in the file if that happens once.
    new = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()
    rows = spark.range(5).select(F.col("id").alias("comment_id"), new().alias("text"))
    monkeypatch.setattr(features, "cleaned_comment_rows", lambda *_: rows)
    assert features.comment_csv_cleaning_job(spark, "", f"{tmp_path}/out").count() == 5


def test_csv_that_lacks_rows_is_refused(spark, tmp_path, monkeypatch):
    rows = [(i, "a", None, f"text {i % 2}", "v", 1) for i in range(4)]
    spark.createDataFrame(rows, COMMENT).write.parquet(f"{tmp_path}/in/comments.parquet")
    read = features.read_comments_csv
    monkeypatch.setattr(features, "read_comments_csv", lambda *a: read(*a).where("comment_id <> 3"))
    with pytest.raises(RuntimeError, match="differs"):
        features.comment_csv_cleaning_job(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_csv_without_rows(spark, tmp_path):
    rows = [(1, "a", None, None, "v", 1), (2, "a", None, " !? ", "v", 1)]
    for i, some in enumerate(([], rows)):
        spark.createDataFrame(some, COMMENT).write.parquet(f"{tmp_path}/{i}/comments.parquet")
        back = features.comment_csv_cleaning_job(spark, f"{tmp_path}/{i}", f"{tmp_path}/out{i}")
        assert back.columns == ["comment_id", "author", "posted_at", "text", "video", "label"] and back.count() == 0


def test_naive_bayes_never_predicts_a_class_without_training_rows(spark):
    for only in (0, 1):
        terms = spark.createDataFrame([(0, 1, only, "a", 3), (0, 2, only, "b", 2)], "g int, doc long, cls int, term string, tf int")
        vocab = terms.select("g", "term").distinct()
        weights, base = fit_bernoulli_nb(terms, terms.select("g", "doc", "cls").distinct(), vocab, ["g"])
        test = spark.createDataFrame([(0, 7, 0), (0, 8, 1)], "g int, doc long, cls int")
        seen = spark.createDataFrame([(7, "a", 2)], "doc long, term string, tf int")
        assert {r.pred for r in predict_bernoulli_nb(seen, test, weights, base, ["g"]).collect()} == {only}


def test_no_augmented_copy_equals_its_original(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c d")], "id long, text string")
    swap = lambda df, keys, text, salt="": df.withColumn("new_text", F.when(F.col(text).isin("a b", "b a"), F.reverse(text)))
    twice = docs.select("id", F.lit(1).alias("copy_idx"), F.explode(F.array(F.lit(0), F.lit(1))).alias("step"), F.lit("swap").alias("tf"))
    assert augment.apply_policy(docs, "id", "text", twice, {"swap": swap}, keep_original=False).count() == 0
    once = augment.apply_policy(docs, "id", "text", twice.where("step = 0"), {"swap": swap}, keep_original=False).collect()
    assert [(r.id, r.text) for r in once] == [(1, "b a")]


def test_appended_rows_are_read(spark, tmp_path):
    row = spark.createDataFrame([("a",)], "word string")
    for n in (1, 2):
        row.write.mode("append").parquet(f"{tmp_path}/stop_words.parquet")
        assert read_table(spark, str(tmp_path), "stop_words").count() == n


def test_line_keys_do_not_depend_on_splits(spark, tmp_path):
    path = os.path.join(tmp_path, "ham.txt")
    with open(path, "w") as file:
        file.writelines(f"line {i % 700}\n" for i in range(2000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    keys = []
    for size in ("1k", before):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        keys.append(sorted(tuple(r) for r in read_labeled_lines(spark, {path: 1}).collect()))
    assert keys[0] == keys[1] and len({k[0] for k in keys[0]}) == 2000


def test_no_term_is_dropped_beyond_the_feature_width(spark):
    docs = spark.createDataFrame([(" ".join(f"term{i}" for i in range(k, k + 100)),) for k in range(0, 1000, 100)], "text string")
    counted, _ = models.featurize(docs, [], width=64)
    assert [sum(r.features.values) for r in counted.collect()] == pytest.approx([100] * 10)


def test_tokens_are_drawn_for_the_planned_transformation_only(spark):
    lexicon = spark.createDataFrame([("big", "ADJ"), ("red", "ADJ"), ("dog", "NOUN"), ("runs", "VERB")], "word string, pos string")
    thesaurus = spark.createDataFrame([("dog", "NOUN", 1, 1, "hound")], "word string, pos string, sense_rank int, lemma_rank int, lemma string")
    res = augment.AugmentResources(lexicon, thesaurus, None)
    rows = spark.createDataFrame([(1, "A big  red dog runs!", "replace_noun"), (2, "A big  red dog runs!", "swap_adjectives"), (3, "Dog", "replace_verb")],
                                 "id long, text string, tf string")
    drawn = augment._drawn_tokens(rows, ["id"], "text", res, tuple(augment.TAG_OF_TF), "")
    assert {(r.id, r.tf, tuple(sorted(r["_t"]))) for r in drawn.collect()} == {(1, "replace_noun", (3,)), (2, "swap_adjectives", (1, 2))}
    new = augment.transformations(res)["replace_noun"](rows, ["id"], "text")
    assert {r.id: r.new_text for r in new.collect()} == {1: "A big  red hound runs!", 2: "A red  big dog runs!", 3: None}
