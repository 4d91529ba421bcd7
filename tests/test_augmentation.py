"""Augmentation: the mean-field plan's draw rates, and each transformation checked
against a direct reconstruction from the input text and side tables."""

import math
import os
from collections import Counter

import regex
from pyspark.sql import functions as F

from weaklabel.operators import augment
from weaklabel.plans import augmentation, text
from weaklabel.sources.tables import read_table

WORD = regex.compile(r"[^\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]+")
TOKEN = regex.compile(r"[\p{L}\p{N}_']+|[^\p{L}\p{N}_'\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]")


def test_mean_field_plan_rates_and_repeatability(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = augmentation.mean_field_policy_plan(spark, d).collect()
    n = len(rows)
    ids = {r.comment_id for r in read_table(spark, d, "comments").select("comment_id").collect()}
    assert n == 4 * len(ids)
    shares = Counter(r.tf for r in rows)
    for name, p in zip(augment.SPAM_TFS, augment.MEAN_FIELD_P):
        assert abs(shares[name] / n - p) <= 4 * math.sqrt(p * (1 - p) / n)
    again = augmentation.mean_field_policy_plan(spark, d).collect()
    assert sorted(rows) == sorted(again)


def test_swap_adjectives_swaps_two_tagged_adjectives(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    tags = {r.word: r.pos for r in read_table(spark, d, "lexicon").collect()}
    changed = [r for r in augmentation.tf_swap_adjectives(spark, d).collect() if r.new_text is not None]
    assert changed
    for r in changed:
        old, new = TOKEN.findall(r.text), TOKEN.findall(r.new_text)
        assert TOKEN.split(r.text) == TOKEN.split(r.new_text)
        diff = [i for i, (a, b) in enumerate(zip(old, new)) if a != b]
        assert len(old) == len(new) and len(diff) in (0, 2)
        if diff:
            i, j = diff
            assert (new[i], new[j]) == (old[j], old[i])
            assert tags.get(old[i].lower()) == "ADJ" and tags.get(old[j].lower()) == "ADJ"


def test_change_person_replaces_every_occurrence(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    names = [r.name for r in read_table(spark, d, "person_names").collect()]
    changed = [r for r in augmentation.tf_change_person(spark, d).collect() if r.new_text is not None]
    assert changed
    for r in changed:
        assert any(m in r.text and r.text.replace(m, n) == r.new_text for m in names for n in names)


def test_replace_word_uses_smallest_synonym(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    syn = {}
    for r in read_table(spark, d, "thesaurus").collect():
        syn.setdefault(r.word, set()).add(r.lemma.replace("_", " ").lower())
    changed = [r for r in augmentation.tf_replace_word(spark, d).collect() if r.new_text is not None]
    assert changed
    for r in changed:
        words = WORD.findall(r.text.lower())
        options = [" ".join(words[:i] + [min(syn[w] - {w})] + words[i + 1:])
                   for i, w in enumerate(words) if syn.get(w, set()) - {w}]
        assert r.new_text in options


def test_policy_keeps_originals_and_changed_copies(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = augmentation.spam_augmentation_job(spark, d).collect()
    originals = {r.comment_id: r.text for r in out if r.copy_idx == 0}
    copies = [r for r in out if r.copy_idx > 0]
    assert originals and copies
    assert {r.comment_id for r in copies} <= set(originals)
    assert all(r.copy_idx in (1, 2) for r in copies)
    assert len({(r.comment_id, r.copy_idx) for r in copies}) == len(copies)


def test_replacements_put_in_the_primary_synonym_of_one_tagged_token(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    tags = {r.word: r.pos for r in read_table(spark, d, "lexicon").collect()}
    synonyms = {(r.word, r.pos): r.synonym for r in text.primary_synonym(spark, d).collect() if r.synonym}
    rows = augmentation.tf_replace_pos(spark, d).collect()
    changed = [r for r in rows if r.new_text is not None]
    assert len({r.tf for r in changed}) == 3 and len(rows) == 3 * len({r.comment_id for r in rows})
    for r in changed:
        tag = augment.TAG_OF_TF[r.tf]
        assert r.new_text in {r.text[: m.start()] + synonyms[m[0].lower(), tag] + r.text[m.end() :]
                              for m in TOKEN.finditer(r.text) if tags.get(m[0].lower()) == tag and (m[0].lower(), tag) in synonyms}


def test_previews_show_the_first_changed_comment_of_each_transformation(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    shown = {r.tf: (r.comment_id, r.before, r.after) for r in augmentation.preview_tfs(spark, d).collect()}
    assert set(shown) == {"change_person", "replace_word", *augment.TAG_OF_TF}
    for name, query in {"change_person": augmentation.tf_change_person, "swap_adjectives": augmentation.tf_swap_adjectives}.items():
        assert shown[name] == min((r.comment_id, r.text, r.new_text) for r in query(spark, d).collect() if r.new_text is not None)


def test_sizes_count_originals_and_copies(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    sizes = {r.stage: r.n for r in augmentation.dataset_sizes_after_augmentation(spark, d).collect()}
    assert sizes["original"] == augmentation.training_comments(spark, d).count()
    assert sizes["original"] < sizes["augmented"] <= 3 * sizes["original"]


def test_rows_stay_in_their_partition_while_their_words_are_replaced(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    res = augmentation.augment_resources(spark, d)
    comments = read_table(spark, d, "comments").select("comment_id", "text").where("text IS NOT NULL").dropDuplicates(["comment_id"])
    rows = comments.repartition(5).select("*", F.lit("replace_noun").alias("tf"), F.spark_partition_id().alias("home")).localCheckpoint()
    for name in ("replace_noun", "replace_word"):
        out = augment.transformations(res)[name](rows, ["comment_id"], "text").select("*", F.spark_partition_id().alias("now")).collect()
        assert len(out) == rows.count() and any(r.new_text for r in out)
        assert all(r.home == r.now for r in out)


def test_tokens_are_found_in_every_row_of_a_batch(spark):
    lexicon = spark.createDataFrame([("dog", "NOUN"), ("dog", "VERB"), ("red", "ADJ")], "word string, pos string")
    thesaurus = spark.createDataFrame([("dog", "NOUN", 1, 1, "hound")], "word string, pos string, sense_rank int, lemma_rank int, lemma string")
    texts = ["", "a Dog", None, "red", "dog", "no", "the red, red dog"]
    rows = spark.createDataFrame([(i, t, "replace_noun") for i, t in enumerate(texts)], "id long, text string, tf string").coalesce(1)
    new = augment.transformations(augment.AugmentResources(lexicon, thesaurus, None))["replace_noun"](rows, ["id"], "text")
    assert [r.new_text for r in new.orderBy("id").collect()] == [None, "a hound", None, None, "hound", None, "the red, red hound"]
