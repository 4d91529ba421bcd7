"""User-supplied rules, preprocessors, slices and transformations plug into the
same operators as the built-in ones."""

from pyspark.sql import functions as F

from weaklabel.operators.augment import apply_policy, apply_one_plan
from weaklabel.operators.labeling import LabelingRule, apply_rules, keyword_rule, python_rule, \
    python_votes_rule, register_preprocessor
from weaklabel.operators.slicing import apply_slices

# Made-up comments for the test.
ROWS = [(1, "Check my channel"), (2, "nice SONG"), (3, None), (4, ""), (5, "so many words in this one")]


def _df(spark):
    return spark.createDataFrame(ROWS, "id long, text string")


def test_python_rule_agrees_with_column_rule(spark):
    df = _df(spark)
    col = apply_rules(df, [keyword_rule("my", ["my"], 1)], ["id"]).collect()
    py = apply_rules(df, [python_rule("my", lambda t: "my" in t.lower(), 1)], ["id"]).collect()
    assert sorted((r.id, r.votes) for r in col) == sorted((r.id, r.votes) for r in py)


def test_custom_preprocessor_runs_for_rules(spark):
    register_preprocessor("n_chars", lambda df, keys, res: df.withColumn("_n_chars", F.length("_text")))
    rule = LabelingRule("long", lambda: F.col("_n_chars") > 10, 0, ("n_chars",))
    got = {r.id: r.votes[0] for r in apply_rules(_df(spark), [rule], ["id"]).collect()}
    assert got == {1: 0, 2: -1, 3: -1, 4: -1, 5: 0}


def test_custom_slices(spark):
    slices = {"shouting": lambda t, p: t.rlike("[A-Z]{3,}")}
    got = {r.id: r.shouting for r in apply_slices(_df(spark), ["shouting"], slices=slices).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False, 5: False}


def test_custom_transformation(spark):
    def shout(df, keys, text, salt=""):
        return df.withColumn("new_text", F.when(F.col(text) != "", F.upper(F.col(text))))

    df = _df(spark).where(F.col("text").isNotNull())
    plan = apply_one_plan(df, "id", "shout", 1)
    out = apply_policy(df, "id", "text", plan, {"shout": shout}).collect()
    copies = {r.id: r.text for r in out if r.copy_idx == 1}
    assert copies == {1: "CHECK MY CHANNEL", 2: "NICE SONG", 5: "SO MANY WORDS IN THIS ONE"}


def test_python_rule_with_several_votes_columns_and_side_data(spark):
    df = _df(spark).withColumn("author", F.when(F.col("id") > 2, "ann").otherwise("bob"))

    def known(text, author, spammers):
        return None if text is None else 1 if author in spammers else 0 if text else -1

    rule = python_votes_rule("known", known, columns=("_text", "author"), spammers={"bob"})
    out = apply_rules(df, [rule], ["id"])
    assert out.columns == ["id", "text", "author", "votes"]
    assert {r.id: r.votes[0] for r in out.collect()} == {1: 1, 2: 1, 3: -1, 4: -1, 5: 0}


def test_preprocessor_after_another_reads_its_columns(spark):
    register_preprocessor("twice", lambda df, keys, res: df.withColumn("_twice", F.col("_n_words") * 2), after=("n_words",))
    rule = LabelingRule("many", lambda: F.col("_twice") > 5, 1, ("twice",))
    out = apply_rules(_df(spark), [rule], ["id"])
    assert out.columns == ["id", "text", "votes"]
    assert {r.id: r.votes[0] for r in out.collect()} == {1: 1, 2: -1, 3: -1, 4: -1, 5: 1}
