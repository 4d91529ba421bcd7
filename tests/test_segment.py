"""Dictionary segmentation on small lines: longest words first, and very long runs."""

from pyspark.sql import functions as F

from weaklabel.operators.segment import _longest_matches, segment_text

WORDS = ["免费", "发票", "免费发票", "会议"]


def _tokens(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "id long, text string")
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    out = {}
    for r in segment_text(df, "id", "text", words).orderBy("id", "pos").collect():
        out.setdefault(r.id, []).append(r.token)
    return out


def test_longest_word_at_each_position(spark):
    got = _tokens(spark, ["免费发票的会议", "a免费 b1,会", "", None, "𠀀会议𠀀"])
    assert got == {0: ["免费发票", "的", "会议"], 1: ["a", "免费", "b1,", "会"], 4: ["𠀀", "会议", "𠀀"]}


def test_very_long_run(spark):
    df = spark.range(1).select("id", F.repeat(F.lit("免费发票的会议"), 30_000).alias("text"))
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    got = segment_text(df, "id", "text", words).groupBy("token").count().collect()
    assert {r["token"]: r["count"] for r in got} == {"免费发票": 30_000, "的": 30_000, "会议": 30_000}


def test_runs_reach_the_walk_as_plain_arrays(spark):
    df = spark.createDataFrame([(1, "免费发票的会议")], "id long, text string")
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    found = _longest_matches(df.select("id", F.lit(0).alias("cidx"), F.col("text").alias("chunk")), "id", words)
    assert dict(found.select(F.inline("found")).collect()) == {0: 4, 2: 2, 5: 2}
