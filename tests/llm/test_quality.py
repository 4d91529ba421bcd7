"""Quality classifier: held-out accuracy on made-up texts, the estimated share of good texts, odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from weaklabel.llm import quality


def texts(n, share, seed):
    """(id, text, good): plain sentences, and bad ones of shouting, symbols or repeated words."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeiounrst") for _ in range(draw.randint(2, 8)))
    out = []
    for i in range(n):
        words, kind = [word() for _ in range(draw.randint(20, 80))], draw.randint(0, 2)
        good = draw.random() < share
        if not good:
            words = [[w.upper() + "!!" for w in words], [w + draw.choice(["$$", "##", " |"]) for w in words], [w for w in words for _ in range(5)]][kind]
        out.append((i, " ".join(words).capitalize() + ".", int(good)))
    return out


def test_learns_from_good_and_unlabelled_texts(spark, monkeypatch):
    rows = texts(3000, 0.7, 1)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (-1, "")], "doc_id long, text string").repartition(4)
    trusted = spark.createDataFrame([(i, 1) for i, _, good in rows if good and i % 3 == 0], "doc_id long, quality int")
    weights = quality.train(docs, trusted)
    scored = quality.with_quality(docs.withColumnRenamed("doc_id", "Score_"), weights).collect()
    good = {i: g for i, _, g in rows}
    right = [(r.score >= 0.5) == good[r[0]] for r in scored if r[0] in good]
    assert len(scored) == 3002 and np.mean(right) > 0.97
    assert all(0 <= r.score <= 1 for r in scored)


@pytest.mark.parametrize("share", [0.4, 0.9])
def test_share_of_good_texts(share):
    describe = lambda rows: quality.features(pa.array([t for _, t, _ in rows]))
    good = describe([r for r in texts(1600, 1, 2)])
    assert abs(quality.good_share(good, describe(texts(3000, share, 3))) - share) < 0.06


def test_features_do_not_depend_on_the_batch():
    column = ["One one two", None, "", " x", "a\tb ", "é" * 10, "Long text. " * 120_000, "end end"]
    together = quality.features(pa.array(column))
    assert np.allclose(together, np.concatenate([quality.features(pa.array([t], pa.string())) for t in column]))
    assert together[1:3].sum() == 0 and together[7, -3] == 0.5


def test_nothing_trusted(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert quality.train(docs, docs.limit(0)) is None
    assert quality.with_quality(docs, None).first().score == 0.5
