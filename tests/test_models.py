"""Label model recovery on planted parameters, soft-label expansion and held-out accuracy."""

import os

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from weaklabel.operators import kmeans
from weaklabel.operators.analysis import vote_moments
from weaklabel.operators.labeling import python_rule
from weaklabel.operators.models import soft_label_rows
from weaklabel.operators.voting import fit_label_model, moments_matrix
from weaklabel.operators.similarity import ALPHABET
from weaklabel.plans import augmentation, classifiers, distance, label_model


def test_label_model_recovers_planted_rates():
    rng = np.random.default_rng(0)
    m, k = 8, 2
    mu = np.zeros((m, k, k))
    for j in range(m):
        cov = rng.uniform(0.2, 0.6)
        acc = rng.uniform(0.65, 0.9)
        for y in range(k):
            mu[j, y, y] = cov * acc
            mu[j, 1 - y, y] = cov * (1 - acc)
    prior = np.array([0.5, 0.5])
    O = label_model.planted_rates(mu, prior)
    fitted = fit_label_model(O, [f"r{j}" for j in range(m)], k)
    assert np.abs(fitted.mu - mu).max() < 0.02


def test_vote_moments_feed_the_fit(spark):
    # Made-up votes: three rules that agree with a hidden class most of the time.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(4000):
        y = int(rng.integers(0, 2))
        votes = [(y if rng.random() < 0.8 else 1 - y) if rng.random() < 0.5 else -1 for _ in range(3)]
        rows.append((i, y, votes))
    df = spark.createDataFrame(rows, "id long, y int, votes array<int>")
    names = ["a", "b", "c"]
    O = moments_matrix([tuple(r) for r in vote_moments(df, names).collect()], names)
    model = fit_label_model(O, names)
    for j in range(3):
        acc = model.mu[j, 1, 1] / (model.mu[j, 1, 1] + model.mu[j, 0, 1])
        assert abs(acc - 0.8) < 0.05


def test_soft_label_rows_weights_sum_to_one(spark):
    df = spark.createDataFrame([(1, [0.25, 0.75]), (2, [1.0, 0.0])], "id int, probs array<double>")
    got = sorted((r.id, r.label, r.weight) for r in soft_label_rows(df).collect())
    assert got == [(1, 0.0, 0.25), (1, 1.0, 0.75), (2, 0.0, 1.0)]


def test_weak_classifier_beats_chance_on_held_out_gold(spark, data_root):
    row = classifiers.spam_weak_classifier_job(spark, os.path.join(data_root, "sf0.01")).first()
    assert row.n_test > 100 and row.accuracy > 0.65


@pytest.fixture(scope="module")
def planted_comments(spark, data_root, tmp_path_factory):
    """The small tables with made-up comments, in which rules and gold agree on the class of most."""
    folder = str(tmp_path_factory.mktemp("planted"))
    for name in ("lexicon", "person_names", "thesaurus"):
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    spam, ham = "please subscribe to my channel number {} http://x.test/{}", "great song number {} {}"
    rows = [(i, f"a{i % 7}", None, (spam if i % 2 else ham).format(i % 13, i % 5), "v", i % 2) for i in range(600)]
    spark.createDataFrame(rows, "comment_id long, author string, posted_at timestamp, text string, video string, label int").write.parquet(
        os.path.join(folder, "comments.parquet"))
    return folder


@pytest.mark.parametrize("query", [
    classifiers.logreg_hard, classifiers.spam_weak_classifier_job, classifiers.logreg_soft, classifiers.mlp_classifier,
    classifiers.slice_aware_classifier, classifiers.spam_slice_classifier_job, augmentation.compare_training_sets,
    augmentation.quickstart_label_augment_train_job], ids=lambda q: q.__name__)
def test_classifiers_after_an_observation(spark, planted_comments, query):
    seen = Observation("rows seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    rows = query(spark, planted_comments).collect()
    scores = [r[c] for r in rows for c in ("accuracy", "test_accuracy") if c in r]
    assert rows and min(s for s in scores if s is not None) > 0.9


def test_rules_read_each_comment_once_before_training(spark, planted_comments, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    never = python_rule("never", lambda text: seen.add(1), 0)
    monkeypatch.setattr(augmentation, "QUICKSTART_RULES", [*augmentation.QUICKSTART_RULES, never])
    assert augmentation.quickstart_label_augment_train_job(spark, planted_comments).first().n_labelled > 0
    assert seen.value == 600


def test_clusters_are_as_tight_as_those_of_ten_plain_runs(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    group = {r.comment_id: r.cluster for r in distance.comment_clusters_job(spark, d, k=6).collect()}
    texts = {r.comment_id: r.text for r in distance._one_text_per_id(spark, d).collect()}
    assert set(group) == set(texts) and set(group.values()) == set(range(6))
    x = np.array([[texts[i].count(c) for c in ALPHABET] for i in sorted(texts)], float)
    x /= np.linalg.norm(x, axis=1)[:, None]

    def spread(own):
        means = np.stack([x[own == c].mean(0) if (own == c).any() else np.full(x.shape[1], 9.0) for c in range(6)])
        apart = ((x[:, None] - means) ** 2).sum(2)
        return apart, apart[np.arange(len(x)), own].sum()

    draw, costs = np.random.default_rng(0), []
    for _ in range(10):
        own, last = ((x[:, None] - x[draw.choice(len(x), 6, replace=False)]) ** 2).sum(2).argmin(1), None
        while last is None or (own != last).any():
            last, (apart, cost) = own, spread(own)
            own = apart.argmin(1)
        costs.append(cost)
    own = np.array([group[i] for i in sorted(texts)])
    apart, cost = spread(own)
    assert cost <= 1.05 * min(costs) and np.mean(apart.argmin(1) != own) <= 0.01


def test_clusters_of_all_points_rest_though_they_start_from_a_part(spark):
    draw = np.random.default_rng(5)
    x = np.abs(draw.normal(size=(3000, 6)) + 3 * np.eye(6)[draw.integers(0, 4, 3000)])
    x /= np.linalg.norm(x, axis=1)[:, None]
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, features array<float>")
    own = np.array([r.cluster for r in kmeans.clusters(points, 4, start_points=300).orderBy("id").collect()])
    means = np.stack([x[own == c].mean(axis=0) for c in range(4)])
    assert np.mean(((x[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) != own) < 0.001
