"""Property tests for queries whose exact rows are left open (random draws) or whose
logic is easiest to state as a brute-force loop over the collected input."""

import os

import regex

from weaklabel.operators.features import dense_index
from weaklabel.plans import features, text, vrd
from weaklabel.sources.tables import read_table


def _dir(root, sf):
    return os.path.join(root, sf)


def test_sample_n_is_exact_distinct_and_repeatable(spark, data_root):
    d = _dir(data_root, "odd")
    a = features.sample_n(spark, d, n=25, seed=7).collect()
    b = features.sample_n(spark, d, n=25, seed=7).collect()
    assert sorted(a) == sorted(b)
    ids = [r.comment_id for r in a]
    assert len(ids) == len(set(ids)) == 25
    raw = {tuple(r) for r in read_table(spark, d, "comments").collect()}
    assert all(tuple(r) in raw for r in a)
    everything = features.sample_n(spark, d, n=10**9).count()
    assert everything == read_table(spark, d, "comments").select("comment_id").distinct().count()


def test_holdout_groups_moves_exactly_n_images(spark, data_root):
    d = _dir(data_root, "odd")
    rows = vrd.holdout_groups(spark, d, n=50).collect()
    names = [r.image_name for r in rows]
    assert len(names) == len(set(names))
    train_names = {r.image_name for r in read_table(spark, d, "image_relations").collect()
                   if r.source_file == "vrd_train.json"}
    assert set(names) == train_names
    assert sum(r.split == "valid" for r in rows) == min(50, len(train_names))
    again = vrd.holdout_groups(spark, d, n=50).collect()
    assert sorted(rows) == sorted(again)
    assert sum(r.split == "valid" for r in vrd.holdout_groups(spark, d, n=10**6).collect()) == len(train_names)


def test_relationship_table_splits_and_labels(spark, data_root, tmp_path):
    d = _dir(data_root, "odd")
    rows = vrd.vrd_relationship_load_job(spark, d, out_dir=str(tmp_path)).collect()
    allowed = {"carry", "cover", "fly", "look", "lying on", "park on", "sit on", "stand on", "ride"}
    assert rows and all(r.predicate in allowed for r in rows)
    for r in rows:
        if r.split == "train":
            assert r.label is None
        else:
            assert r.label == {"ride": 0, "carry": 1}.get(r.predicate, 2)
    by_split = {}
    for r in rows:
        by_split.setdefault(r.split, set()).add(r.source_img)
    assert not (by_split.get("train", set()) & by_split.get("valid", set()))
    test_imgs = {r.image_name for r in read_table(spark, d, "image_relations").collect()
                 if r.source_file == "vrd_test.json"}
    assert by_split.get("test", set()) <= test_imgs
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() > 0


def test_dense_index_is_gap_free_in_binary_order(spark):
    words = ["b", "a", "ä", "B", "", "zz", "a", "😀", "ab"] * 3
    df = spark.createDataFrame([(w,) for w in words], "term string").repartition(5)
    got = dict(dense_index(df, "term").collect())
    expected = sorted(set(words), key=lambda w: w.encode("utf-8"))
    assert got == {w: i for i, w in enumerate(expected)}


def _mentions_brute_force(txt, names):
    spans = []
    for name in names:
        pat = r"(?<![\p{L}\p{N}])" + regex.escape(name) + r"(?![\p{L}\p{N}])"
        spans += [(m.start(), m.end(), name) for m in regex.finditer(pat, txt)]
    kept = []
    for s in sorted(spans, key=lambda x: (-(x[1] - x[0]), x[0], x[2])):
        if all(s[1] <= k[0] or k[1] <= s[0] for k in kept):
            kept.append(s)
    return kept


def test_person_mentions_match_brute_force(spark, data_root):
    for sf in ["sf0.001", "odd"]:
        d = _dir(data_root, sf)
        names = [r.name for r in read_table(spark, d, "person_names").collect()]
        texts = {(r.comment_id, r.text) for r in read_table(spark, d, "comments").collect() if r.text is not None}
        expected = sorted((cid, s, e, n) for cid, t in texts for s, e, n in _mentions_brute_force(t, names))
        got = sorted((r.comment_id, r.start, r.end, r.name) for r in text.person_mentions(spark, d).collect())
        assert got == expected
        assert expected


def test_person_mentions_overlaps_keep_longer(spark):
    # Made-up names and texts for the test.
    names = spark.createDataFrame([(1, "Ann"), (2, "Ann Lee"), (3, "Lee Park"), (4, "Bo")], "name_idx int, name string")
    df = spark.createDataFrame([(1, "Ann Lee Park met Ann and Bo, not Bob or xAnn."), (2, "Lee Park Ann Lee")],
                               "comment_id bigint, text string")
    from weaklabel.operators.lexicon import mention_spans
    got = sorted(tuple(r) for r in mention_spans(df, ["comment_id"], "text", names).collect())
    want = sorted([(cid, s, e, n) for cid, t in [(1, "Ann Lee Park met Ann and Bo, not Bob or xAnn."),
                                                 (2, "Lee Park Ann Lee")]
                   for s, e, n in _mentions_brute_force(t, ["Ann", "Ann Lee", "Lee Park", "Bo"])])
    assert got == want


def test_explicit_histogram_edges(spark, data_root):
    from weaklabel.plans import spam

    d = _dir(data_root, "sf0.001")
    eq = spam.score_histogram(spark, d).collect()
    edges = [-1.0, -0.5, 0.0, 0.5, 1.0]
    ex = spam.score_histogram(spark, d, edges=edges).collect()
    assert {r.bin for r in ex} == {0, 1, 2, 3}
    assert sum(r.n for r in ex) == sum(r.n for r in eq)


def test_mean_distance_option_runs(spark, data_root):
    from weaklabel.plans import distance

    d = _dir(data_root, "sf0.001")
    s = {(r.measure, r.gold, r.pred): r.n for r in distance.comment_distance_classifier_job(spark, d).collect()}
    m = {(r.measure, r.gold, r.pred): r.n for r in
         distance.comment_distance_classifier_job(spark, d, combine="mean").collect()}
    n = distance._one_per_id(distance._labelled_rows(spark, d)).count()
    assert sum(s.values()) == sum(m.values()) == 2 * (n - n * 4 // 5)


def test_distance_classifier_judges_a_fifth_of_any_table(spark, data_root):
    from weaklabel.plans import distance

    d = _dir(data_root, "sf0.01")
    n = distance._one_per_id(distance._labelled_rows(spark, d)).count()
    got = distance.comment_distance_classifier_job(spark, d).collect()
    assert n > 4000 and sum(r.n for r in got) == 2 * (n - n * 4 // 5)


def test_distances_in_blocks_equal_those_of_all_pairs(spark):
    import numpy as np

    from weaklabel.operators import similarity

    random = np.random.default_rng(3)
    rows = [(i, i % 3 % 2, [int(x) for x in random.poisson(0.3, len(similarity.ALPHABET))]) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, gold int, counts array<int>")
    got = similarity.summed_distance_confusion(df.where("id >= 240"), df.where("id < 240"), combine="mean", block_sets=50)
    gold, counts = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    want = {}
    for measure, d in similarity.distances(counts[240:], counts[:240]).items():
        pred = d[:, gold[:240] == 1].mean(1) < d[:, gold[:240] == 0].mean(1)
        for cell in zip([measure] * 60, gold[240:].tolist(), pred.astype(int).tolist()):
            want[cell] = want.get(cell, 0) + 1
    assert {(r.measure, r.gold, r.pred): r.n for r in got.collect()} == want


def test_few_sets_are_left_between_the_bounds_of_their_summed_distances(spark):
    import numpy as np

    from weaklabel.operators import similarity

    draw = np.random.default_rng(4)
    held = [draw.random((n, len(similarity.ALPHABET))) < 0.3 for n in (60, 2000)]
    held[0][0] = False
    (test, train) = ([("".join(c for c, h in zip(similarity.ALPHABET, row) if h), int(i % 5 < 3), int(i % 5 > 2)) for i, row in enumerate(side)] for side in held)
    schema = "chars string, n1 long, n0 long"
    pairs = similarity._shared_pairs(spark.createDataFrame(train, schema))
    found = {r.chars: r for r in similarity._bounded_sums(spark.createDataFrame(test, schema), pairs).collect()}
    sums = similarity.jaccard_distances(*(h.astype(float) for h in held)) @ np.array([r[1:] for r in train])
    for (chars, *_), (spam, ham) in zip(test, sums):
        r = found[chars]
        assert r.low1 - 1e-6 <= spam <= r.high1 + 1e-6 and r.low0 - 1e-6 <= ham <= r.high0 + 1e-6
        assert r.high1 - r.low1 < 0.03 * 1200 and r.high0 - r.low0 < 0.03 * 800
