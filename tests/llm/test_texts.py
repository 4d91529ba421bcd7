"""Text operators against plain Python over small rows, odd ones included."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from weaklabel.llm import decontaminate, language, mixing, repeats, simhash

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[:90])
TEXTS = [
    (1, LONG), (2, LONG), (3, LONG + " end"), (4, "Fresh start. " + LONG[40:330] + " tail " + " ".join(WORDS[200:260])),
    (5, None), (6, ""), (7, " \t\n"), (8, "one two"), (9, "ab" * 300), (10, "é" * 250 + "x"), (11, "y" + "é" * 250),
    (12, " ".join(WORDS[100:200])), (12, " ".join(WORDS[100:200])), (13, "...!?"), (14, " ".join(WORDS[210:250]).upper()),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "n", 0) for i, t in TEXTS], "doc_id long, text string, kept string, n_words int").repartition(3)


def test_benchmark_words(spark, documents):
    items = [(1, "W210, w211 w212; " + " ".join(WORDS[213:230])), (2, "one TWO"), (3, None), (None, "w100 w101"), (4, "?!"), (1, "w5 w6")]
    found = decontaminate.mark_benchmark_words(
        documents.select("doc_id", "text"), spark.createDataFrame(items, "item_id long, text string")).collect()
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = lambda t: re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(str(i) if i else None, w[k : k + 10]) for i, t in items if (w := words(t)) for k in range(max(1, len(w) - 9))]
    expected = []
    for doc, text in TEXTS:
        own, hit, names = words(text), set(), set()
        for name, w in windows:
            for k in range(len(own) - len(w) + 1):
                if own[k : k + len(w)] == w:
                    hit |= set(range(k, k + len(w)))
                    names |= {name} - {None}
        expected.append((doc, len(own), sorted(hit), sorted(names)))
    assert sorted((r[0], r.n_words, r.hit_words, r["items"]) for r in found) == sorted(expected)
    kept = decontaminate.without_benchmark_documents(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _, hit, _ in expected if not hit)


def test_benchmark_words_are_cut(spark):
    docs = spark.createDataFrame([("Keep. One, TWO three! more",), (None,)], "text string")
    cut = decontaminate.without_benchmark_words(docs, spark.createDataFrame([(1, "one two three")], "item_id long, text string"))
    assert {r.text for r in cut.collect()} == {"Keep. ! more", None}


def test_fingerprints_and_components(spark, documents):
    def fingerprint(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", words)
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        codes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))

    code = {i: fingerprint(t) for i, t in TEXTS}
    component = {i: i for i in code}
    for _ in code:
        for a in code:
            component[a] = min(component[b] for b in code if (code[a] ^ code[b]).bit_count() <= 3)
    rows = simhash.near_duplicates(documents).select("doc_id", simhash.fingerprint_hex(F.col("fingerprint")), "component_id").collect()
    assert sorted(map(tuple, rows)) == sorted((i, f"{code[i]:016x}", component[i]) for i, _ in TEXTS)
    kept = simhash.one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))


def test_different_texts_of_one_id_are_kept(spark):
    rows = [(1, "a b c d e"), (1, "v w x y z"), (1, "v w x y z"), (2, "a b c d e"), (None, "k l m n o"), (None, "p q r s t")]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [rows[0], *rows[4:], rows[1]]


def test_large_groups_are_compared_in_cells(spark, monkeypatch):
    codes = [0, 1, 3, 7, 0xFF00, 0xFF01, 1 << 63, (1 << 63) | 6]
    frame = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c,) for c in codes], "fingerprint long")
    monkeypatch.setattr(simhash, "in_cells", lambda rows, key, item: simhash_cells(rows, key, item, 2))
    from weaklabel.llm.groups import in_cells as simhash_cells
    links = {frozenset((r.a % 2**64, r.b % 2**64)) for r in simhash.close_fingerprints(frame).collect()}
    assert all((min(p) ^ max(p)).bit_count() <= 9 for p in links)
    groups = {c: c for c in codes}
    for _ in codes:
        for a, b in map(tuple, links):
            groups[a] = groups[b] = min(groups[a], groups[b])
    assert len(set(groups.values())) == 2


def test_repeated_strings(documents):
    data = [(t or "").encode() for _, t in TEXTS]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    expected = []
    for (doc, _), d in zip(TEXTS, data):
        gone = [any(seen[d[i : i + 200]] > 1 for i in range(max(0, p - 199), min(p, len(d) - 200) + 1)) for p in range(len(d))]
        rest = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected.append((doc, len(d), sum(gone), spans, rest))
    rows = repeats.without_repeats(documents.select("doc_id", "text")).collect()
    assert sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in rows) == sorted(expected)
    cut = repeats.with_repeats_cut(documents)
    assert cut.columns == documents.columns
    texts = defaultdict(set)
    for r in cut.collect():
        texts[r.doc_id].add(r.text)
    assert texts[5] == {None} and texts[1] == {""} and texts[8] == {"one two"}


def test_runs_are_merged_in_order():
    runs = [sorted(hashlib.md5(f"{r}{i}".encode()).hexdigest()[: 2 + i % 5].encode() for i in range(50 * r)) for r in range(5)]
    heads = [iter([(repeats._common(a, b), (b,)) for a, b in zip([b"", *run], run)]) for run in runs]
    out = list(repeats.merged(heads))
    assert [item[0] for _, item in out] == sorted(sum(runs, []))
    assert all(n == repeats._common(a[0], b[0]) for (_, a), (n, b) in zip(out, out[1:]))


def test_mix(spark):
    rows = [(i, "a b c " * (i % 7), s) for s in ("x", "y", None, "z", "") for i in range(300)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, copies int").repartition(4)
    targets = {r.mixed_source: r for r in mixing.source_targets(docs).collect()}
    size = {s: sum(3 * (i % 7) for i in range(300)) for s in ("", "x", "y", "z", None)}
    weight = dict(zip(("", "x", "y", "z", None), (3, 1, 2, 3, 1)))
    target, left = {}, 1.5 * sum(size.values())
    while True:  # full sources leave, the others share what is left
        open_weight = sum(w for s, w in weight.items() if s not in target)
        full = [s for s in size if s not in target and left * weight[s] / open_weight > 2 * size[s]]
        if not full:
            break
        target |= {s: 2 * size[s] for s in full}
        left -= sum(2 * size[s] for s in full)
    target |= {s: left * weight[s] / open_weight for s in size if s not in target}
    for s in size:
        assert targets[s].source_size == size[s] and targets[s].target == pytest.approx(target[s])
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    taken = Counter()
    for r in mix.collect():
        taken[r.source] += len(r.text.split())
    assert all(taken[s] == pytest.approx(target[s], rel=0.2) for s in size)
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_language_is_learned(spark):
    words = {"en": "the and thing with", "de": "der und nicht schön", "fr": "le et être avec", "es": "el y señor con"}
    rows = [(i, " ".join((w.split() * 9)[i % 3 : 9 + i % 5]), k) for k, w in words.items() for i in range(40)]
    docs = spark.createDataFrame(rows + [(99, "x", None)], "doc_id long, text string, lang string")
    models = language.train(docs.where("doc_id % 4 > 0"))
    odd = [(200, None, "en"), (201, "", "en"), (202, "12 ?!", "en")]
    out = language.with_language(docs.where("doc_id % 4 = 0").unionByName(spark.createDataFrame(odd, docs.schema)), models).collect()
    assert all(r.lang_pred == r.lang for r in out if r.doc_id < 200)
    assert {(r.lang_pred, r.score) for r in out if r.doc_id >= 200} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in out)
    assert language.with_language(docs.limit(1), language.train(docs.limit(0))).first().lang_pred == "und"


def test_languages_may_be_named_like_anything(spark):
    # An empty code, and one that is also the name of a family of the table.
    words = {"": "zu vor hinter", "romance": "qax wix yox", "fr": "le chat noir est"}
    rows = [(i, f"{words[code]} {i % 9} {words[code][::2]}", code) for i, code in enumerate(list(words) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = language.with_language(docs, language.train(docs.where("doc_id % 5 > 0"))).collect()
    assert all(r.lang_pred == r.lang for r in out)
