"""Texts of over a million bytes, which the operators handle alone, against plain Python."""

import random
import re

import xxhash

from weaklabel.llm import decontaminate, repeats, simhash

LEAK = " ".join(f"leak{i}" for i in range(12))


def words(n, seed):
    draw = random.Random(seed)
    return [f"w{draw.randrange(10**7)}" for _ in range(n)]


def test_long_texts_are_searched_whole(spark):
    own, shared = words(150_000, 1), " ".join(words(40, 2))
    long = " ".join([*own[:140_000], LEAK, shared, *own[140_000:]])
    assert len(long) > 1 << 20
    rows = [(1, long), (2, "short one"), (3, "start " + shared + " end"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    marked = {r.doc_id: r for r in decontaminate.mark_benchmark_words(docs, spark.createDataFrame([(7, LEAK)], "item_id long, text string")).collect()}
    assert (marked[1].n_words, marked[1].hit_words, marked[1]["items"]) == (150_052, list(range(140_000, 140_012)), ["7"])
    assert marked[2].hit_words == marked[3].hit_words == marked[4].hit_words == []

    bits = [0] * 64
    tokens = re.findall(r"[^\x20\x09-\x0D]+", long)
    for i in range(len(tokens) - 2):
        code = xxhash.xxh64_intdigest(" ".join(tokens[i : i + 3]), 42)
        for b in range(64):
            bits[b] += code >> b & 1
    want = sum(1 << b for b in range(64) if 2 * bits[b] > len(tokens) - 2)
    found = {r.doc_id: r.fingerprint for r in simhash.with_fingerprint(docs, shingle_words=3).collect()}
    assert found[1] % 2**64 == want

    kept = {r.doc_id: r.text for r in repeats.with_repeats_cut(docs).collect()}
    assert len(shared) > 200 and kept[2] == "short one" and kept[4] is None
    assert kept[1] == long.replace(f" {shared} ", "") and kept[3] == "startend"
