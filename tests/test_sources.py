"""Raw-file sources: each reader round-trips the tables written out in its format,
and the row operators keep exact sizes."""

import hashlib
import json
import math
import os

from pyspark.sql import functions as F

from weaklabel.operators.sampling import drop_abstained, split_by_range, split_fraction
from weaklabel.plans.features import cleaned_comment_rows
from weaklabel.operators.annotations import image_inventory
from weaklabel.sources import files
from weaklabel.sources.keyed_json import read_keyed_json
from weaklabel.sources.tables import read_table


def test_comment_csv_round_trip(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    rows = cleaned_comment_rows(spark, d)
    files.write_csv(rows, str(tmp_path / "csv"))
    back = files.read_comments_csv(spark, str(tmp_path / "csv"))
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, back.collect()), key=key) == sorted(map(tuple, rows.collect()), key=key)


def test_labeled_lines_keep_every_line(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    mail = read_table(spark, d, "mail_lines").collect()
    paths = {}
    for name, label in [("ham_mail.utf8", 1), ("spam_mail.utf8", 0)]:
        lines = [r.text for r in sorted((r for r in mail if r.source_file == name), key=lambda r: r.line_no)]
        p = tmp_path / name
        p.write_text("\n".join(lines) + "\n", encoding="utf-8")
        paths[str(p)] = label
    got = files.read_labeled_lines(spark, paths).collect()
    assert len({r.doc_key for r in got}) == len(got)
    assert sorted((r.source_file, r.text) for r in got) == sorted((r.source_file, r.text) for r in mail)


def test_keyed_json_and_name_list_round_trip(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    rel = read_table(spark, d, "image_relations").where(F.col("annotation_json").isNotNull()).collect()
    by_file = {}
    for r in rel:
        try:
            value = json.loads(r.annotation_json)
        except ValueError:
            continue  # a truncated annotation cannot sit inside a well-formed file
        by_file.setdefault(r.source_file, {})[r.image_name] = value
    for name, obj in by_file.items():
        (tmp_path / name).write_text(json.dumps(obj), encoding="utf-8")
    got = read_keyed_json(spark, [str(tmp_path / n) for n in by_file]).collect()
    assert {(r.image_name, r.source_file): json.loads(r.annotation_json) for r in got} == \
        {(k, f): v for f, o in by_file.items() for k, v in o.items()}
    names = ["person", "sky", "dog"]
    (tmp_path / "objects.json").write_text(json.dumps(names), encoding="utf-8")
    got = files.read_json_dictionary(spark, str(tmp_path / "objects.json"), "object").collect()
    assert [(r.position, r.name) for r in sorted(got, key=lambda r: r.position)] == list(enumerate(names))


def test_list_file_keys(spark, tmp_path):
    folder = tmp_path / "images"
    folder.mkdir()
    for i, size in enumerate([3, 0, 10]):
        (folder / f"img{i}.jpg").write_bytes(b"x" * size)
    (folder / "a b%20ü.jpg").write_bytes(b"")
    got = sorted(tuple(r) for r in files.list_file_keys(spark, str(folder)).collect())
    assert got == [("a b%20ü.jpg", 0), ("img0.jpg", 3), ("img1.jpg", 0), ("img2.jpg", 10)]


def test_split_fraction_and_range(spark):
    df = spark.range(0, 95).withColumnRenamed("id", "k")
    s = split_fraction(df, "k", 0.1).collect()
    assert len(s) == 95 and sum(r.split == "test" for r in s) == math.ceil(9.5)
    r = split_by_range(df, "k", (1, 10), (11, 40)).collect()
    assert sorted((x.k, x.row_no, x.split) for x in r) == \
        [(i, i + 1, "test" if i < 10 else "train") for i in range(40)]
    p = spark.createDataFrame([(1, -1), (2, 0), (3, 1)], "id int, pred int")
    assert sorted(x.id for x in drop_abstained(p).collect()) == [2, 3]


def test_cutting_and_reordering_files_changes_no_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "COPIES", 3)
    lines = ["one", "", "two ", "one", "\tthree", "one"] + ["common"] * 10
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "mail").write_bytes("\n".join(lines).encode() + b"\n")
    (tmp_path / "b" / "mail").mkdir(parents=True)
    (tmp_path / "b" / "mail" / "1").write_bytes("\r\n".join(lines[:4:-1]).encode() + b"\r\n")
    (tmp_path / "b" / "mail" / "2").write_bytes("\r".join(lines[:5]).encode())
    whole, cut = (sorted(map(tuple, files.read_labeled_lines(spark, {str(tmp_path / f / "mail"): 1}).collect())) for f in "ab")
    assert whole == cut and sorted(r[3] for r in whole) == sorted(lines)
    assert sorted(r[2] for r in whole if r[3] == "common") == list(range(1, 11))
    assert {r[0] for r in whole if r[3] == "two "} == {hashlib.md5(b"mail:1:two ").hexdigest()}


def test_keyed_json_is_cut_between_entries_wherever_a_block_begins(spark, tmp_path):
    tricky = {
        'a "quoted\\" name': [], "b": [{"x": "}, \\\"c\": ["}, [1, [2]]], "": {"in": {"ner": ","}}, "back\\\\": "\\\\\\\\", "é,{": None,
        "long": ["y" * 90, '\\"' * 40], "end": 5,
    }
    (tmp_path / "tricky.json").write_text(" " + json.dumps(tricky, ensure_ascii=False, indent=1) + "\n", encoding="utf-8")
    (tmp_path / "dense.json").write_text(json.dumps(tricky, separators=(",", ":")))
    (tmp_path / "none.json").write_text(" { } ")
    want = sorted((k, f, json.dumps(v)) for k, v in tricky.items() for f in ("dense.json", "tricky.json"))
    for size in (7, 64, 100_000):
        rows = read_keyed_json(spark, [str(tmp_path / n) for n in ("tricky.json", "dense.json", "none.json")], block_bytes=size).collect()
        assert sorted((r.image_name, r.source_file, json.dumps(json.loads(r.annotation_json))) for r in rows) == want


def test_a_cut_off_file_keeps_its_whole_entries(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"a": [1], "b": [2], "c": [3, "d')
    rows = read_keyed_json(spark, str(tmp_path / "cut.json"), block_bytes=5).collect()
    assert sorted((r.image_name, r.annotation_json) for r in rows) == [("a", "[1]"), ("b", "[2]"), ("c", '[3, "d')]


def test_annotation_lines_and_inventory(spark, tmp_path):
    # Made-up lines, some deliberately broken.
    one = '{"predicate":1,"subject":{"category":3,"bbox":[1,2,3,4]},"object":{"category":2,"bbox":[1,2,3,4]}}'
    line = lambda name, rels: f'{{"image_name": "{name}", "relationships": {rels}}}'
    good = [line("a.jpg", f"[{one}, {one}]"), line("b.jpg", "[]"), line("C.jpg", f" [{one}] ")]
    bad = [line("d.jpg", "null"), line("e.jpg", f"[{one}"), line("f.jpg", "[]") + "}", "", "[]", '{"relationships": []}', line("a.jpg", '[{"predicate": 1}]')]
    (tmp_path / "lines").write_text("\n".join(good + bad) + "\n")
    images, quarantine = files.read_annotation_lines(spark, {"train": str(tmp_path / "lines")})
    assert sorted(r.line for r in quarantine.collect()) == sorted(bad)
    listing = spark.createDataFrame([("a.jpg", 5), ("c.jpg", 0), ("c.JPG", 1), ("d.jpg", 2)], "file_name string, size_bytes long")
    assert sorted(map(tuple, image_inventory(images, listing, "train", "test").collect())) == [
        ("C.jpg", 1, None, None, "c.JPG"), ("a.jpg", 2, None, 5, None), ("b.jpg", 0, None, None, None),
        ("c.JPG", None, None, 1, "C.jpg"), ("c.jpg", None, None, 0, "C.jpg"), ("d.jpg", None, None, 2, None)]
