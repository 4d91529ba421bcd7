"""Nested relationship annotations: parsing with quarantine, flattening and decoding.

An annotation is a JSON array of relationships
``{"predicate": int, "subject": {"category": int, "bbox": [int]}, "object": {...}}``.
Parsing is one projection (``from_json`` with a fixed schema); a row is good
only when every element carries every field with integer values, so bad rows
are found without a second pass over the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ENTITY = "struct<category:int,bbox:array<int>>"
RELATIONSHIPS_SCHEMA = f"array<struct<predicate:int,subject:{ENTITY},object:{ENTITY}>>"

# Predicates kept by the relationship load, and the class each maps to (others are 2).
SEMANTIC_PREDICATES = ["carry", "cover", "fly", "look", "lying on", "park on", "sit on", "stand on", "ride"]
PREDICATE_CLASSES = {"ride": 0, "carry": 1}
OTHER_CLASS = 2


def _entity_ok(e: Column) -> Column:
    return (e.isNotNull() & e["category"].isNotNull() & e["bbox"].isNotNull()
            & F.forall(e["bbox"], lambda b: b.isNotNull()))


def _element_ok(r: Column) -> Column:
    return r.isNotNull() & r["predicate"].isNotNull() & _entity_ok(r["subject"]) & _entity_ok(r["object"])


def fault_of(relationships: Column) -> Column:
    """Why parsed relationships are faulty, NULL if they are sound; an empty array is."""
    return F.when(relationships.isNull(), F.lit("annotation is not valid JSON")).when(
        ~F.forall(relationships, _element_ok), F.lit("a relationship lacks an integer field"))


def parse_relationships(df: DataFrame, json_col: str = "annotation_json") -> tuple[DataFrame, DataFrame]:
    """``(relationships, quarantine)``.

    relationships: the other columns of ``df`` plus ``rel_idx, predicate_id,
    subject_id, object_id, subject_bbox, object_bbox``, one row per element in
    array order (repeats kept; an empty array gives none).  quarantine: the bad
    rows whole, with ``reason``.
    """
    raw = F.col(json_col)
    # As the only element of an outer array, so that text after the annotation is an error too.
    outer = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), f"array<{RELATIONSHIPS_SCHEMA}>")
    parsed = F.when(F.size(outer) == 1, outer[0])
    reason = (
        F.when(raw.isNull(), F.lit("annotation is NULL"))
        .when(~raw.rlike(r"^\s*\["), F.lit("annotation is not a JSON array"))
        .otherwise(fault_of(parsed))
    )
    checked = df.withColumn("_rels", parsed).withColumn("_reason", reason)
    others = [c for c in df.columns if c != json_col]
    good = checked.where(F.col("_reason").isNull()).select(
        *others, F.posexplode("_rels").alias("rel_idx", "_r"))
    rels = good.select(
        *others, F.col("rel_idx").cast("int"),
        F.col("_r.predicate").alias("predicate_id"), F.col("_r.subject.category").alias("subject_id"),
        F.col("_r.object.category").alias("object_id"), F.col("_r.subject.bbox").alias("subject_bbox"),
        F.col("_r.object.bbox").alias("object_bbox"))
    quarantine = checked.where(F.col("_reason").isNotNull()).select(*df.columns, F.col("_reason").alias("reason"))
    return rels, quarantine


def name_lookup(names: DataFrame, kind: str, id_col: str, name_col: str) -> DataFrame:
    """``id_col, name_col`` for one kind of a (kind, position, name) list; copies removed."""
    return names.where(F.col("kind") == kind).select(
        F.col("position").alias(id_col), F.col("name").alias(name_col)).distinct()


def decode_ids(rels: DataFrame, names: DataFrame) -> DataFrame:
    """Adds ``subject_category, object_category, predicate`` names by position.

    The name lists are fixed-size side tables, broadcast after a size check."""
    subj = name_lookup(names, "object", "subject_id", "subject_category")
    obj = name_lookup(names, "object", "object_id", "object_category")
    pred = name_lookup(names, "predicate", "predicate_id", "predicate")
    return rels.join(subj, "subject_id", "left").join(obj, "object_id", "left").join(pred, "predicate_id", "left")


def encode_label(predicate: Column) -> Column:
    out = F.lit(OTHER_CLASS)
    for name, cls in PREDICATE_CLASSES.items():
        out = F.when(predicate == name, F.lit(cls)).otherwise(out)
    return out.cast("int")


def image_inventory(images: DataFrame, files: DataFrame, train: str, test: str) -> DataFrame:
    """``image_name, n_train, n_test, size_bytes, near_name``: annotated images matched with the files there are.

    ``images`` has ``image_name, source_file, relationships``, ``files`` has ``file_name, size_bytes``.  ``n_train`` and ``n_test``
    count relationships in the sources ``train`` and ``test``, and are NULL for an image not annotated there.  ``near_name``
    helps with a name that lacks file or annotation: the smallest other name that equals it but for case."""
    n = F.size("relationships").cast("bigint")
    both = images.select("image_name", *[F.when(F.col("source_file") == source, n).alias(c) for source, c in ((train, "n_train"), (test, "n_test"))]).unionByName(
        files.select(F.col("file_name").alias("image_name"), F.col("size_bytes")), allowMissingColumns=True)
    names = both.groupBy("image_name").agg(F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test"), F.max("size_bytes").alias("size_bytes"))
    alike = Window.partitionBy(F.lower("image_name")).orderBy("image_name")
    first, second = F.first("image_name").over(alike), F.lead("image_name").over(alike)
    lacks = F.col("size_bytes").isNull() | F.col("n_train").isNull() & F.col("n_test").isNull()
    return names.withColumn("near_name", F.when(first == F.col("image_name"), second).otherwise(first)).withColumn(
        "near_name", F.when(lacks, F.col("near_name")))


def triple_counts(rels: DataFrame, names: DataFrame, train: str, test: str) -> DataFrame:
    """``subject_category, predicate, object_category, n_train, n_test``: how often each triple of names with one of the
    semantic predicates occurs in the sources ``train`` and ``test``.  Ids without a name are NULL."""
    decoded = decode_ids(rels, names).where(F.col("predicate").isin(SEMANTIC_PREDICATES))
    return decoded.groupBy("subject_category", "predicate", "object_category").agg(
        *[F.count_if(F.col("source_file") == source).alias(c) for source, c in ((train, "n_train"), (test, "n_test"))])
