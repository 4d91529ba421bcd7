"""Image relationship annotations: parse with quarantine, restrict to present files,
hold out validation images and build the labelled relationship table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weaklabel.operators.annotations import SEMANTIC_PREDICATES, decode_ids, encode_label, parse_relationships, triple_counts
from weaklabel.operators.annotations import image_inventory as inventory_of
from weaklabel.operators.sampling import holdout_groups as holdout_of
from weaklabel.session import checkpointed, run_folder
from weaklabel.sources.files import read_annotation_lines
from weaklabel.sources.keyed_json import read_keyed_json
from weaklabel.sources.tables import read_table

TRAIN_FILE, TEST_FILE = "vrd_train.json", "vrd_test.json"
VALID_IMAGES = 1000
HOLDOUT_SEED = 123


def parsed_relationships(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_relationships(read_table(spark, data_dir, "image_relations"))


def parse_annotations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per relationship of every well-formed annotation; bad rows are
    written whole, with a reason, to a quarantine table."""
    rels, quarantine = parsed_relationships(spark, data_dir)
    out = out_dir or run_folder(spark, "parse_annotations")
    quarantine.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    return rels.select("image_name", "source_file", "rel_idx", "predicate_id", "subject_id", "object_id",
                       "subject_bbox", "object_bbox")


def restrict_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationships of annotated images whose file is present (exact, case-sensitive name)."""
    rels, _ = parsed_relationships(spark, data_dir)
    files = read_table(spark, data_dir, "image_files").select(F.col("file_name").alias("image_name"))
    return rels.join(files, "image_name", "left_semi").select("image_name", "source_file", "rel_idx", "predicate_id")


def holdout_groups(spark: SparkSession, data_dir: str, n: int = VALID_IMAGES, seed: int = HOLDOUT_SEED) -> DataFrame:
    """``image_name, split``: exactly min(n, count) train-file images move to ``valid``."""
    train = read_table(spark, data_dir, "image_relations").where(F.col("source_file") == TRAIN_FILE)
    return holdout_of(train.select("image_name"), "image_name", n, seed)


def relationship_table(spark: SparkSession, data_dir: str, n_valid: int = VALID_IMAGES,
                       seed: int = HOLDOUT_SEED) -> tuple[DataFrame, DataFrame]:
    """``(table, quarantine)``: labelled relationships with their split, and bad rows, which
    include those of files that belong to no split."""
    rows = read_table(spark, data_dir, "image_relations")
    known = F.coalesce(F.col("source_file").isin(TRAIN_FILE, TEST_FILE), F.lit(False))
    rels, bad = parse_relationships(rows.where(known))
    quarantine = bad.unionByName(rows.where(~known).withColumn("reason", F.lit("source file belongs to no split")))
    splits = holdout_groups(spark, data_dir, n_valid, seed)
    decoded = decode_ids(rels, read_table(spark, data_dir, "vrd_names")).where(
        F.col("predicate").isin(SEMANTIC_PREDICATES))
    with_split = decoded.join(splits, "image_name", "left").withColumn(
        "split", F.when(F.col("source_file") == TEST_FILE, F.lit("test")).otherwise(F.col("split")))
    table = with_split.where(F.col("split").isNotNull()).select(
        "split", F.col("image_name").alias("source_img"), "subject_category", "object_category",
        "subject_bbox", "object_bbox", "predicate",
        F.when(F.col("split") == "train", F.lit(None)).otherwise(encode_label(F.col("predicate"))).cast("int")
        .alias("label"))
    return table, quarantine


def vrd_relationship_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine and the relationship table partitioned by split; return the table as written."""
    out = out_dir or run_folder(spark, "vrd_relationship_load")
    table, quarantine = relationship_table(spark, data_dir)
    quarantine.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    path = os.path.join(out, "relationships")
    table.write.mode("errorifexists").partitionBy("split").parquet(path)
    back = spark.read.parquet(path)
    return back.select("split", "source_img", "subject_category", "object_category", "subject_bbox",
                       "object_bbox", "predicate", "label")


def image_inventory(spark: SparkSession, annotations: dict[str, str], files: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Which images lack a file or annotations: the annotation line files of each source, matched with a
    listing of the image folder.  Faulty lines are written to a quarantine."""
    images, quarantine = read_annotation_lines(spark, annotations)
    out = out_dir or run_folder(spark, "image_inventory")
    quarantine.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    return inventory_of(images, files, TRAIN_FILE, TEST_FILE)


def relation_triple_counts(spark: SparkSession, annotations: list[str], names: DataFrame, out_dir: str | None = None) -> DataFrame:
    """How often each subject, predicate and object occur together in training and in test, from annotation
    files that are one JSON object each.  Faulty entries are written to a quarantine."""
    rels, quarantine = parse_relationships(checkpointed(read_keyed_json(spark, annotations)))
    out = out_dir or run_folder(spark, "relation_triple_counts")
    quarantine.write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    return triple_counts(rels, names, TRAIN_FILE, TEST_FILE)
