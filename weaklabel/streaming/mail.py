"""The naive Bayes mail filter at work: fitted once and stored, then applied to lines as they arrive."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weaklabel.operators.naive_bayes import score_bernoulli_nb
from weaklabel.plans.mail import documents_of, fit_filter, line_terms, mail_lines, terms_of, with_class
from weaklabel.session import checkpointed, run_folder
from weaklabel.sources.tables import SCHEMAS, read_table, table_path
from weaklabel.streaming.comments import run_batches, stream_path, table_versions

MODEL = {"weights": "_g int, term string, cls int, w double", "base": "_g int, cls int, base double"}
SCORE_SCHEMA = "line_id bigint, class int, score double, pred int"


def write_filter(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Fit the filter on the training lines and store its term weights and class bases."""
    _, weights, base = fit_filter(mail_lines(spark, data_dir), checkpointed(line_terms(spark, data_dir)))
    weights.write.mode("errorifexists").parquet(os.path.join(folder, "weights"))
    base.write.mode("errorifexists").parquet(os.path.join(folder, "base"))


def stream_mail_scores(spark: SparkSession, source: str, data_dir: str, model: str, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify the test lines of ``source`` (a Parquet file, folder or glob) with the filter stored in ``model`` until
    the available input is consumed; return the scores of all lines so far.

    Each micro-batch writes a folder of its own below ``root``, which counts once it is complete.  A batch that is
    replayed after a stop is left out if its folder is complete, so no line is lost or doubled."""
    weights, base = (spark.read.schema(schema).parquet(os.path.join(model, part)) for part, schema in MODEL.items())
    dictionary, stops = read_table(spark, data_dir, "segment_dictionary"), read_table(spark, data_dir, "stop_words")
    table = f"{root.rstrip('/')}/scores"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in table_versions(spark, table):
            return
        lines = with_class(batch).where("is_test")
        scored = score_bernoulli_nb(terms_of(lines, dictionary, stops), documents_of(lines), weights, base, ["_g"])
        scored.select(F.col("doc").alias("line_id"), F.col("cls").alias("class"), "score", (F.col("score") >= 0).cast("int").alias("pred")) \
            .write.mode("errorifexists").parquet(f"{table}/{batch_id:012d}-{uuid.uuid4().hex}")

    reader = spark.readStream.schema(", ".join(f"{c} {t}" for c, t in SCHEMAS["mail_lines"]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_batches(reader.parquet(stream_path(spark, source)), os.path.join(root, "checkpoint"), handle)
    done = list(table_versions(spark, table).values())
    return spark.read.schema(SCORE_SCHEMA).parquet(*done) if done else spark.createDataFrame([], SCORE_SCHEMA)


def mail_stream_filter_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the mail filter, then stream the mail lines past it."""
    root = out_dir or run_folder(spark, "mail_stream_filter")
    model = os.path.join(root, "model")
    write_filter(spark, data_dir, model)
    return stream_mail_scores(spark, table_path(data_dir, "mail_lines"), data_dir, model, root)
