"""Streaming jobs: results after the whole table has streamed in, over several
micro-batches and a restart, against the batch queries."""

import os

from pyspark.sql import functions as F

from weaklabel.plans import mail
from weaklabel.plans.comments import clean_comments
from weaklabel.sources.tables import read_table
from weaklabel.streaming import mail as mail_stream


def _split_source(spark, d, tmp_path, parts=3):
    """The comment table rewritten as several files, so the stream sees several batches."""
    src = str(tmp_path / "source")
    read_table(spark, d, "comments").repartition(parts).write.parquet(src)
    return src


def test_mail_filter_scores_every_test_line_once(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    lines = read_table(spark, d, "mail_lines")
    incoming = str(tmp_path / "incoming")
    model = str(tmp_path / "model")
    mail_stream.write_filter(spark, d, model)
    for part in range(2):  # stopped and started again between the two halves
        lines.where(F.pmod("line_id", F.lit(2)) == part).coalesce(2).write.mode("append").parquet(incoming)
        scores = mail_stream.stream_mail_scores(spark, incoming, d, model, str(tmp_path / "run"), max_files_per_trigger=1).collect()
    report = mail.mail_naive_bayes_job(spark, d).first()
    assert len(scores) == len({r.line_id for r in scores}) == report.n_test
    assert sum(r.pred == r["class"] for r in scores) == report.n_correct
    assert all(r.pred == (r.score >= 0) for r in scores)
