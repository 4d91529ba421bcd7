"""Term counts of single rows."""

from weaklabel.operators.features import term_counts


def test_terms_are_counted_within_their_row(spark):
    rows = spark.createDataFrame([(1, "Yes yes no yes yes"), (2, "a"), (3, None), (4, "ünï_1")], "id long, text string")
    counts = term_counts(rows, "id", "text")
    assert {tuple(r) for r in counts.collect()} == {
        (1, "yes", 4), (1, "no", 1), (1, "yes yes", 2), (1, "yes no", 1), (1, "no yes", 1), (4, "ünï_1", 1)}
    # No task gathers the terms of many rows.
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()
