"""Rule-based training-data building on Spark.

Label tables with noisy user-written rules, measure how the rules cover,
overlap and conflict, combine their votes into probabilistic labels, clean and
augment text, flatten nested annotations, monitor named data slices, and train
and score classifiers -- all as DataFrame-to-DataFrame operators.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
