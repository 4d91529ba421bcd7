"""End-to-end jobs and queries, each a function of (spark, data_dir)."""
