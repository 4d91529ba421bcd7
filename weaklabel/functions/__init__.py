"""Column-expression builders: hashing, text patterns and rule predicates."""
