"""Operators that turn raw text into training data for language models.

Spark partitions and shuffles the data; NumPy and Arrow process bounded batches within each task. Nothing else in
the library depends on this package. See ``README.md`` in this directory for a guide.
"""
