"""Operators that turn raw text, pages and vectors into training data.

Each module holds one operator with its own general interface and, at its end, a job of
(spark, data_dir) that applies it to a whole table. Nothing outside this subpackage
imports it.
"""
