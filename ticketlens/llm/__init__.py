"""Operators for preparing text corpora as language-model training data.

Each module holds one operator with a general interface and a ``..._query``
function taking ``(spark, tables_dir)`` that applies it to a whole table.
"""
