"""Operators for preparing text corpora: filters, near-duplicates, tokens, packing.

Each module holds one operator with its own interface and, at its end, the
job that applies it to a folder of tables. Steps that run Python do so in
Arrow batches on the executors; tables that a later step reads again are
written under the shared folder in ``spark.checkpoint.dir``.
"""
