"""Operators for preparing text corpora for language-model training.

Each module holds one operator; ``queries`` binds them to a folder of tables
(``documents``, ``pages``, ``embeddings``, ``labels``).  Operators take
DataFrames and plain parameters, select only the columns they name, so that
further columns in the input can neither clash nor get lost, and return
DataFrames.  Where one needs intermediate results more than once, it writes
them with ``checkpoint()`` to the shared folder in ``spark.checkpoint.dir``.
"""
