"""Corpus operators for preparing language-model training text.

Each module holds one operator over a table of documents (``doc_id``, ``text``) or
vectors (``vec_id``, ``embedding``), its general function first and the query that
applies it to a collection folder last. Intermediate tables go under
``spark.checkpoint.dir``, so a lost executor never loses them.
"""
