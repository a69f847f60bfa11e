"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general DataFrame interface, and a query function
``(spark, source_dir)`` that applies it to a whole corpus table and returns its digest.
Documents carry ``doc_id`` and ``text``; raw web pages carry ``page_id``, ``url`` and ``html``.
"""
