"""Preparation of text corpora for training language models.

Every module works on a ``documents`` table (``doc_id``, ``text`` and any other
columns) or a similar one, and returns DataFrames. ``tallyrank.llm.jobs`` runs
each operator over a folder of Parquet tables.
"""
