"""Whole jobs over a folder of Parquet tables, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds one ``<table>.parquet`` per table (``int_lines``,
``int_stream``, ``link_lines``, ``node_titles``, ``vector_entries``). Jobs that
also write results take an optional output folder and otherwise use a new
folder under the session's checkpoint root.
"""
