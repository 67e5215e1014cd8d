"""Jobs over a folder of tables: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``topic_records.parquet``, ``consumer_commits.parquet``,
``count_snapshot.parquet``, ``list_snapshot.parquet`` and ``vocabulary.parquet``.
"""
