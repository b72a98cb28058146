"""Ready-made jobs: each reads the tables in a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet table per
name (``posts``, ``post_messages``, ``producer_runs``, ``group_offsets``,
``tag_pool``).
"""
