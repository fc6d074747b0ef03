"""Runnable jobs: each reads a folder of survey tables and returns a report.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet
table per name (``survey_responses.parquet``, ``theme_keywords.parquet``...).
"""
