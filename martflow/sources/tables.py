"""The raw tables the warehouse starts from.

``log_lines``    - app log lines as the collector received them (``seq``, ``received_at``, ``line``).
``db_changes``   - captured row changes of the shop database (``seq``, ``topic``, ``op``, ``ts_ms``,
                   ``before``, ``after``; images are JSON text).
``rule_changes`` - change log of the routing-rule table.
``word_dict``    - the search-word dictionary (``word``, ``freq``).

Each is one parquet dataset under a folder; only the columns a job touches are
read, and filters on them reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("log_lines", "db_changes", "rule_changes", "word_dict")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))
