"""Dimension tables rebuilt from the change log.

A current dimension row takes, per id and column, the value of the latest
image (by ``seq``) in which that column is not null; a later update that nulls
a column leaves the old value in place.  Deletes are ignored.  The rebuild is
one grouped aggregate per table, which combines map-side; replaying a change
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.json import typed_image
from martflow.functions.text import camel_case
from martflow.operators.catalog import fields
from martflow.operators.cdc import of_table
from martflow.operators.ordered import with_values_before


def current_dimension(db_changes: DataFrame, table: str, names: list[str] | None = None) -> DataFrame:
    """Current rows of ``table``: id plus ``names`` (all catalogued fields by default)."""
    spec = fields(table) if names is None else fields(table, ["id", *names])
    cols = [n for n, _ in spec if n != "id"]
    images = (of_table(db_changes, table)
              .where(F.col("op").isin("r", "c", "u"))
              .select("seq", *typed_image(F.col("after"), spec))
              .where(F.col("id").isNotNull()))
    latest = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in cols]
    return images.groupBy("id").agg(*latest)


def dimension_versions(db_changes: DataFrame, table: str) -> DataFrame:
    """Every version of each row of ``table`` with the period it held.

    A column keeps its last non-null value, as in :func:`current_dimension`, and an
    image starts a new version only if that changes a column.  ``valid_to`` is null
    for the version in force.
    """
    spec = fields(table)
    cols = [n for n, _ in spec if n != "id"]
    images = (of_table(db_changes, table)
              .where(F.col("op").isin("r", "c", "u")).dropDuplicates(["seq"])
              .select("seq", "ts_ms", F.lit(True).alias("seen"), *typed_image(F.col("after"), spec))
              .where(F.col("id").isNotNull()))
    rows = with_values_before(images, ["id"], ["seq"], ["seen", *cols], F.floor(F.col("seq") / F.lit(1 << 20)))
    now = {c: F.coalesce(F.col(c), F.col(f"before_{c}")) for c in cols}
    changed = F.col("before_seen").isNull()
    for c, value in now.items():
        changed = changed | ~value.eqNullSafe(F.col(f"before_{c}"))
    by_id = Window.partitionBy("id").orderBy("from_seq")
    versions = rows.where(changed).select("id", F.col("seq").alias("from_seq"), F.col("ts_ms").alias("valid_from"),
                                          *[value.alias(c) for c, value in now.items()])
    return versions.select("id", F.row_number().over(by_id).alias("version"), "from_seq", "valid_from",
                           F.lead("valid_from").over(by_id).alias("valid_to"), *cols)


def camel_case_columns(df: DataFrame) -> DataFrame:
    """Rename ``snake_case`` columns to ``camelCase``, as a lookup query returns them."""
    return df.select(*[F.col(c).alias(camel_case(c)) for c in df.columns])
