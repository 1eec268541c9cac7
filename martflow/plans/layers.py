"""Layered batch run: each heavy intermediate is written once as a table, then read back.

On a cluster the raw JSON should be parsed once, not once per job that needs
page views.  :class:`LayeredWarehouse` keeps the layers of
:class:`~martflow.plans.warehouse.Warehouse` but writes each heavy intermediate
(parsed and repaired logs, change envelopes, dimensions, wide rows, statistics)
as parquet under ``layer_dir`` the first time it is needed, and reads the table
from then on.  The written tables also cut the lineage, so a lost executor
recomputes from the last table instead of from the raw input.  A table that is
already complete (``_SUCCESS`` present) is reused.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import cdc
from martflow.plans.warehouse import Warehouse
from martflow.session import run_folder
from martflow.sources.topics import path_exists

# Layers partitioned by UTC day when written; the rest are small or keyed otherwise.
DAY_PARTITIONED = {"dws_visitor_stats", "dws_product_stats", "dws_province_stats", "dws_keyword_stats"}


class LayeredWarehouse(Warehouse):
    parsed_logs_stored = True

    def __init__(self, spark: SparkSession, source_dir: str, layer_dir: str, **kwargs):
        super().__init__(spark, source_dir, **kwargs)
        self.layer_dir = layer_dir.rstrip("/")

    @cached_property
    def db_changes(self) -> DataFrame:
        """Raw change records stored once partitioned by table, so every fact and dimension
        read scans only its own table's partition."""
        return self.layer("ods_db_changes", cdc.by_table(self.table("db_changes")),
                          partition_by="table_name")

    def layer(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        path = f"{self.layer_dir}/{name}"
        if name in DAY_PARTITIONED:
            df, partition_by = df.withColumn("dt", F.to_date(F.substring("stt", 1, 10))), "dt"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            writer = df.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(partition_by)
            writer.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        return out.drop("dt") if name in DAY_PARTITIONED else out


class OncePerRun(LayeredWarehouse):
    """Reads the raw JSON once: parsed logs and changes by table are stored when first used.

    Each instance has a fresh folder, so its results follow the input as it is.
    """

    STORED = frozenset({"ods_parsed_log", "dwd_repaired_log", "ods_db_changes"})

    def __init__(self, spark: SparkSession, source_dir: str, **kwargs):
        super().__init__(spark, source_dir, run_folder(spark, "raw_once"), **kwargs)

    def layer(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        return super().layer(name, df, partition_by) if name in self.STORED else df


def build_layers(spark: SparkSession, source_dir: str, layer_dir: str) -> LayeredWarehouse:
    """Write every layer of the warehouse for the raw tables of ``source_dir``."""
    wh = LayeredWarehouse(spark, source_dir, layer_dir)
    for name in ("visitor_stats", "product_stats", "province_stats", "keyword_stats", "payment_wide",
                 "matched_changes"):
        getattr(wh, name)
    return wh
