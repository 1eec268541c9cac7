"""The log split as a stream: parse, repair new-visitor flags in arrival order, split.

One query reads the raw lines, tags each output row with ``output`` (``dirty``,
``start``, ``page`` or ``display``) and appends them to one topic partitioned
by that tag, so a downstream job reads only its partition.  The repair keeps
the devices that have claimed in the state store: a device's first claim, in arrival
order, keeps ``is_new = '1'``.  Only claiming lines pass through the stateful
step; all others keep their flag and never touch the state.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from martflow.operators import logs
from martflow.session import ship_package
from martflow.sources.parts import bucket_of

DEVICE_BUCKETS = 4096  # whose claims are kept together, as a call for each device would take longer than its work
SPLIT_OUTPUTS = ("dirty", "start", "page", "display")


def _claim_rows(key, batches, state):
    """Per bucket of devices and micro-batch: only a device's first claim ever keeps '1'."""
    frame = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    claimed = list(state.get[0]) if state.exists else []
    first = ~frame["mid"].duplicated() & ~frame["mid"].isin(claimed)
    if first.any():
        state.update((claimed + frame.loc[first, "mid"].tolist(),))
    frame["is_new"] = first.map({True: "1", False: "0"})
    yield frame.drop(columns="bucket")


def repair_in_arrival_order(claims: DataFrame) -> DataFrame:
    """Stream form of the new-flag repair for lines that claim a new device, ordered by ``seq``: adds ``is_new``."""
    out_schema = T.StructType(claims.schema.fields + [T.StructField("is_new", T.StringType())])
    return claims.withColumn("bucket", bucket_of("mid", DEVICE_BUCKETS)).groupBy("bucket").applyInPandasWithState(
        _claim_rows, out_schema, "claimed array<string>", "append", GroupStateTimeout.NoTimeout)


def _tagged(kept: DataFrame) -> DataFrame:
    return kept.withColumn("output", F.when(F.col("is_launch"), F.lit("start")).otherwise(F.lit("page")))


def split_stream(lines: DataFrame) -> DataFrame:
    """All outputs of the log split as one tagged stream.

    A line is read once for itself and its impressions, and only those that may claim a new device are read again.
    """
    ship_package(lines.sparkSession)
    claiming = F.col("is_new_raw").eqNullSafe(F.lit("1"))
    # A line that names the flag only to deny it can't claim, unless it has escapes.
    denied = F.replace("line", F.lit('"is_new":"0"'), F.lit(""))
    may_claim = denied.contains("is_new") | F.col("line").contains("\\")
    claims = logs.clean_logs(logs.parse_logs(lines.where(may_claim))).where(claiming).drop("displays", "source_type")

    parsed = logs.parse_logs(lines)
    clean = F.col("is_clean")
    listed = parsed.schema["displays"].dataType
    shown = F.coalesce(F.when(clean & ~F.col("is_launch"), F.col("displays")), F.array().cast(listed))
    # Place 0 is the line itself, the others are its impressions.
    rows = (parsed.withColumn("is_new", F.col("is_new_raw"))
                  .select("*", F.posexplode(F.concat(F.array(F.lit(None).cast(listed.elementType)), shown)).alias("pos", "d")))
    itself = F.col("pos") == 0
    impression = logs.impression_fields(F.col("d"))
    others = _tagged(rows.where(~(itself & claiming))).select(
        F.when(~itself, F.lit("display")).when(~clean, F.lit("dirty")).otherwise(F.col("output")).alias("output"),
        "seq", F.when(itself & ~clean, F.col("line")).alias("line"), "mid", "page_id", "ts",
        F.when(~itself, F.col("pos")).alias("pos"),
        *[F.when(itself, F.col(name)).otherwise(impression[name]).alias(name) for name in ("item", "item_type")],
        *[F.when(~itself, value).alias(name) for name, value in impression.items() if name not in ("item", "item_type")],
        *[F.when(itself & clean, F.col(name)).alias(name) for name in (
            "uid", "is_new_raw", "is_new", "vc", "ch", "ar", "start", "is_launch", "last_page_id", "during_time")])
    return others.unionByName(_tagged(repair_in_arrival_order(claims)), allowMissingColumns=True)


def read_output(split: DataFrame, output: str) -> DataFrame:
    """One output of a split topic (read as a table or a stream)."""
    rows = split.where(F.col("output") == F.lit(output))
    if output == "dirty":
        return rows.select("seq", "line")
    if output == "display":
        return rows.select("seq", "pos", "mid", "page_id", "ts", "display_type", "item", "item_type",
                           "display_order", "pos_id")
    if output == "start":
        return logs.start_logs(rows)
    return rows.select(*logs.PAGE_LOG_COLUMNS)
