"""Routing rules: which table's changes go where, and which columns they keep.

A rule is keyed by ``(source_table, operate_type)``.  Sink type ``kafka``
sends a change to the fact topic ``sink_table``; ``hbase`` upserts it into the
dimension table ``sink_table``.  Any other type, or no rule, routes nowhere.
Before routing, the after image keeps only the keys listed in
``sink_columns`` (split on ',', no trimming, case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import image_keys, project_image

FACT_SINK = "kafka"
DIM_SINK = "hbase"
RULE_COLUMNS = ["source_table", "operate_type", "sink_type", "sink_table", "sink_columns",
                "sink_pk", "sink_extend", "seq"]


def current_rules(rule_changes: DataFrame) -> DataFrame:
    """Rules in force: the latest change per key; a latest delete removes the rule."""
    latest = (rule_changes.groupBy("source_table", "operate_type")
                          .agg(F.max_by(F.struct("op", "sink_type", "sink_table", "sink_columns",
                                                 "sink_pk", "sink_extend", "seq"),
                                        F.col("seq")).alias("r")))
    return (latest.where(F.col("r.op") != F.lit("d"))
                  .select("source_table", "operate_type",
                          F.col("r.sink_type").alias("sink_type"),
                          F.col("r.sink_table").alias("sink_table"),
                          F.col("r.sink_columns").alias("sink_columns"),
                          F.coalesce(F.col("r.sink_pk"), F.lit("id")).alias("sink_pk"),
                          F.coalesce(F.col("r.sink_extend"), F.lit("")).alias("sink_extend"),
                          F.col("r.seq").alias("seq")))


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Deletes never reach the routing; a null type is kept."""
    return changes.where(~F.col("type").eqNullSafe(F.lit("delete")))


def match_rules(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach the rule keyed by ``(table_name, type)``; the rule columns are null without one.

    The rules are read anew by every query, so a change takes effect at once.
    """
    r = rules.select(
        F.col("source_table").alias("_rt"), F.col("operate_type").alias("_ro"),
        "sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend")
    cond = (F.col("table_name") == F.col("_rt")) & (F.col("type") == F.col("_ro"))
    return changes.join(r, cond, "left").drop("_rt", "_ro")


def sink_kind(sink_type=None):
    st = F.col("sink_type") if sink_type is None else sink_type
    return (F.when(st == F.lit(FACT_SINK), F.lit("fact"))
             .when(st == F.lit(DIM_SINK), F.lit("dim"))
             .otherwise(F.lit("unrouted")))


def kept_columns(matched: DataFrame) -> DataFrame:
    """Per matched change: the image keys its rule keeps (sorted) and how many it drops."""
    keys = image_keys(F.col("after"))
    wanted = F.split(F.col("sink_columns"), ",")
    kept = F.sort_array(F.filter(keys, lambda k: F.array_contains(wanted, k)))
    return (matched.where(F.col("sink_table").isNotNull())
                   .select("seq", "sink_table", kept.alias("kept_columns"),
                           (F.size(keys) - F.size(kept)).cast("int").alias("n_dropped")))


def route_counts(matched: DataFrame) -> DataFrame:
    return (matched.groupBy(sink_kind().alias("kind"), "table_name")
                   .agg(F.count(F.lit(1)).alias("n_changes")))


def routed(matched: DataFrame) -> DataFrame:
    """Changes routed to a fact topic or a dimension table, with the pruned payload."""
    payload = project_image(F.col("after"), F.split(F.col("sink_columns"), ","))
    return (matched.where(F.col("sink_type").isin(FACT_SINK, DIM_SINK))
                   .select("seq", "table_name", "sink_type", "sink_table", payload.alias("payload"),
                           "sink_pk", "sink_extend", "sink_columns"))


def dim_table_specs(rules: DataFrame) -> DataFrame:
    """Dimension tables the routing creates: the first rule (smallest seq) per table decides
    the string columns, key and options; a table is never altered afterwards."""
    first = (rules.where(F.col("sink_type") == F.lit(DIM_SINK))
                  .groupBy("sink_table")
                  .agg(F.min_by(F.struct("sink_columns", "sink_pk", "sink_extend"), F.col("seq")).alias("r")))
    return first.select(F.col("sink_table").alias("table_name"),
                        F.split(F.col("r.sink_columns"), ",").alias("columns"),
                        F.col("r.sink_pk").alias("pk"),
                        F.col("r.sink_extend").alias("extend"))
