"""App log lines: parse, quarantine, repair new-visitor flags, split.

The collector receives one JSON object per line.  A line that is null or not
one JSON object is *dirty* and goes, verbatim, to a quarantine.  A clean line
with a non-empty ``start`` is an app launch; every other clean line is a page
view, whose ``displays`` (or the misspelt ``display``) are impressions.

Devices often claim ``is_new = '1'`` again after their first visit.  Only a
device's first claim, in ``(ts, seq)`` order, keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import START, read_log_lines, whole_number
from martflow.functions.timefmt import ms_to_date

# Columns of the typed page-view log, the input of the visitor and product jobs.
PAGE_LOG_COLUMNS = ["seq", "mid", "uid", "is_new", "vc", "ch", "ar", "page_id", "last_page_id",
                    "item", "item_type", "during_time", "ts"]


def parse_logs(log_lines: DataFrame) -> DataFrame:
    """One row per received line: ``seq``, ``line``, ``is_clean`` and the typed fields.

    Fields of dirty lines are null.
    """
    parsed = read_log_lines(log_lines.select("seq", "line"))
    clean = F.col("j").isNotNull()
    start = F.col("j.start")
    return parsed.select(
        "seq", "line",
        clean.alias("is_clean"),
        F.col("j.common.mid").alias("mid"),
        F.col("j.common.uid").alias("uid"),
        F.col("j.common.is_new").alias("is_new_raw"),
        F.col("j.common.vc").alias("vc"),
        F.col("j.common.ch").alias("ch"),
        F.col("j.common.ar").alias("ar"),
        start.alias("start"),
        (clean & (F.coalesce(start, F.lit("")) != F.lit(""))).alias("is_launch"),
        F.col("j.page.page_id").alias("page_id"),
        F.col("j.page.last_page_id").alias("last_page_id"),
        F.col("j.page.item").alias("item"),
        F.col("j.page.item_type").alias("item_type"),
        F.col("j.page.source_type").alias("source_type"),
        whole_number(F.col("j.page.during_time")).alias("during_time"),
        F.coalesce(F.col("j.displays"), F.col("j.display")).alias("displays"),
        whole_number(F.col("j.ts")).alias("ts"),
    )


def dirty_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are not one JSON object, verbatim (null lines included)."""
    return parsed.where(~F.col("is_clean")).select("seq", "line")


def clean_logs(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("is_clean")).drop("line", "is_clean")


def first_claims(clean: DataFrame) -> DataFrame:
    """Each device's first ``is_new = '1'`` claim in ``(ts, seq)`` order, as ``_first_claim_seq``.

    A grouped minimum, which combines map-side, so a device with a third of all
    lines costs no single task more than its share.  One row per device.
    """
    return (clean.where(F.col("is_new_raw") == F.lit("1"))
                 .groupBy("mid")
                 .agg(F.min(F.struct("ts", "seq")).alias("first"))
                 .select(F.col("first.seq").alias("_first_claim_seq")))


def mark_new_flags(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """Add ``is_new`` to any subset of clean lines: a claim keeps '1' only if it is its device's
    first.  The join is on ``seq``, a unique key, so it is evenly spread."""
    marked = rows.join(firsts, rows["seq"] == firsts["_first_claim_seq"], "left")
    claiming = F.col("is_new_raw") == F.lit("1")
    is_new = F.when(claiming & F.col("_first_claim_seq").isNull(), F.lit("0")).otherwise(F.col("is_new_raw"))
    return marked.withColumn("is_new", is_new).drop("_first_claim_seq")


def repair_new_flags(clean: DataFrame, join_claims_only: bool = False) -> DataFrame:
    """Keep ``is_new = '1'`` only on each device's first claim in ``(ts, seq)`` order.

    Adds ``is_new``; ``is_new_raw`` keeps the claim as sent.  Lines without a
    claim pass unchanged and do not affect later lines.  A null ``mid`` is one
    device.  Lines are marked by a join on ``seq``, never on the device.

    ``join_claims_only`` joins just the claiming lines and passes the rest
    through unshuffled.  That reads ``clean`` once more, so it pays off when
    ``clean`` is a stored table (a cheap columnar scan) rather than raw JSON
    that would be parsed again.
    """
    firsts = first_claims(clean)
    if not join_claims_only:
        return mark_new_flags(clean, firsts)
    claiming = F.col("is_new_raw") == F.lit("1")
    marked = mark_new_flags(clean.where(claiming), firsts)
    others = clean.where(~F.coalesce(claiming, F.lit(False))).withColumn("is_new", F.col("is_new_raw"))
    return others.unionByName(marked)


def new_flag_repair(repaired: DataFrame) -> DataFrame:
    return repaired.select("seq", "mid", "is_new_raw", "is_new")


def page_rows(logs: DataFrame) -> DataFrame:
    """Page views: clean lines whose ``start`` is absent, null or empty text."""
    return logs.where(~F.col("is_launch"))


def launch_rows(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("is_launch"))


def page_logs(pages: DataFrame) -> DataFrame:
    """The typed page-view log."""
    return pages.select(*PAGE_LOG_COLUMNS)


def start_logs(launches: DataFrame) -> DataFrame:
    """Launch logs with device fields and launch details."""
    start = F.from_json(F.col("start"), START)
    return launches.select(
        "seq", "mid", "is_new", "vc", "ch", "ar",
        start["entry"].alias("entry"),
        whole_number(start["loading_time"]).alias("loading_time"),
        whole_number(start["open_ad_id"]).alias("open_ad_id"),
        "ts")


def impression_fields(display: Column) -> dict[str, Column]:
    """The typed fields of one element of ``displays``."""
    return {"display_type": display["display_type"], "item": display["item"], "item_type": display["item_type"],
            "display_order": whole_number(display["order"]), "pos_id": whole_number(display["pos_id"])}


def display_impressions(pages: DataFrame) -> DataFrame:
    """One row per impression of a page view, stamped with the page it appeared on."""
    return (pages.select("seq", "mid", "page_id", "ts",
                         F.posexplode("displays").alias("pos0", "d"))
                 .select("seq", (F.col("pos0") + 1).cast("int").alias("pos"), "mid", "page_id", "ts",
                         *[value.alias(name) for name, value in impression_fields(F.col("d")).items()]))


def is_entry(last_page_id=None):
    """An entry page has no previous page: ``last_page_id`` absent, null or empty."""
    col = F.col("last_page_id") if last_page_id is None else last_page_id
    return F.coalesce(col, F.lit("")) == F.lit("")


def session_entries(pages: DataFrame) -> DataFrame:
    return pages.where(is_entry()).select("seq", "mid", "page_id", "ts")


def search_phrases(pages: DataFrame) -> DataFrame:
    """Phrases typed into search: list pages reached from the search page.

    ``item_type`` is not tested; the phrase is kept verbatim.
    """
    return (pages.where((F.col("last_page_id") == F.lit("search")) & F.col("item").isNotNull())
                 .select("seq", F.col("item").alias("full_word"), "ts"))


def split_counts(parsed: DataFrame) -> DataFrame:
    """Row counts of the four outputs of the log split, in one pass.

    ``dirty + start + page`` equals the number of received lines.
    """
    page = F.col("is_clean") & ~F.col("is_launch")
    totals = parsed.agg(
        F.sum(F.when(~F.col("is_clean"), 1).otherwise(0)).alias("dirty"),
        F.sum(F.when(F.col("is_launch"), 1).otherwise(0)).alias("start"),
        F.sum(F.when(page, 1).otherwise(0)).alias("page"),
        F.sum(F.when(page, F.coalesce(F.size("displays"), F.lit(0))).otherwise(0)).alias("display"),
    )
    return totals.select(F.expr(
        "stack(4, 'dirty', dirty, 'start', start, 'page', page, 'display', display) as (output, n_rows)"))


def landing_rows(log_lines: DataFrame) -> DataFrame:
    """Every non-null line verbatim with its arrival day, for the raw archive."""
    return (log_lines.where(F.col("line").isNotNull())
                     .select(F.to_date("received_at").alias("dt"), "seq", "line"))


def event_date(ts_col: str = "ts"):
    return ms_to_date(F.col(ts_col))
