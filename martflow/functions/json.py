"""JSON schemas of the raw inputs and helpers to read them.

Log lines are parsed once with ``from_json``, numbers as text, so that a field of
an unexpected type never makes a whole line count as dirty.  Change images are parsed per table with only the
fields a job needs, so Catalyst can prune the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMON = T.StructType([
    T.StructField("ar", T.StringType()),
    T.StructField("ba", T.StringType()),
    T.StructField("ch", T.StringType()),
    T.StructField("is_new", T.StringType()),
    T.StructField("md", T.StringType()),
    T.StructField("mid", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("vc", T.StringType()),
])

PAGE = T.StructType([
    T.StructField("during_time", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("last_page_id", T.StringType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("source_type", T.StringType()),
])

DISPLAY = T.StructType([
    T.StructField("display_type", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("order", T.StringType()),
    T.StructField("pos_id", T.StringType()),
])

START = T.StructType([
    T.StructField("entry", T.StringType()),
    T.StructField("loading_time", T.StringType()),
    T.StructField("open_ad_id", T.StringType()),
    T.StructField("open_ad_ms", T.StringType()),
    T.StructField("open_ad_skip_ms", T.StringType()),
])

# ``start`` is kept as its JSON text: a launch is any line whose start is
# present and not empty text, whatever its shape.
LOG_LINE = T.StructType([
    T.StructField("common", COMMON),
    T.StructField("start", T.StringType()),
    T.StructField("page", PAGE),
    T.StructField("displays", T.ArrayType(DISPLAY)),
    T.StructField("display", T.ArrayType(DISPLAY)),
    T.StructField("ts", T.StringType()),
])

# Closes the list that a line is read in; it is only found if the line was one whole JSON value.
_END = T.StructField("end_of_line", T.StringType())
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_log_lines(lines: DataFrame) -> DataFrame:
    """Add ``j``, the fields of each ``line`` that is one JSON object, and null for any other.

    ``from_json`` ignores what follows a value, so a line is read as the first
    of two list elements, the second being a known mark.  Objects whose fields
    have other shapes than expected are rare; they are read again field by
    field, and only the misshapen ones are null.

    ``j`` comes out of a list of one, as filters on its fields would otherwise
    move below it and read each line again for every field they name.
    """
    listed = F.from_json(F.concat(F.lit("["), "line", F.lit(',{"end_of_line":"1"}]')),
                         T.ArrayType(T.StructType([*LOG_LINE, _END])), _STRICT)
    texts = F.from_json(F.concat(F.lit("["), "line", F.lit(",0]")), T.ArrayType(T.StringType()), _STRICT)
    whole = (F.size("listed") == 2) & F.col("listed")[0].isNotNull() & (F.col("listed")[1]["end_of_line"] == "1")
    an_object = (F.size("texts") == 2) & F.col("line").rlike(r"^\s*\{") & (F.col("texts")[1] == "0")
    by_field = F.from_json("line", T.StructType([T.StructField(field.name, T.StringType()) for field in LOG_LINE]))
    fields = [F.from_json(F.col("fields")[field.name], field.dataType) if isinstance(
        field.dataType, (T.StructType, T.ArrayType)) else F.col("fields")[field.name] for field in LOG_LINE]
    return (lines.withColumn("listed", listed).withColumn("whole", F.coalesce(whole, F.lit(False)))
            .withColumn("texts", F.when(~F.col("whole"), texts))
            .withColumn("fields", F.when(F.coalesce(an_object, F.lit(False)), by_field))
            .select(*lines.columns, F.explode(F.array(
                F.when(F.col("whole"), F.struct(*(F.col("listed")[0][f.name].alias(f.name) for f in LOG_LINE)))
                .when(F.col("fields").isNotNull(),
                      F.struct(*(value.alias(f.name) for value, f in zip(fields, LOG_LINE)))))).alias("j")))


def whole_number(value: Column) -> Column:
    """A number that may have come quoted or with a fraction, which is cut off; null if it is none."""
    return value.try_cast("decimal(38,6)").try_cast("bigint")


def image_struct(fields: list[tuple[str, str]]) -> T.StructType:
    """Schema to read a row image.

    Integers are read as text and cast afterwards, so quoted numbers work;
    money is read straight into ``decimal(16,2)``, which accepts both JSON
    numbers and quoted text.
    """
    out = []
    for name, kind in fields:
        if kind.startswith("decimal"):
            out.append(T.StructField(name, T.DecimalType(16, 2)))
        else:
            out.append(T.StructField(name, T.StringType()))
    return T.StructType(out)


def typed_image(image: Column, fields: list[tuple[str, str]]) -> list[Column]:
    """Columns of a JSON row image, typed by name; missing or unreadable fields are null."""
    parsed = F.from_json(image, image_struct(fields))
    cols = []
    for name, kind in fields:
        value = parsed[name]
        if kind in ("bigint", "int"):
            value = value.try_cast(kind)
        cols.append(value.alias(name))
    return cols


def image_keys(image: Column) -> Column:
    """Top-level keys of a JSON object text; ``[]`` for ``{}``."""
    return F.json_object_keys(image)


def project_image(image: Column, keep: Column) -> Column:
    """JSON text of ``image`` restricted to the keys listed in the array ``keep``.

    The image goes through variant so numbers, nesting and nulls keep their
    JSON types.
    """
    as_map = F.try_parse_json(image).cast("map<string,variant>")
    return F.to_json(F.map_filter(as_map, lambda k, v: F.array_contains(keep, k)))
