"""Text helpers: column-name casing, keyword weights and tokens."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of a keyword count by where the keyword came from, for the top
# keyword report: searched words weigh most, then ordered, carted and clicked.
SOURCE_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}

# Keyword source written by the search keyword job.
SEARCH_SOURCE = "SEARCH"

# Tokens of a search phrase: runs of Latin letters and digits, or runs of Han
# characters (segmented further against the dictionary).
LATIN_RUN = r"[\p{IsLatin}\p{Nd}]+"
HAN_RUN = r"\p{IsHan}+"
TOKEN_RUN = r"([\p{IsLatin}\p{Nd}]+|\p{IsHan}+)"


def source_weight(source: Column) -> Column:
    """Weight of a keyword source; 0 for any other source."""
    expr = None
    for name, weight in SOURCE_WEIGHTS.items():
        expr = (F.when(source == name, F.lit(weight)) if expr is None
                else expr.when(source == name, F.lit(weight)))
    return expr.otherwise(F.lit(0))


def camel_case(name: str) -> str:
    """``login_name`` -> ``loginName``: drop each '_' and upper-case the letter after it."""
    return re.sub(r"_(.)", lambda m: m.group(1).upper(), name).replace("_", "")
