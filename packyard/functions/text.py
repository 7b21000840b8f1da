"""String expressions for document numbers, comments and URLs."""

import string
from collections.abc import Iterable
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    translate,
    trim,
)

from packyard.functions.values import ColumnOrName, convert_type, round_measure

# Query parameters expected by the stock search. Height and width must be quoted.
STOCK_FILTER_TEMPLATE = "&wt_f_height_purchase=%22{}%22&wt_f_width_purchase=%22{}%22&wt_f_length={}&wt_f_comment=-&"


def contract_number(prefix: ColumnOrName, number: ColumnOrName) -> Column:
    """Concatenate the optional prefix and the number; null if the number is null."""
    return concat(coalesce(prefix, lit("")), convert_type(number, "string"))


def waybill_number(
    prefix: ColumnOrName, number: ColumnOrName, suffix: ColumnOrName
) -> Column:
    """Concatenate the non-null parts; an empty string if all three are null."""
    return concat_ws("", prefix, convert_type(number, "string"), suffix)


def clean_comment(comment: ColumnOrName) -> Column:
    """Trim surrounding spaces, but not tabs or line breaks; null if the result is empty."""
    return nullif(trim(comment), lit(""))


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase only a-z, so that letters such as U+00DF and U+0131 never collide with others."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword (case-insensitive, accent-sensitive)."""
    lower_text = lower(text)
    return reduce(
        or_, (lower_text.contains(word.lower()) for word in keywords), lit(False)
    )


def stock_url(
    base_url: str, height: ColumnOrName, width: ColumnOrName, length: ColumnOrName
) -> Column:
    """Build the order system's stock search URL for a size; null if any dimension is null."""

    def format_mm(dimension: ColumnOrName) -> Column:
        return convert_type(round_measure(dimension, 0), "bigint").cast("string")

    first, *rest = map(lit, STOCK_FILTER_TEMPLATE.split("{}"))
    url_parts = zip(map(format_mm, (height, width, length)), rest)
    return concat(lit(base_url), first, *chain.from_iterable(url_parts))
