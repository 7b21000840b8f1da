"""Name lookups for coded columns. `code_list` holds several lookup lists with overlapping ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from packyard.operators.joins import broadcast_if_small
from packyard.sources.extracts import Extracts

# Maps each coded timber property to its `kind` in the code list.
TIMBER_CODES = {
    "species": "species",
    "grade": "grade",
    "treatment": "treatment",
    "cert": "enum",
}


def get_code_list(src: Extracts, kind: str) -> DataFrame:
    """Return one code list. It is normally broadcast, as it does not grow with trading volume."""
    return broadcast_if_small(src["code_list"]).filter(f"kind = '{kind}'")


def join_lookups(
    rows: DataFrame, src: Extracts, properties: Sequence[str] = tuple(TIMBER_CODES)
) -> DataFrame:
    """Look up `<property>_name` for each `<property>_id`. Unmatched codes get a null name."""
    for prop in properties:
        lookup_df = get_code_list(src, TIMBER_CODES[prop]).selectExpr(
            f"id {prop}_id", f"name {prop}_name"
        )
        rows = rows.join(lookup_df, f"{prop}_id", "left")
    return rows


def join_article(rows: DataFrame, src: Extracts) -> DataFrame:
    """Add the group, type and name for `article_id`, preferring the base name over the derived."""
    articles = get_code_list(src, "article").selectExpr(
        "id AS article_id",
        "article_group_id",
        "article_group",
        "type_id AS article_type_id",
        "coalesce(article_base, article_der) AS article_name",
    )
    return rows.join(articles, "article_id", "left")
