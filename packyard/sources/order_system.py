"""Build the twelve extracts from the order system's tables and views.

The source splits delivery lines, goods rows and contracts across a table and a view each, and has
seven separate code lists. Combining them once here avoids repeating the same joins in every plan.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from packyard.operators.shaping import null_placeholders, union_segments
from packyard.sources.conform import as_struct, conform_schema
from packyard.sources.extracts import Extracts, get_extract_path
from packyard.sources.folders import write_and_read
from packyard.sources.jdbc import Database, jdbc_source
from packyard.sources.schemas import EXTRACT_SCHEMAS

# The source relation for each kind of code.
CODE_RELATIONS = {
    "species": "species",
    "grade": "grade",
    "treatment": "treatment",
    "enum": "wr_enum_value",
    "article": "article_dyn",
    "user": "wr_user",
    "payment_condition": "payment_condition",
}

# Extracts read from a single relation.
PLAIN_RELATIONS = {
    "trade_account": "account",
    "goods_invoice": "contract_goods_report_invoice",
    "purchase_waybill": "purchase_waybill",
    "product": "product",
    "product_piece": "product_piece",
    "processing_work": "processing_work",
    "product_log": "product_log",
}

# Extracts that join a table to the additional columns of its list view.
LIST_VIEW_RELATIONS = {
    "trade_contract": ("contract", "contract_s"),
    "contract_goods": ("contract_goods", "contract_goods_s"),
    "contract_delivery": ("contract_delivery", "contract_delivery_list"),
}

# These extracts keep undeclared columns for the fulfilment report and the volume field search.
OPEN_SCHEMA_EXTRACTS = ("contract_delivery", "product", "product_piece")

COUNTERS_RELATION = "contract_row_filled_base_purchase"
LOADS_RELATION = "contract_row_filled_loads"

# The partition column for parallel JDBC reads of each relation; code lists need no partitioning.
JDBC_PARTITION_COLUMNS = {
    **dict.fromkeys(CODE_RELATIONS.values()),
    **dict.fromkeys(PLAIN_RELATIONS.values(), "id"),
    **{relation: "id" for pair in LIST_VIEW_RELATIONS.values() for relation in pair},
    "product_piece": "product_id",
    "contract_goods_report_invoice": "contract_goods_id",
    COUNTERS_RELATION: "contract_delivery_id",
    LOADS_RELATION: "id",
}


def join_list_view_columns(table_df: DataFrame, view_df: DataFrame) -> DataFrame:
    """Left-join the columns found only in the list view, such as a line's purchase flag and prices.

    A line missing from the view gets a null flag, so it counts as neither a purchase nor a sale.
    """
    view_only_columns = [
        name for name in view_df.columns if name not in table_df.columns
    ]
    return table_df.join(view_df.select("id", *view_only_columns), "id", "left")


def assemble_extract(name: str, read_relation: Callable[[str], DataFrame]) -> DataFrame:
    """Build one extract with its declared schema.

    `read_relation` reads a relation listed in `JDBC_PARTITION_COLUMNS`.
    """
    if name == "code_list":
        code_lists = {
            kind: _normalize_code_list(read_relation(relation))
            for kind, relation in CODE_RELATIONS.items()
        }
        df = union_segments(code_lists, "kind")
    elif name == "delivery_filled":
        loads_df = read_relation(LOADS_RELATION).selectExpr(
            "id AS contract_delivery_id", "meters_shipped AS load_meters_shipped"
        )
        df = read_relation(COUNTERS_RELATION).join(
            loads_df, "contract_delivery_id", "full"
        )
    elif name in LIST_VIEW_RELATIONS:
        df = join_list_view_columns(*map(read_relation, LIST_VIEW_RELATIONS[name]))
    else:
        df = read_relation(PLAIN_RELATIONS[name])
    return conform_schema(
        df, EXTRACT_SCHEMAS[name], keep_others=name in OPEN_SCHEMA_EXTRACTS
    )


def ingest_extracts(
    spark: SparkSession,
    database: Database,
    output_dir: str,
    source_overrides: Mapping[str, str] | None = None,
    extract_names: Iterable[str] = tuple(EXTRACT_SCHEMAS),
) -> Extracts:
    """Read the order system over JDBC and write the named extracts to `output_dir`.

    The extracts must not exist there yet. `source_overrides` provides a qualified table name or a
    query for each relation that the connection cannot resolve by its unqualified name.
    """

    def read_relation(relation: str) -> DataFrame:
        table_or_query = (source_overrides or {}).get(relation, relation)
        return jdbc_source(
            spark, database, table_or_query, JDBC_PARTITION_COLUMNS[relation]
        )

    return {
        name: write_and_read(
            assemble_extract(name, read_relation), get_extract_path(output_dir, name)
        )
        for name in extract_names
    }


def _normalize_code_list(df: DataFrame) -> DataFrame:
    """Align a code list to the shared schema. Most columns are null except for articles."""
    fields = [
        field
        for field in as_struct(EXTRACT_SCHEMAS["code_list"])
        if field.name != "kind"
    ]
    missing_columns = {
        f.name: f.dataType.simpleString() for f in fields if f.name not in df.columns
    }
    return null_placeholders(df, missing_columns).select(
        *(field.name for field in fields)
    )
