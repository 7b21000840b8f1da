"""Checks for constraints the order system does not enforce, and their impact on the mart."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from packyard.functions.aggregates import sum_or_zero
from packyard.operators.filters import IS_PURCHASED
from packyard.operators.keys import key_violations
from packyard.operators.pack_rules import material_status, status_precedence
from packyard.operators.shaping import create_literal_df, union_all, union_segments
from packyard.plans.mart.lines import (
    get_delivery_lines,
    get_goods_rows,
    join_contract_chain,
)
from packyard.plans.mart.packs import (
    get_all_packs,
    join_measurements,
    get_measured_lengths,
)
from packyard.settings import OWN_WAREHOUSE
from packyard.sources.extracts import Extracts
from packyard.sources.schemas import FOREIGN_KEYS


def find_source_key_violations(src: Extracts) -> DataFrame:
    """Find null and duplicate pack lengths, pack labels and contract numbers.

    Keys are returned as strings. Lengths are compared in whole millimetres, as in the pack
    table's key.
    """
    checks = {
        "pack_length": (get_measured_lengths(src), ["product_id", "actual_length_mm"]),
        "pack_label": (src["product"], ["number1"]),
        "contract_number": (src["trade_contract"], ["number"]),
    }
    violations = {}
    for name, (df, keys) in checks.items():
        first_key, second_key = (*keys, "NULL")[:2]
        violations[name] = key_violations(df, keys).selectExpr(
            f"string({first_key}) AS key_1",
            f"string({second_key}) AS key_2",
            "problem",
            "row_count",
        )
    return union_segments(violations, "check_name")


def count_foreign_key_violations(
    src: Extracts, foreign_keys: Mapping[str, Mapping[str, str]] = FOREIGN_KEYS
) -> DataFrame:
    """Count null references, orphaned rows and distinct missing ids for each foreign key.

    Each table is scanned once for all its foreign keys, and values are aggregated before the
    lookup, so the single join sees each id at most once per foreign key. Foreign keys and tables
    are encoded as integers for the shuffle, and the names are joined back at the end.
    """
    fk_specs = [
        (table, column, target)
        for table in foreign_keys
        for column, target in foreign_keys[table].items()
    ]
    target_tables = sorted({target for _, _, target in fk_specs})

    def unpivot_foreign_keys(table: str) -> DataFrame:
        stack_args = [
            f"{fk_index}, {target_tables.index(target)}, {column}"
            for fk_index, (source_table, column, target) in enumerate(fk_specs)
            if source_table == table
        ]
        return src[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) (link, target, id)"
        )

    existing_ids = union_all(
        src[table].selectExpr(f"{target_index} AS target", "id", "true AS found")
        for target_index, table in enumerate(target_tables)
    )
    is_orphaned = "id IS NOT NULL AND found IS NULL"
    counts = (
        union_all(map(unpivot_foreign_keys, foreign_keys))
        .groupBy("link", "target", "id")
        .agg(count("*").alias("uses"))
        .join(existing_ids, ["id", "target"], "left")
        .groupBy("link")
        .agg(
            F.sum("uses").alias("total_rows"),
            expr("sum(IF(id IS NULL, uses, 0)) AS null_rows"),
            expr(f"sum(IF({is_orphaned}, uses, 0)) AS broken_rows"),
            expr(f"count_if({is_orphaned}) AS broken_ids"),
        )
    )
    fk_names = create_literal_df(
        counts.sparkSession,
        [
            (fk_index, table, column)
            for fk_index, (table, column, _) in enumerate(fk_specs)
        ],
        "link int, table_name string, column_name string",
    )
    return fk_names.join(counts, "link", "left").drop("link").fillna(0)


def status_overrides(packs: DataFrame, own_stock_id: int = OWN_WAREHOUSE) -> DataFrame:
    """Count packs by assigned status and each lower-precedence status they also match.

    Some pairs are expected, such as a shipped pack that is still reserved. Others, such as a pack
    that is both consumed and shipped, mean that one of the two transactions is wrong.
    """
    status_exprs = [
        f"IF({condition}, '{status}', NULL)"
        for status, condition in status_precedence(own_stock_id)
    ]
    return (
        material_status(packs, own_stock_id)
        .selectExpr(
            "*",
            f"explode(array_distinct(array({', '.join(status_exprs)}))) AS overridden_status",
        )
        .filter("overridden_status <> material_status")
        .groupBy("material_status", "overridden_status")
        .agg(count("*").alias("packs"), sum_or_zero("volume").alias("volume_m3"))
    )


def mart_exclusions(src: Extracts) -> DataFrame:
    """Count lines and packs by outcome: loaded, or the first matching mart exclusion reason."""
    lines = join_contract_chain(
        get_delivery_lines(src), get_goods_rows(src), src, "left"
    ).selectExpr(
        """CASE WHEN purchase IS NOT TRUE THEN 'not_purchase'
                WHEN archived THEN 'archived'
                WHEN archived IS NULL THEN 'archived_unknown'
                WHEN has_goods IS NULL THEN 'no_goods'
                WHEN purchase_contract_id IS NULL THEN 'no_contract'
                WHEN supplier_id IS NULL THEN 'no_supplier'
                ELSE 'loaded' END AS outcome""",
        "ordered_volume AS volume",
    )
    packs = join_measurements(get_all_packs(src), src, "left").selectExpr(
        f"""CASE WHEN NOT {IS_PURCHASED} THEN 'not_purchased'
                 WHEN piece_rows IS NULL THEN 'unmeasured'
                 ELSE 'loaded' END AS outcome""",
        "volume",
    )
    return (
        union_segments({"contract_delivery": lines, "product": packs}, "table_name")
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("row_count"), sum_or_zero("volume").alias("volume_m3"))
    )
