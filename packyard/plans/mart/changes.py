"""Change detection and incremental loads between mart refreshes."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, struct

from packyard.functions.dates import timestamp_ntz_literal
from packyard.operators.filters import lookup_by_key
from packyard.operators.pack_rules import add_lifecycle_flags
from packyard.plans.mart import packs
from packyard.plans.mart.scope import scoped_to
from packyard.plans.mart.waybills import join_waybill
from packyard.sources.conform import stamp_load_time
from packyard.sources.extracts import Extracts
from packyard.sources.folders import held
from packyard.sources.tables import StoredTable


def build_pack_usage(src: Extracts) -> DataFrame:
    """Build a narrow table of each pack's measured lengths and its consumed and shipped flags."""
    flagged_packs = add_lifecycle_flags(packs.get_purchased_packs(src))
    return packs.join_pack_lengths(
        flagged_packs, packs.get_measured_lengths(src)
    ).select(
        "product_id",
        "actual_length_mm",
        "actual_volume_m3",
        "is_consumed",
        "is_shipped",
    )


def find_affected_pack_ids(
    stored_df: DataFrame, src: Extracts, changed_since: datetime
) -> DataFrame:
    """Return the ids of packs that need to be updated, inserted or deleted in `stored_df`.

    Late-arriving pieces and waybills do not update their pack's timestamps, so measurements and,
    if the table has the column, the arrival date are compared as well.
    """
    arrival_cols = [
        name for name in stored_df.columns if name == "effective_arrival_date"
    ]
    target_df = packs.aggregate_pack_measurements(stored_df, *arrival_cols)
    comparison_struct = struct(*target_df.drop("product_id").columns)

    purchased = packs.get_purchased_packs(src)
    last_modified = greatest("product_created_at", "product_modified_at")
    source_df = packs.join_measurements(
        join_waybill(purchased, src) if arrival_cols else purchased, src
    ).select(
        "product_id",
        comparison_struct.alias("fresh"),
        (last_modified >= timestamp_ntz_literal(changed_since)).alias("changed"),
    )
    return (
        source_df.join(
            target_df.select("product_id", comparison_struct.alias("stored")),
            "product_id",
            "full",
        )
        .filter("changed OR fresh IS DISTINCT FROM stored")
        .select("product_id")
    )


def upsert_pack_table(
    table: StoredTable,
    src: Extracts,
    changed_since: datetime,
    loaded_at: datetime,
    build: Callable[[Extracts], DataFrame] = packs.purchase_material_products,
) -> None:
    """Incrementally update a stored pack table by running `build` for the affected packs only.

    Packs created or modified at or after `changed_since` are replaced, as are those with a
    late-arriving piece or waybill. Missing packs are inserted and obsolete packs are deleted, all
    atomically for readers. Other rows keep their `etl_loaded_at` and are not rewritten.

    A pack's timestamps do not reflect changes to its order line or contract. Those changes are
    picked up by the next full refresh.
    """
    with (
        held(find_affected_pack_ids(table.read(), src, changed_since)) as affected_ids,
        held(lookup_by_key(src["product"], "id", affected_ids)) as products,
        scoped_to(products, src) as scoped_src,
    ):
        table.merge(
            affected_ids,
            lambda _replaced: stamp_load_time(build(scoped_src), loaded_at),
        )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the order lines "added", "removed" or "changed" between two snapshots.

    "changed" means that `is_overdue` differs, using a null-safe comparison.
    """

    def prefix_columns(lines: DataFrame, prefix: str) -> DataFrame:
        return lines.selectExpr(
            "order_line_id",
            f"true AS in_{prefix}",
            f"supplier_id AS {prefix}_supplier_id",
            f"is_overdue AS {prefix}_is_overdue",
        )

    change_type_expr = """
        CASE WHEN in_old IS NULL THEN 'added'
             WHEN in_new IS NULL THEN 'removed'
             WHEN old_is_overdue IS DISTINCT FROM new_is_overdue THEN 'changed' END
    """
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), "order_line_id", "full")
        .selectExpr(
            "order_line_id",
            "coalesce(new_supplier_id, old_supplier_id) AS supplier_id",
            f"{change_type_expr} AS change_type",
            "old_is_overdue",
            "new_is_overdue",
        )
        .filter("change_type IS NOT NULL")
    )
