"""Streaming queries over newly booked packs.

`open_extracts` is called for every micro-batch, so that new packs can join to lines, waybills and
pieces that have landed since the stream started. A pack with missing dependencies is retried in
every subsequent micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from packyard.operators.filters import filter_purchased_packs
from packyard.operators.pack_rules import material_status
from packyard.plans.mart import packs
from packyard.plans.mart.store import KEYS, PACKS
from packyard.plans.purchasing.punctuality import get_rated_deliveries
from packyard.settings import OWN_WAREHOUSE
from packyard.sources.extracts import Extracts
from packyard.sources.folders import held
from packyard.sources.layout import Layout
from packyard.sources.tables import StoredTable
from packyard.streaming.runner import start
from packyard.streaming.waiting import new_and_advanced

PUNCTUALITY_SCHEMA = """
    supplier_id bigint, packs bigint, on_time_packs bigint, avg_days_late double,
    max_days_late bigint, last_arrival timestamp_ntz, total_days_late bigint
"""


def pack_arrivals(src: Extracts, own_stock_id: int = OWN_WAREHOUSE) -> DataFrame:
    """Build the pack table columns needed on arrival: size, supplier, arrival time and status."""
    deliveries_df = packs.join_delivery(
        material_status(packs.get_purchased_packs(src), own_stock_id), src
    )
    measured_df = packs.join_pack_lengths(
        deliveries_df, packs.get_measured_lengths(src), by_shuffle=True
    )
    return measured_df.selectExpr(
        *("product_id", "actual_length_mm", "actual_volume_m3", "supplier_id"),
        *(
            "effective_arrival_date",
            "bigint(days_late) AS days_late",
            "material_status",
        ),
    )


def load_pack_table(
    products: DataFrame,
    open_extracts: Callable[[], Extracts],
    target: str,
    build: Callable[[Extracts], DataFrame] = pack_arrivals,
    every: str | None = None,
) -> StreamingQuery:
    """Load the rows of each newly booked pack into the table at `target`, exactly once.

    Each micro-batch replaces the `product` extract in the same plan that a batch refresh runs, so
    the results match. Pass `purchase_material_products` as `build` for all of the table's columns.

    A pack's rows are rebuilt when its first pieces, its waybill or its order arrive. Pieces added
    to a pack that already has some are handled by `upsert_pack_table`, which compares all packs.
    """
    table = StoredTable(products.sparkSession, target, Layout(sort_by=KEYS[PACKS]))
    if not table.exists():
        table.create_if_missing(build(open_extracts()).schema)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with new_and_advanced(
            batch_df, batch_id, open_extracts(), target, _flag_missing_dependencies
        ) as src:
            rebuild_keys_df = (
                src["product"].filter("earlier_gaps > 0").selectExpr("id AS product_id")
            )
            table.merge(rebuild_keys_df, lambda _existing_df: build(src), batch_id)

    purchased_df = filter_purchased_packs(products)
    return start(purchased_df.writeStream.foreachBatch(load_batch), target, every)


def track_supplier_punctuality(
    products: DataFrame,
    open_extracts: Callable[[], Extracts],
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row of cumulative on-time metrics per supplier in the table at `target`.

    The table itself holds the state: each micro-batch's metrics are merged into it once per batch
    id. A streaming aggregation would disable adaptive query execution, which the joins need to
    handle the skew from standing orders with many packs.
    """
    table = StoredTable(products.sparkSession, target, Layout(sort_by=("supplier_id",)))
    table.create_if_missing(PUNCTUALITY_SCHEMA)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with new_and_advanced(
            batch_df,
            batch_id,
            open_extracts(),
            target,
            _flag_missing_rating_dependencies,
        ) as src:
            pack_metrics_df = get_rated_deliveries(
                packs.get_purchased_packs(src).filter("gaps = 0"), src
            ).selectExpr(
                "supplier_id",
                "1 AS packs",
                "is_on_time AS on_time_packs",
                "days_late AS max_days_late",
                "effective_arrival_date AS last_arrival",
                "days_late AS total_days_late",
            )
            with held(_pool(pack_metrics_df)) as batch_metrics_df:
                supplier_keys_df = batch_metrics_df.select("supplier_id")
                table.merge(
                    supplier_keys_df,
                    lambda existing_df: _pool(
                        existing_df.unionByName(batch_metrics_df)
                    ),
                    batch_id,
                )

    return start(products.writeStream.foreachBatch(merge_batch), target, every)


def _flag_missing_dependencies(src: Extracts) -> DataFrame:
    """Return a bitmask per pack: 1 = no pieces, 2 = unresolved waybill, 4 = unresolved order."""
    deliveries_df = packs.join_delivery(packs.get_purchased_packs(src), src)
    return packs.join_measurements(deliveries_df, src, "left").selectExpr(
        "product_id AS id",
        """int(piece_rows IS NULL)
           + 2 * int(purchase_waybill_id IS NOT NULL AND effective_arrival_date IS NULL)
           + 4 * int(purchase_contract_row_id IS NOT NULL AND supplier_id IS NULL) AS gaps""",
    )


def _flag_missing_rating_dependencies(src: Extracts) -> DataFrame:
    """Flag packs that cannot be rated yet. Rating needs both an order and a waybill reference."""
    eligible_df = packs.get_purchased_packs(src).dropna(
        subset=["purchase_contract_row_id", "purchase_waybill_id"]
    )
    return packs.join_delivery(eligible_df, src).selectExpr(
        "product_id AS id", "int(supplier_id IS NULL OR days_late IS NULL) AS gaps"
    )


def _pool(metrics_df: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row of metrics per supplier."""
    return metrics_df.groupBy("supplier_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("packs", "on_time_packs", "total_days_late")
        ),
        *(F.max(name).alias(name) for name in ("max_days_late", "last_arrival")),
        expr("sum(total_days_late) / sum(packs) AS avg_days_late"),
    )
