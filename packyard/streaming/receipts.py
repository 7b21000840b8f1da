"""Match pack bookings to truck waybills, regardless of which record arrives first.

Spark's stream-stream outer join requires watermarks. It would drop late rows and delay unmatched
packs, which are exactly the rows the gate needs to see. Instead, each pack is written immediately,
as unmatched if necessary, and is matched again when its waybill arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from packyard.operators.joins import lookup
from packyard.plans.mart.waybills import EFFECTIVE_ARRIVAL
from packyard.sources.folders import held
from packyard.sources.layout import Layout
from packyard.sources.tables import StoredTable
from packyard.streaming.runner import start

# A pack should be booked at most one week after, or one day before, its truck arrives.
HOURS_AFTER_ARRIVAL = 168
HOURS_BEFORE_ARRIVAL = 24

_IS_PACK = "product_id IS NOT NULL"
_IS_TRUCK = "product_id IS NULL"


def match_receipts(
    products: DataFrame, waybills: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert pack-to-waybill matches into the table at `target`; read them with `read_receipts`.

    Waybills are stored in the same table with a null `product_id`, so each micro-batch needs only
    one commit. A micro-batch writes only its own rows and the packs that reference its waybills.
    """
    bookings = products.selectExpr(
        "id AS product_id",
        "purchase_waybill_id AS waybill_id",
        "wr_created AS booked_at",
    )
    arrivals = waybills.selectExpr(
        "id AS waybill_id", f"{EFFECTIVE_ARRIVAL} AS arrived_at"
    )
    events = bookings.dropna().unionByName(arrivals.dropna(), allowMissingColumns=True)

    table = StoredTable(
        events.sparkSession, target, Layout(sort_by=("waybill_id", "product_id"))
    )
    table.create_if_missing(events.schema)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df) as new_events:
            stored_events = table.read()

            def find_related_events(new_filter: str, stored_filter: str) -> DataFrame:
                waybill_ids = (
                    new_events.filter(new_filter).select("waybill_id").distinct()
                )
                return lookup(
                    stored_events.filter(stored_filter),
                    waybill_ids,
                    "waybill_id",
                    how="left_semi",
                )

            related_events = find_related_events(_IS_PACK, _IS_TRUCK).union(
                find_related_events(_IS_TRUCK, _IS_PACK)
            )
            matched = _match_packs_to_arrivals(related_events.unionByName(new_events))
            with held(matched.unionByName(new_events.filter(_IS_TRUCK))) as updates:
                table.upsert(updates, ("waybill_id", "product_id"), batch_id)

    return start(events.writeStream.foreachBatch(match_batch), target, every)


def read_receipts(spark: SparkSession, target: str) -> DataFrame:
    """Return all booked packs with a `matched` flag and, if matched, the truck's arrival time."""
    packs = StoredTable(spark, target).read().filter(_IS_PACK)
    return packs.selectExpr(
        "product_id",
        "waybill_id",
        "booked_at",
        "arrived_at IS NOT NULL AS matched",
        "arrived_at",
    )


def _match_packs_to_arrivals(events: DataFrame) -> DataFrame:
    """Return packs with their waybill's `arrived_at`, or null if outside the booking window."""
    arrivals = events.filter(_IS_TRUCK).selectExpr(
        "waybill_id", "arrived_at AS truck_at"
    )
    within_window = (
        f"truck_at BETWEEN booked_at - INTERVAL {HOURS_AFTER_ARRIVAL} HOURS "
        f"AND booked_at + INTERVAL {HOURS_BEFORE_ARRIVAL} HOURS"
    )
    arrived_at = expr(f"IF({within_window}, truck_at, NULL)")
    joined = lookup(events.filter(_IS_PACK), arrivals, "waybill_id")
    return joined.withColumn("arrived_at", arrived_at).drop("truck_at")
