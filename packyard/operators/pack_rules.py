"""Business rules that derive a pack's status and arrival timeliness from its raw fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from packyard.functions.dates import days_between
from packyard.settings import OWN_WAREHOUSE

# Values of `material_status`, in Estonian to match the terms that the mart's users know.
WRITTEN_OFF = "maha_kantud"
CONSUMED = "tarbitud"
SHIPPED = "ekspedeeritud"
RESERVED = "reserveeritud"
IN_PRODUCTION = "tootmises"
FREE = "vaba"

# Matches packs that are physically on hand, regardless of warehouse or reservation.
IS_ON_HAND = "(wrote_off IS NOT TRUE AND actual_used IS NULL AND shipment_id IS NULL)"


def status_precedence(own_stock_id: int = OWN_WAREHOUSE) -> list[tuple[str, str]]:
    """Return (status, SQL condition) pairs in precedence order, terminal states first.

    A pack in a third-party warehouse counts as shipped, but only if no other rule matches. A pack
    that matches no rule is free, even if its warehouse is null.
    """
    return [
        (WRITTEN_OFF, "wrote_off"),
        (CONSUMED, "actual_used IS NOT NULL"),
        (SHIPPED, "shipment_id IS NOT NULL"),
        (RESERVED, "bron OR coalesce(contract_delivery_id, contract_id) IS NOT NULL"),
        (IN_PRODUCTION, "processing_work_id_in IS NOT NULL"),
        (SHIPPED, f"account_id_stock <> {int(own_stock_id)}"),
    ]


def material_status(packs: DataFrame, own_stock_id: int = OWN_WAREHOUSE) -> DataFrame:
    """Add `material_status`, using `status_precedence` to resolve often conflicting raw fields."""
    rules = [
        f"WHEN {condition} THEN '{status}'"
        for status, condition in status_precedence(own_stock_id)
    ]
    return packs.withColumn(
        "material_status", expr(f"CASE {' '.join(rules)} ELSE '{FREE}' END")
    )


def add_lifecycle_flags(packs: DataFrame) -> DataFrame:
    """Add the 0/1 flags `is_consumed`, `is_shipped` and `is_allocated`.

    The flags are independent of the status: a pack with only a sales contract is reserved but not
    allocated, and a pack in another warehouse has the shipped status without a shipment.
    """
    return packs.selectExpr(
        "*",
        "int(actual_used IS NOT NULL) AS is_consumed",
        "int(shipment_id IS NOT NULL) AS is_shipped",
        "int(bron IS TRUE OR contract_delivery_id IS NOT NULL) AS is_allocated",
    )


def add_arrival_timeliness(packs: DataFrame) -> DataFrame:
    """Add `days_late` (negative if early) and `is_on_time` (null until the pack has arrived).

    `is_on_time` is 0 for an arrived pack without a due date, as timeliness cannot be verified.
    """
    days_late = days_between("order_due_date", "effective_arrival_date")
    return packs.withColumn("days_late", days_late).selectExpr(
        "*",
        "IF(effective_arrival_date IS NULL, NULL, IF(days_late <= 0, 1, 0)) AS is_on_time",
    )
