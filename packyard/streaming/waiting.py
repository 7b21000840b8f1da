"""Retry handling for packs booked before their pieces, waybill or order have arrived."""

from collections import ChainMap
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from packyard.plans.mart.scope import scoped_to
from packyard.sources.extracts import Extracts
from packyard.sources.folders import held
from packyard.sources.tables import StoredTable


@contextmanager
def new_and_advanced(
    batch: DataFrame,
    batch_id: int,
    src: Extracts,
    target: str,
    find_gaps: Callable[[Extracts], DataFrame],
) -> Iterator[Extracts]:
    """Yield extracts with the batch's new packs and any pending packs whose `gaps` changed.

    `find_gaps` returns each relevant pack's `id` and `gaps`, an integer describing its missing data
    (0 if complete). The yielded packs include `gaps` and its previous value, `earlier_gaps`, which
    is null for new packs. Incomplete packs are kept in a state table under `target`. That table is
    committed with the batch id before yielding, so a batch replayed after a failure receives
    exactly the same packs.
    """
    state_table = StoredTable(batch.sparkSession, f"{target}/_waiting")
    new_packs = batch.withColumn("earlier_gaps", lit(None).cast("int"))
    state_table.create_if_missing(
        new_packs.withColumn("gaps", col("earlier_gaps")).schema
    )
    pending_packs = (
        state_table.read()
        .filter("gaps > 0")
        .selectExpr(*batch.columns, "gaps AS earlier_gaps")
    )
    is_replay = state_table.current().holds_batch(batch_id)
    candidates = state_table.read() if is_replay else new_packs.union(pending_packs)

    with (
        held(candidates) as products,
        scoped_to(products, src, read_once=["product_piece"]) as scoped_extracts,
    ):
        if not is_replay:
            state_table.overwrite(
                products.join(find_gaps(scoped_extracts), "id"), batch_id
            )
        changed_packs = state_table.read().filter("gaps IS DISTINCT FROM earlier_gaps")
        yield ChainMap({"product": changed_packs}, scoped_extracts)
