"""Filter the extracts to a subset of packs, to avoid shuffling every referenced table in full."""

from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from packyard.operators.shaping import union_all
from packyard.sources.extracts import Extracts
from packyard.sources.folders import held
from packyard.sources.schemas import FOREIGN_KEYS

# The tables whose foreign keys are followed to find the rows that a pack references.
LINKING_TABLES = ("product", "contract_delivery", "contract_goods", "trade_contract")

# Spark chooses broadcast joins by file size, and millions of ids compress to below its threshold.
MAX_BROADCAST_IDS = 100_000


@contextmanager
def scoped_to(
    products: DataFrame, src: Extracts, read_once: Collection[str] = ()
) -> Iterator[Extracts]:
    """Yield `src` with `products` as its packs and the other tables filtered to related rows.

    Each table is semi-joined with the distinct ids that reference it. The ids are materialized for
    the duration of the context, so Spark knows their actual size when choosing a join strategy.
    Above `MAX_BROADCAST_IDS`, merge hints keep Spark from broadcasting the ids or the matched rows.
    Pieces are filtered directly by `products`, which should therefore already be materialized.

    The filtered tables listed in `read_once` are also materialized, with all their columns. This is
    worthwhile for a long, narrow table that is read several times.
    """
    with ExitStack() as stack:
        yield _ScopedExtracts(products, src, stack, read_once)


class _ScopedExtracts(Extracts):
    def __init__(
        self,
        products: DataFrame,
        src: Extracts,
        stored: ExitStack,
        read_once: Collection[str],
    ):
        self._src = src
        self._stored = stored
        self._read_once = read_once
        self._tables = {"product": products}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._cut_down(table)
        return self._tables[table]

    def __iter__(self) -> Iterator[str]:
        return iter(self._src)

    def __len__(self) -> int:
        return len(self._src)

    def _cut_down(self, table: str) -> DataFrame:
        if table == "product_piece":
            return self._among(table, self["product"].selectExpr("id AS product_id"))
        foreign_key_dfs = [
            self[referencing_table].selectExpr(
                f"explode(array({', '.join(columns)})) AS id"
            )
            for referencing_table in LINKING_TABLES
            if (
                columns := [
                    name
                    for name, target in FOREIGN_KEYS[referencing_table].items()
                    if target == table
                ]
            )
        ]
        if not foreign_key_dfs:
            return self._src[table]
        ids = self._stored.enter_context(
            held(union_all(foreign_key_dfs).dropna().distinct())
        )
        return self._among(table, ids)

    def _among(self, table: str, ids: DataFrame) -> DataFrame:
        can_broadcast = ids.count() <= MAX_BROADCAST_IDS
        matched_df = self._src[table].join(
            ids if can_broadcast else ids.hint("merge"), ids.columns, "left_semi"
        )
        if table in self._read_once:
            matched_df = self._stored.enter_context(held(matched_df))
        return matched_df if can_broadcast else matched_df.hint("merge")
