"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from packyard.sources.extracts import get_extract_path

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])

# Edge cases for word splitting and tokenisation.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "It's John's; they'll   go\n\nhome\n now.\nYes  \n",
    "no\u00a0break \u00a0 and\u3000 wide\u2003\nspaces\u0085 here\u1680 \u205f x",
    "Ünï ÇÖDÉ İß 漢字かな 🙂👩\u200d👩\u200d👧 e\u0301, é, 1,5 ½.",
    "nul\x00byte \x1c\x1d \x1f\x7f end",
    "<|endoftext|> <unk> <s> ▁ \ufffd",
    "x" * 3000 + " " * 500 + "!?" * 300,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    document row id key digest content kept keep_id score predicted label fingerprint component_id
    n_tokens ids shard frame spans word bit copy n_words held_out matches n_chars contaminated
    text_hash identity suspect
""".split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a two-partition `doc_id`/`text` DataFrame with extra columns to test name conflicts."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def make_edge_case_rows(
    extra_texts: Sequence[str] = (),
) -> list[tuple[int | None, str | None]]:
    """Return edge-case and extra texts with random ids, plus a duplicate row and a null-id row."""
    texts = [*EDGE_CASE_TEXTS, *extra_texts]
    ids = random.Random(1).sample(range(-(2**40), 2**40), len(texts))
    return [*zip(ids, texts), (ids[5], texts[5]), (None, "a row without an id")]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, a few of them frequent and most of them rare."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru ta ve so pi du an el or is um".split()

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 3, 4])))

    punctuation = ["", ",", ".", ".\n"]
    text = " ".join(
        generate_word() + rng.choices(punctuation, [85, 6, 7, 2])[0]
        for _ in range(num_words)
    )
    return text.replace("\n ", "\n").capitalize()


def run_corpus_sql(query: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the `documents` and `benchmark` tables in `source_dir`."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            path = Path(get_extract_path(source_dir, table))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Build a `doc_id`/`label` DataFrame with an extra `text` column to test name conflicts."""
    return spark.createDataFrame(list(rows), "doc_id long, label int").selectExpr(
        "*", "0 AS text"
    )
