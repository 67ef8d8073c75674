"""Synthetic documents and pages for tests, including edge-case rows."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from playtally.session import create_local_dataframe
from tests.support import data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row row_key copies repeat kept size hash bucket number leader fingerprint root signals stratum
    cutoffs n_words scan score labels target weight running total rank noise ticket spans found
    host path rule action verdict tags page payload content original _salt _slice""".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate words from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "an be ci do el fu ga hi jo ku la me no pi ra su té vo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "One", None, "a"),
    (5, "ÉTÉ \u212a İ 🎲\xa0x\u2003y\x85z\x1cw\x00 it's  We'LL\n\n\nend ", "fr", "é"),
    (6, generate_text(6), "en", "b"),
    (6, generate_text(6), "en", "b"),
    (7, generate_text(7), "en", "b"),
    (7, generate_text(8), "de", "B"),
    (None, generate_text(6), "en", "a"),
    (None, generate_text(9), "en", ""),
    (-(2**63), generate_text(10, 60_000), "en", "a"),
    (2**63 - 1, "x" * 100_000, "en", "a"),
]


def documents(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (id, text[, lang, source]) records and add the conflicting columns."""
    padded_records = [
        (*record, "en", "a")[:4] if len(record) == 2 else record for record in records
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, padded_records, DOCUMENTS_SCHEMA)
    )


def pages(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (id, URL, HTML) records and add the conflicting columns."""
    return with_conflicting_columns(
        create_local_dataframe(spark, records, PAGES_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that operators must not read or modify, including a non-comparable map column."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return df.withColumns({**extra_columns, "a.map": create_map(lit("k"), lit(1))})


def generated(table_name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a generated table as row tuples."""
    table = pq.read_table(f"{data_dir(scale)}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def fetch_sql_rows(sql: str, table_name: str, input_dir: str | Path) -> list[tuple]:
    """Run a DuckDB query against one Parquet table in ``input_dir`` and return the rows."""
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{input_dir}/{table_name}.parquet")
        )
        return connection.sql(sql).fetchall()


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components: dict = {}
    for a, b in edges:
        if b not in components.setdefault(a, {a}):
            merged = components[a] | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
