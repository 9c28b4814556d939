"""Small test corpora and helpers. All text here is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12345 ?!",
    "naïve 𝔘𝔫𝔦 漢字 🚲\N{NO-BREAK SPACE}  end \n\n",
    "nul\0byte",
    "z" * 200_000,
    "one long text " * 20_000,
]


def create_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    colliding_columns: Sequence[str] = (),
) -> DataFrame:
    """Create documents with IDs from 0, plus extra columns whose names collide with an operator's internal ones."""
    return make_dataframe(spark, list(enumerate(texts)), DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(colliding_columns, lit("clash"))
    )


def sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def query_duckdb(statement: str, table: str, scale: str) -> pa.Table:
    """Run a DuckDB query against one of the sample tables."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{data_dir(scale)}/{table}.parquet'"
        )
        return connection.sql(statement).to_arrow_table()


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def random_words(
    rng: random.Random, count: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(count)]
