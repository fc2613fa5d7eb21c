"""Synthetic documents and helpers for testing the text operators."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.queries import get_reference_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = (
    "doc_key _doc_key _finding _piece _identity _prediction _counts words line place size count rank hash position "
    "epoch part label host node group value kind spans score lang_pred n_tokens n_lines fingerprint row_id target"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, with extra columns to test name collisions."""
    padded_rows = [(*row, None, None, None)[:5] for row in rows]
    return with_clashing_columns(spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def random_text(seed: int, n_words: int, alphabet: str = string.ascii_lowercase) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowercased)


def read_test_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_sql(data_dir: str, query_name: str) -> list[tuple]:
    """Run a query's reference SQL in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(get_reference_sql(query_name)).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
