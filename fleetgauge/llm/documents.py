"""Document keys and helpers for joining per-document results back to the source rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_key() -> Column:
    """Build a non-null key that distinguishes different texts with the same id and sorts by id, nulls last."""
    fields = (
        F.col("doc_id").isNull().alias("no_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("doc_key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_document_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Return ``docs_df`` with the columns from ``build_columns(result)`` added or replaced.

    ``results_df`` must have at most one row per ``doc_key``; ``result`` is that row as a struct, or null if unmatched.
    """
    joined_df, key_col, result_col = _join_on_doc_key(docs_df, results_df, "left")
    return joined_df.withColumns(build_columns(F.col(result_col))).drop(
        key_col, result_col
    )


def exclude_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_key`` is not in ``keys_df``."""
    joined_df, key_col, _ = _join_on_doc_key(
        docs_df, keys_df.select("doc_key"), "left_anti"
    )
    return joined_df.drop(key_col)


def select_distinct_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_key`` is in ``keys_df``, deduplicated by that key."""
    joined_df, key_col, _ = _join_on_doc_key(
        docs_df, keys_df.select("doc_key"), "left_semi"
    )
    return joined_df.dropDuplicates([key_col]).drop(key_col)


def _join_on_doc_key(
    docs_df: DataFrame, results_df: DataFrame, how: str
) -> tuple[DataFrame, str, str]:
    key_col = unique_column_name(docs_df, "_doc_key")
    result_col = unique_column_name(docs_df, "_finding")
    lookup_df = results_df.select(
        F.col("doc_key").alias(key_col), F.struct("*").alias(result_col)
    )
    return (
        docs_df.withColumn(key_col, doc_key()).join(lookup_df, key_col, how),
        key_col,
        result_col,
    )
