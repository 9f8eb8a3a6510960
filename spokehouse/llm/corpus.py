"""Corpus table schemas and the row and column conventions shared by all document operators.

* A document is identified by the composite key of ``doc_id`` and ``text``. Either may be null. Rows that match on both
  are duplicates and get the same result.
* Operators that add columns overwrite input columns of the same name and pass all others through unchanged.
* Operators that filter rows return exactly the input columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from spokehouse import files

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

DOC_KEY_COLUMNS = ("doc_id", "doc_hash")
"""Join key that identifies a document in tables that omit its text."""


def read_table(spark: SparkSession, base_path: str, table: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` from ``<base_path>/<table>.parquet`` on any file system Spark supports."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        f"{files.escape_glob(str(base_path))}/{table}.parquet"
    )


def doc_key_exprs() -> list[Column]:
    """Return the expressions that compute ``DOC_KEY_COLUMNS`` from a document table."""
    return [col("doc_id"), doc_hash().alias("doc_hash")]


def doc_hash() -> Column:
    return xxhash64("doc_id", "text")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    documents: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``results`` on ``DOC_KEY_COLUMNS`` and add the columns ``build_columns`` derives from the result struct."""
    hash_name = unique_column_name(documents, "hash")
    result_name = unique_column_name(documents, "result")
    result = col(result_name)
    join_condition = (col(hash_name) == result["doc_hash"]) & col("doc_id").eqNullSafe(
        result["doc_id"]
    )
    result_structs = results.select(struct(*results.columns).alias(result_name))
    joined = documents.withColumn(hash_name, doc_hash()).join(
        result_structs, join_condition, how
    )
    return joined.withColumns(dict(build_columns(result))).drop(hash_name, result_name)


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``excluded_keys`` on ``DOC_KEY_COLUMNS``."""
    return join_document_results(
        documents, excluded_keys.select(*DOC_KEY_COLUMNS), lambda _: {}, "left_anti"
    )
