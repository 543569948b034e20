"""Document keys and helpers for joining per-document results back to the input rows."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tillwise.functions.columns import as_column

DOC_KEY = ("id", "variant")
_MAX_ID = 2**63 - 1


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the ``DOC_KEY`` columns that identify and order the documents.

    Documents sort by ``doc_id``, nulls last. Different texts with the same id are distinct
    documents, ordered by hash. Rows with the same id and text count as one document.
    """
    return docs.select(*_key_columns(), "text")


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``docs`` and set the columns returned by ``derive_columns``.

    ``derive_columns`` receives the matching result as a struct, or null if there is none.
    ``results`` must have at most one row per ``DOC_KEY``. Its columns are nested for the join, so
    they cannot collide with those of ``docs``.
    """
    key_col, result_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("key", "finding")
    )
    keyed_df = docs.withColumn(key_col, struct(*_key_columns()))
    join_condition = [col(key_col)[key] == col(result_col)[key] for key in DOC_KEY]
    joined_df = keyed_df.join(
        results.select(struct("*").alias(result_col)), join_condition, "left"
    )
    return joined_df.withColumns(dict(derive_columns(col(result_col)))).drop(
        key_col, result_col
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or edits ``text``, returning exactly the input columns.

    The other columns are packed into a struct so that the transform cannot overwrite them.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    packed_df = docs.select(
        "doc_id", "text", struct(*map(as_column, passthrough_cols)).alias("others")
    )
    unpacked_cols = {name: col("others")[name].alias(name) for name in passthrough_cols}
    return transform(packed_df).select(
        *(unpacked_cols.get(name, name) for name in docs.columns)
    )


def _key_columns() -> list[Column]:
    doc_id = col("doc_id").cast("long")
    variant = xxhash64(doc_id.isNull(), "text")
    return [coalesce(doc_id, lit(_MAX_ID)).alias("id"), variant.alias("variant")]
