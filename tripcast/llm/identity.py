"""Composite document keys for joining findings back to their source rows.

``doc_id`` may be null or duplicated, so the join key has two non-null parts: the id and a hash of
the id and text. Rows with the same id and text share a key and get the same findings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

DOCUMENT_KEY_COLUMNS = ["id_key", "text_key"]


def document_key(prefix: str = "") -> list[Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS`` expressions from ``doc_id`` and ``text``."""
    doc_id = col(f"{prefix}doc_id").cast("long")
    text = col(f"{prefix}text").cast("string")
    return [
        coalesce(doc_id, lit(0)).alias(DOCUMENT_KEY_COLUMNS[0]),
        xxhash64(doc_id, text).alias(DOCUMENT_KEY_COLUMNS[1]),
    ]


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Left, semi or anti join documents to findings that are unique on ``DOCUMENT_KEY_COLUMNS``.

    A left join adds the non-key columns of ``findings``, overwriting any with the same names.
    """
    added_cols = findings.drop(*DOCUMENT_KEY_COLUMNS).columns if how == "left" else []
    join_condition = [
        key == col(f"found.{name}")
        for key, name in zip(document_key("given."), DOCUMENT_KEY_COLUMNS)
    ]
    joined_df = (
        docs.drop(*added_cols)
        .alias("given")
        .join(findings.alias("found"), join_condition, how)
    )
    return joined_df.select("given.*", *(f"found.{name}" for name in added_cols))
