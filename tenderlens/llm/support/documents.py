"""Join per-document decisions back to their source rows, preserving any other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def content_hash(*columns: str) -> Column:
    """Hash the text and ``columns`` to distinguish rows with a null or duplicate ``doc_id``."""
    return F.xxhash64("text", F.isnull("text"), *columns)


def join_decisions(
    documents: DataFrame, decisions: DataFrame, how: str, *hashed_columns: str
) -> DataFrame:
    """Join decisions to their documents on ``doc_id`` and ``content`` (see ``content_hash``)."""
    id_col, content_col = (
        get_unused_column_name(documents, name)
        for name in ("decided_id", "decided_content")
    )
    renamed = decisions.withColumnsRenamed({"doc_id": id_col, "content": content_col})
    same_id = F.col("doc_id").eqNullSafe(F.col(id_col))
    same_content = content_hash(*hashed_columns) == F.col(content_col)
    return documents.join(renamed, same_id & same_content, how).drop(
        id_col, content_col
    )


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated
    return updated.withColumn("n_chars", F.length("text").cast("long"))
