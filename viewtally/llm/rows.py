"""Row keys for document tables whose ids may be null or duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.operators.joins import materialize_for_join

ID_COL = "doc_id"
TEXT_COL = "text"
CONTENT_HASH_COL = "content_hash"


def as_text(text: Column | str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def content_hash(*columns: Column | str) -> Column:
    """Return a null-safe hash of ``columns``, used to distinguish rows with the same id."""
    return F.xxhash64(
        *[part for column in columns for part in (F.isnull(column), column)]
    )


def drop_matching_rows(
    docs: DataFrame, rows_to_drop: DataFrame, content_cols: Sequence[str]
) -> DataFrame:
    """Anti-join ``docs`` with ``rows_to_drop`` on ``doc_id`` and the hash of ``content_cols``.

    Texts are shuffled only if there are too many join keys to broadcast.
    """
    keys = materialize_for_join(
        rows_to_drop.select(
            F.col(ID_COL).alias("id"), F.col(CONTENT_HASH_COL).alias("hash")
        )
    )
    doc_hash = content_hash(*[docs[column] for column in content_cols])
    return docs.join(
        keys, docs[ID_COL].eqNullSafe(keys["id"]) & (doc_hash == keys["hash"]), "anti"
    )
