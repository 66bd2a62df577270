"""Content-derived row ids that are the same in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_id(*cols: str) -> Column:
    """SHA-256 of the JSON form of the named columns.

    ``to_json`` writes field names and leaves null fields out, so a null is
    told apart from empty text and values cannot run into each other; the id
    depends only on the values, not on row order or partitioning.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
