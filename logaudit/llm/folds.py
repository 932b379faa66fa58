"""Which rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def in_fold(doc_id: Column, fold: int) -> Column:
    """Whether the id, as text, falls into the fold; a null id falls into none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == fold, F.lit(False))
