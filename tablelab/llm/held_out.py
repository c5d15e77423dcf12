"""Which documents are kept out of every fit, so that predictions on them measure accuracy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str) -> Column:
    """True for the quarter of documents whose id, written as text, has a CRC-32 of 2 modulo 4; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
