"""Bounded samples of labelled rows, chosen by id alone: no sort, and no task that gathers them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STEPS = 1 << 40


def in_sample(most: int, total: Column) -> Column:
    """True for about ``most`` of ``total`` rows, spread evenly by their ``doc_id``; for all rows if there are fewer."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) / _STEPS * total < most
