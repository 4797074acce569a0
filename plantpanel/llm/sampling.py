"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 30


def bounded_sample(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of ``keys``.

    The hash first leaves about that many rows in the whole table.  A plain ordered
    limit would send as many rows from every partition to the driver.
    """
    share = min(1.0, 1.2 * most / max(1, rows.count()))
    place = F.pmod(F.xxhash64(*keys), F.lit(_RANGE))
    return rows.filter(place < int(share * _RANGE)).orderBy(place, *keys).limit(most)
