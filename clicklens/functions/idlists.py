"""Comma-separated id lists as stored in the order and pay columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def id_set(text: Column) -> Column:
    """Distinct integer ids of a comma list: pieces are trimmed, non-integers dropped."""
    pieces = F.transform(F.split(text, ","), lambda p: F.trim(p))
    ids = F.transform(F.filter(pieces, lambda p: p.rlike(r"^[+-]?\d+$")),
                      lambda p: p.try_cast("bigint"))
    return F.array_distinct(F.filter(ids, lambda i: i.isNotNull()))
