"""Identifier handling: employee-id normalisation, seeded GUIDs and per-row random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_employee(raw: Column) -> Column:
    """Employee GUID as compared everywhere: outer spaces removed, lower case; NULL stays NULL."""
    return F.lower(F.trim(raw))


def seeded_hash32(seed: int, *keys: Column) -> Column:
    """A 32-bit unsigned value (long) hashed from a seed and key columns.

    The first eight hex digits of the MD5 of ``seed|key1|key2...``; the same
    inputs give the same value on any executor, in any partitioning and on
    retries, which is what makes generated data reproducible.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def row_random(seed: int, *keys: Column) -> Column:
    """A uniform draw in [0, 1) per row, reproducible from the seed and keys."""
    return seeded_hash32(seed, *keys) / F.lit(4294967296.0)


def seeded_guid(seed: int, *keys: Column) -> Column:
    """A GUID-shaped identifier (8-4-4-4-12 lower-case hex) derived from a seed and keys."""
    h = F.md5(F.concat_ws("|", F.lit(f"guid:{seed}"), *[k.cast("string") for k in keys]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
