"""Stable key hashing for message sharding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_mod(col: Column | str, n: int) -> Column:
    """The key's whole 128-bit MD5 digest, read big-endian, modulo ``n``.

    ``conv`` cannot hold 128 bits, so the digest is folded in four 32-bit
    chunks: ``acc = (acc * 2^32 + chunk) mod n``; every step fits in a long
    for any ``n`` below 2^31. A null key gives null.
    """
    if not 0 < n < (1 << 31):
        raise ValueError("n must be in 1 .. 2^31 - 1")
    c = F.col(col) if isinstance(col, str) else col
    digest = F.md5(c)
    acc = F.lit(0).cast("long")
    for i in range(4):
        chunk = F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(1 << 32) + chunk, F.lit(n))
    return F.when(digest.isNotNull(), acc.cast("int"))
