"""Repeatable random ids and draws.

Each value is a hash of a seed and the row's sequence number, so retried tasks,
reruns and any number of partitions give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid4_text(seed: int, seq: Column | str, salt: str = "k") -> Column:
    """Lower-case version-4 UUID text (8-4-4-4-12 hex) derived from md5(salt:seed:seq).

    The version digit is 4 and the variant digit one of 8, 9, a, b; the other 122
    bits come from the hash.
    """
    s = F.col(seq) if isinstance(seq, str) else seq
    h = F.md5(F.concat_ws(":", F.lit(salt), F.lit(str(seed)), s.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def uniform_index(seed: int, seq: Column | str, n: int, salt: str = "w") -> Column:
    """An index in 0..n-1 drawn with equal chance from md5(salt:seed:seq)."""
    s = F.col(seq) if isinstance(seq, str) else seq
    h = F.md5(F.concat_ws(":", F.lit(salt), F.lit(str(seed)), s.cast("string")))
    # 60 bits of the hash; the modulo bias is below 2**-55 for any practical n.
    return F.pmod(F.conv(F.substring(h, 1, 15), 16, 10).cast("bigint"), F.lit(n))
