"""Surrogate keys and content fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGEST_LANES = 3


def surrogate_key(natural_key: str, valid_from: str) -> Column:
    """Return the key of a dimension member version. Adding other versions never changes it."""
    return F.expr(f"md5(concat({natural_key}, '|', cast({valid_from} AS string)))")


def file_pair_digest(sales_col: str, changes_col: str) -> Column:
    """Return the SHA-256 of a sales file, a zero byte and its changes file (empty if null)."""
    changes_or_empty = f"coalesce(cast({changes_col} AS binary), X'')"
    return F.expr(
        f"sha2(concat(cast({sales_col} AS binary), X'00', {changes_or_empty}), 256)"
    )


def rows_digest(columns: Sequence[str]) -> Column:
    """Aggregate a group's rows into an order-independent, duplicate-sensitive digest.

    Row hashes are summed, so groups of any size are partially aggregated before the shuffle.
    Spark's hash skips nulls, so each value is preceded by a null flag to preserve its position.
    This detects accidental changes but does not protect against deliberate collisions.
    """
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in columns)
    sums = ", ".join(
        f"sum(cast(xxhash64({lane}, {hash_inputs}) AS decimal(28)))"
        for lane in range(_DIGEST_LANES)
    )
    return F.expr(f"concat_ws(':', count(*), {sums})")


def combined_digest(*columns: str) -> Column:
    """Hash string columns with SHA-256, preserving column boundaries and null versus empty."""
    return F.sha2(F.to_json(F.array(*columns)), 256)
