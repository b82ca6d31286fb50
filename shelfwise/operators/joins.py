"""Null-safe and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length, to_json

from shelfwise.functions.numbers import null_to_zero
from shelfwise.session import parallelism
from shelfwise.sources.scratch import checkpoint

BROADCAST_LIMIT_BYTES = 32 * 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once in the result."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(key_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Inner join ``df`` to a lookup table with one row per key, handling skewed join keys.

    ``weight`` names the lookup column that measures each key's volume in ``df``; it is dropped
    from the result. The whole lookup is broadcast if its estimated size is within
    ``broadcast_limit`` bytes. Otherwise only hot keys are broadcast: those whose weight exceeds
    the average per task, so they cannot outnumber the tasks. The remaining keys use a balanced
    shuffle join.
    """
    lookup = checkpoint(lookup)
    string_cols = [F.col(name) for name, dtype in lookup.dtypes if dtype == "string"]
    string_cols += [to_json(name) for name, dtype in lookup.dtypes if "<" in dtype]
    fixed_bytes = lit(8 * (len(lookup.columns) + 1))
    row_bytes = sum(
        (null_to_zero(octet_length(col)) for col in string_cols), fixed_bytes
    )
    lookup_bytes, total_weight = lookup.agg(
        null_to_zero(F.sum(row_bytes)), null_to_zero(F.sum(weight))
    ).first()
    if lookup_bytes <= broadcast_limit:
        return join_null_safe(df, broadcast(lookup.drop(weight)), keys)

    skew_threshold = total_weight / parallelism(df.sparkSession)
    hot_key_lookup = broadcast(
        lookup.filter(F.col(weight) > skew_threshold).drop(weight)
    )
    non_skewed = join_null_safe(df, hot_key_lookup, keys, "left_anti")
    return join_null_safe(df, hot_key_lookup, keys).unionByName(
        join_null_safe(non_skewed, lookup.drop(weight), keys)
    )
