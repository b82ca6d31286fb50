"""Skew-tolerant joins against a lookup table with one row per join key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import NumericType

from shelfwise.llm.blocks import text_or_empty

BROADCAST_BYTES_CONF = "spark.shelfwise.lookup.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20
ROWS_PER_SALT = 50_000

# Rows with the same id and text get the same results, so the pair works as a join key even when
# ids are null or duplicated. Unlike a row number, it is deterministic across scans and retries.
ROW_KEY = ("id_key", "text_key")

_MAX_SALTED_KEYS = 100_000

# Each Bloom filter row is a 64-bit block in which every key sets three bits. The false positive
# rate is about 1% at 4 keys per row and almost 50% at 32.
_BLOOM_ROW_BYTES = 24
_BLOOM_BITS_PER_KEY = 3
_MIN_KEYS_PER_SIEVE_ROW = 4
_MAX_KEYS_PER_SIEVE_ROW = 32


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns for a DataFrame of documents."""
    id_key = coalesce(col("doc_id").cast("long"), lit(-(2**63)))
    return [id_key.alias("id_key"), xxhash64(text_or_empty()).alias("text_key")]


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a materialised ``lookup`` with an inner, left, semi or anti join.

    Broadcasts the lookup if its estimated size is within the session's ``BROADCAST_BYTES_CONF``.
    Otherwise uses ``bloom_filtered_join`` if a Bloom filter within that limit can reject at least
    half of the unmatched rows, and falls back to ``salted_join``. All three return the same rows.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    num_keys = lookup.count()
    max_blocks = _broadcast_limit(lookup) // _BLOOM_ROW_BYTES
    if num_keys > max_blocks * _MAX_KEYS_PER_SIEVE_ROW:
        return salted_join(df, lookup, keys, how)
    return bloom_filtered_join(
        df, lookup, keys, how, min(max_blocks, num_keys // _MIN_KEYS_PER_SIEVE_ROW + 1)
    )


def bloom_filtered_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, num_blocks: int
) -> DataFrame:
    """Run a ``salted_join`` that shuffles only the rows that may have a match.

    Rows are prefiltered with a blocked Bloom filter of the lookup keys (Putze et al., 2007),
    broadcast as a table of at most ``num_blocks`` rows. The filter has no false negatives. Left
    and anti joins recover the rejected rows with a separate scan.
    """
    key_hash = xxhash64(
        *[col(key).try_cast(lookup.schema[key].dataType) for key in keys]
    )

    def bit_mask(index: int) -> Column:
        position = (
            shiftrightunsigned(key_hash, 58 - 6 * index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("long"), position)

    block = pmod(key_hash, num_blocks)
    key_mask = reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(bit_mask, range(_BLOOM_BITS_PER_KEY))
    )
    bloom_filter = broadcast(
        lookup.groupBy(block.alias("_block")).agg(bit_or(key_mask).alias("_bits"))
    )
    might_match = (block == col("_block")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )

    joined = salted_join(
        df.join(bloom_filter, might_match, "left_semi"), lookup, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        df.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join, salting keys with over ``rows_per_salt`` rows to spread them across tasks.

    The lookup row of a salted key is replicated once per salt value.
    """
    salt_counts = df.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = (
        salt_counts.filter(col("_salts") > 1)
        .orderBy(desc("_salts"), *keys)
        .limit(_MAX_SALTED_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_counts = side.join(broadcast(hot_keys), list(keys), "left")
        return with_counts.withColumn("_salt", salt).drop("_salts")

    # Salt by partition id: it spreads even identical rows and is stable across task retries.
    salted = add_salt(df, spark_partition_id() % num_salts)
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_to_documents(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to materialised results on ``ROW_KEY``.

    Document columns are nested in a ``document`` struct to avoid name collisions with the results.
    """
    keyed = documents.select(struct("*").alias("document"), *row_key())
    return join_lookup(keyed, results, ROW_KEY, how)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a materialised table's estimated size is within ``BROADCAST_BYTES_CONF``."""
    max_bytes = _broadcast_limit(lookup)
    size_bytes = lookup.count() * 8 * (len(lookup.columns) + 1)
    non_numeric_cols = [
        field.name
        for field in lookup.schema
        if not isinstance(field.dataType, NumericType)
    ]
    if non_numeric_cols and 0 < size_bytes <= max_bytes:
        size_bytes += lookup.agg(
            F.sum(octet_length(to_json(struct(*non_numeric_cols))))
        ).first()[0]
    return size_bytes <= max_bytes


def _broadcast_limit(lookup: DataFrame) -> int:
    return int(
        lookup.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
