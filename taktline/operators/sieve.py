"""Bloom filter that avoids shuffling most rows when only a few match a table that is too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.operators.joins import join_key_hash

# Maximum filter size in 64-bit words, regardless of the number of keys. The false positive rate stays low up to about
# ten million keys and rises beyond that.
FILTER_WORDS = 2**20


def sieve(
    df: DataFrame, keys_df: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    Uses a Bloom filter stored as a DataFrame: each key's hash selects one 64-bit word and three bits within it.
    """
    key_hash = join_key_hash(df, keys_df, join_keys)
    word_idx = F.expr(f"pmod(shiftright({key_hash}, 18), {FILTER_WORDS}) AS _word")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys_df.groupBy(word_idx).agg(F.expr(f"bit_or({bitmask}) AS _bits"))
    probed_df = df.select("*", word_idx).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.expr(f"({bitmask}) & ~coalesce(_bits, 0) = 0")
    return probed_df.where(might_match).select(*df.columns), probed_df.where(
        ~might_match
    ).select(*df.columns)
