"""A Bloom filter stored as a table, so that it can scale beyond a single machine.

It is a blocked filter (Putze, Sanders and Singler, 2007): all the bits of a key lie in one 64-bit
word. Building it is then a ``bit_or`` per word, and probing it is an equi-join on the word index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.schemas import LONG, schema

FILTER_SCHEMA = schema(word=LONG, bits=LONG)

# Four keys per word and five bits per key give a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


def _word_index(key: str, n_words: int) -> Column:
    return F.expr(f"pmod(xxhash64({key}), {n_words}L) AS word")


def _bit_mask(key: str) -> Column:
    offsets = [
        f"int(shiftright(xxhash64(1, {key}), {6 * n}) & 63)"
        for n in range(_BITS_PER_KEY)
    ]
    return F.expr(" | ".join(f"shiftleft(1L, {offset})" for offset in offsets))


def build_filter(df: DataFrame, key: str, n_words: int) -> DataFrame:
    """Build a filter of ``n_words`` words over the ``key`` column and return its non-zero words."""
    return df.groupBy(_word_index(key, n_words)).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )


def merge_filters(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the union of two filters, which must have the same number of words."""
    return left.union(right).groupBy("word").agg(F.expr("bit_or(bits) AS bits"))


def probe_filter(
    df: DataFrame, key: str, bloom: DataFrame, n_words: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is false only if the row's ``key`` is not in the filter."""
    might_contain = F.expr("coalesce(bits & mask = mask, false)").alias(output_col)
    probes = df.select("*", _word_index(key, n_words), _bit_mask(key).alias("mask"))
    return probes.join(bloom, "word", "left").select(*df.columns, might_contain)
