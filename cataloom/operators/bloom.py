"""Bloom filter pruning of unmatched rows before a join shuffles them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import aliased_columns

_BITS_PER_KEY = 4


def bloom_filter_rows(
    df: DataFrame, keys: DataFrame, on: str, max_words: int = 1 << 21
) -> DataFrame:
    """Return the rows of ``df`` whose join key ``on`` is in ``keys``, plus false positives, without shuffling ``df``.

    Uses a blocked Bloom filter in which each key sets several bits of one 64-bit word. Only non-zero words are
    broadcast, at most ``max_words``. With five keys per word, the false positive rate is about 1%. It rises as the
    filter fills up, but there are never false negatives.
    """
    word_index = f"pmod(xxhash64({on}), {max_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(xxhash64({on}) >> {58 - 6 * n} & 63))"
        for n in range(_BITS_PER_KEY)
    )
    bloom_filter = keys.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({mask})")
    )
    return df.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND ({mask}) & ~_bits = 0"),
        "left_semi",
    )
