"""Helpers for adding columns to and splitting DataFrames with arbitrary column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit (index, bits) pairs a Bloom filter broadcasts, regardless of how many hashes it holds.
_BLOOM_FILTER_WORDS = 1 << 20


def unused_column_prefix(rows: DataFrame) -> str:
    """Return a prefix that no column name in ``rows`` starts with."""
    prefix = "_spare"
    while any(column.lower().startswith(prefix) for column in rows.columns):
        prefix += "_"
    return prefix


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add or replace one column per field of an expensive ``struct`` expression.

    The struct is wrapped in ``explode`` so that pushing down a later filter on a field cannot evaluate it twice.
    """
    temp_col = unused_column_prefix(rows)
    exploded = rows.select("*", F.explode(F.array(struct)).alias(temp_col))
    return exploded.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in exploded.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_lookup(rows: DataFrame, table: DataFrame, /, **keys: Column) -> DataFrame:
    """Left join ``table`` on ``keys``, adding or replacing its non-key columns. Unmatched rows get nulls.

    The join is null-safe. Each side gets its own shuffle so that adaptive query execution can split
    skewed keys; Spark broadcasts the table instead if it is small enough.
    """
    prefix = unused_column_prefix(rows)
    renamed = table.toDF(*(prefix + name for name in table.columns))
    joined = rows.join(
        renamed,
        [value.eqNullSafe(F.col(prefix + name)) for name, value in keys.items()],
        "left",
    )
    lookup_columns = {
        name: F.col(prefix + name) for name in table.columns if name not in keys
    }
    return joined.withColumns(lookup_columns).drop(*renamed.columns)


def split_by_bloom_filter(
    rows: DataFrame,
    row_hash: Column,
    hashes: DataFrame,
    n_words: int = _BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches by testing ``row_hash`` against ``hashes``.

    ``hashes`` has a single bigint column, which is aggregated into a bitmap of at most ``n_words`` words and broadcast.
    This avoids shuffling ``rows``, and only the possible matches need an exact join. A more saturated bitmap produces
    more false positives, but never false negatives. Null hashes never match.
    """
    word_col, bits_col = (
        unused_column_prefix(rows) + name for name in ("word", "bits")
    )

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(value, 6), F.lit(n_words))

    def bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
        )

    bitmap = hashes.groupBy(word_index(hashes[0]).alias(word_col)).agg(
        F.bit_or(bit_mask(hashes[0])).alias(bits_col)
    )
    is_set = (word_index(row_hash) == F.col(word_col)) & (
        bit_mask(row_hash).bitwiseAND(F.col(bits_col)) != 0
    )
    return rows.join(F.broadcast(bitmap), is_set, "left_semi"), rows.join(
        F.broadcast(bitmap), is_set, "left_anti"
    )
