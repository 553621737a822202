"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher 2011; Eppstein et al. 2011).

Each paragraph digest is inserted into one cell in each of a sketch's three rows. A cell stores the count of its
digests, their XOR, and the XOR of their checksums. Subtracting the sketches of two versions cancels their shared
paragraphs, regardless of document length. The difference is decoded by peeling: a pure cell (one with a single
digest) yields that digest, and removing it from its other cells exposes more pure cells. Everything runs as
per-row Spark SQL expressions, and sketches are sparse: only non-empty cells are stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import comma_join, with_columns
from cataloom.llm.frames import unused_column_prefix, with_struct_fields

_ROWS = 3
# Cells per sketch row: the fingerprint width, which decodes about 60 differences, followed by the retry widths.
_WIDTH, *_LARGER_WIDTHS = (32 * 4**exponent for exponent in range(13))
# Decoding fails if the sketch is still non-empty after this many peeling rounds.
_PEEL_ROUNDS = 24
_EMPTY_DIGESTS = "CAST(array() AS array<bigint>)"


def fingerprint(
    docs: DataFrame, text_column: str = "text", prefix: str = ""
) -> DataFrame:
    """Add ``fingerprint`` (a JSON-serialized sketch of at most 96 cells) and ``digests`` (the paragraph hashes).

    Both column names are prefixed with ``prefix`` and replace existing columns of the same name. A paragraph is a
    non-empty line, hashed with XXH64. A text is treated as a set of paragraphs, so order and duplicates are ignored.
    A null text has no paragraphs. All rows are preserved, including duplicates, and empty input gives empty output.
    All paragraphs of a text are held in memory at once.
    """
    paragraphs = F.array_remove(F.split(F.coalesce(text_column, F.lit("")), "\n"), "")
    digests = F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )
    digests_df = with_struct_fields(docs, F.struct(digests.alias(f"{prefix}digests")))
    cells = _sum_entries(_entries(f"`{prefix}digests`", 1, _WIDTH))
    sketch_json = F.expr(
        f"to_json(transform({cells}, _c -> array(_c.cell, _c.n, _c.digest, _c.checksum)))"
    )
    return with_struct_fields(
        digests_df, F.struct(sketch_json.alias(f"{prefix}fingerprint"))
    )


def compare_versions(pairs: DataFrame, old_prefix: str, new_prefix: str) -> DataFrame:
    """Add or replace diff columns for two versions, identified by the column prefixes passed to ``fingerprint``.

    ``removed`` and ``added`` are the digests of paragraphs found in only one version, in ascending order.
    ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both are empty. ``n_cells`` is the size of
    the sketch that was successfully decoded. The fingerprints are tried first. The digests are read only if peeling
    stalls, to retry with a sketch four times larger each time. Results are null if a required fingerprint or digest
    array is null.
    """
    temp_prefix = unused_column_prefix(pairs)
    old_col, new_col, initial_col, final_col = (
        temp_prefix + name for name in ("before", "after", "first", "last")
    )
    df = _with_values(
        pairs,
        **{
            old_col: _read(f"`{old_prefix}fingerprint`"),
            new_col: _read(f"`{new_prefix}fingerprint`"),
        },
    )
    df = _with_values(
        df, **{initial_col: _peel_sketch(_subtract_sketch(old_col, new_col), _WIDTH)}
    )

    larger_sketches = (
        _sum_entries(_entries(f"`{prefix}digests`", 1, "_width"))
        for prefix in (old_prefix, new_prefix)
    )
    retry_expr = _peel_sketch(_subtract_sketch(*larger_sketches), "_width")
    retry_lambda = (
        f"(_tried, _width) -> if(size(_tried.cells) > 0, {retry_expr}, _tried)"
    )
    df = _with_values(
        df,
        **{
            final_col: f"aggregate(array({comma_join(_LARGER_WIDTHS)}), {initial_col}, {retry_lambda})"
        },
    )

    n_old = f"aggregate({old_col}, 0L, (_sum, _c) -> _sum + _c.n) / {_ROWS}"
    result_exprs = {
        "removed": f"sort_array({final_col}.removed)",
        "added": f"sort_array({final_col}.added)",
        "likeness": f"coalesce(try_divide({n_old} - size({final_col}.removed), {n_old} + size({final_col}.added)), 1D)",
        "n_cells": f"{_ROWS} * {final_col}.width",
    }
    output_exprs = {
        name: f"if(size({final_col}.cells) = 0, {expr}, NULL)"
        for name, expr in result_exprs.items()
    }
    return with_columns(df, **output_exprs).drop(
        old_col, new_col, initial_col, final_col
    )


def _with_values(rows: DataFrame, **expressions: str) -> DataFrame:
    return with_struct_fields(
        rows,
        F.struct(*(F.expr(expr).alias(name) for name, expr in expressions.items())),
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _cell(index: str, count: object, digest: str, checksum: str) -> str:
    return f"named_struct('cell', {index}, 'n', {count}, 'digest', {digest}, 'checksum', {checksum})"


def _read(sketch_json: str) -> str:
    cell = _cell("int(_c[0])", "int(_c[1])", "_c[2]", "int(_c[3])")
    return f"transform(from_json({sketch_json}, 'array<array<bigint>>'), _c -> {cell})"


def _entries(digests: str, sign: int, width: object) -> str:
    """Build SQL for the cell entries that insert each digest, or delete it if ``sign`` is -1."""
    indices = (
        f"int({row} * {width} + pmod(xxhash64(_d, {row}), {width}))"
        for row in range(_ROWS)
    )
    return f"flatten(transform({digests}, _d -> array({comma_join(_cell(idx, sign, '_d', 'hash(_d)') for idx in indices)})))"


def _sum_entries(entries: str) -> str:
    """Build SQL that aggregates entries by cell into a sketch. Sorting keeps this near linear in the entry count."""
    boundaries = "filter(sequence(0, size(_all)), _i -> NOT get(_all, _i - 1).cell <=> get(_all, _i).cell)"
    merged_cell = _cell(
        "_a.cell",
        "_a.n + _all[_i].n",
        "_a.digest ^ _all[_i].digest",
        "_a.checksum ^ _all[_i].checksum",
    )
    group_sum = f"aggregate(sequence(_cuts[_k] + 1, _end - 1), _all[_cuts[_k]], (_a, _i) -> {merged_cell})"
    group_sum = f"if(_end - _cuts[_k] = 1, _all[_cuts[_k]], {group_sum})"
    cells = f"transform(slice(_cuts, 2, size(_cuts)), (_end, _k) -> {group_sum})"
    non_empty_cells = (
        f"filter({cells}, _c -> _c.n <> 0 OR _c.digest <> 0L OR _c.checksum <> 0)"
    )
    return _let(
        "_all", f"sort_array({entries})", _let("_cuts", boundaries, non_empty_cells)
    )


def _subtract_sketch(left: str, right: str) -> str:
    negated = _cell("_c.cell", "-_c.n", "_c.digest", "_c.checksum")
    return _sum_entries(f"concat({left}, transform({right}, _c -> {negated}))")


def _peel_sketch(difference: str, width: object) -> str:
    """Build SQL that peels a difference sketch, returning the recovered digests and any remaining ``cells``."""

    def build_state(cells: str, removed: str, added: str) -> str:
        return f"named_struct('cells', {cells}, 'removed', {removed}, 'added', {added}, 'width', {width})"

    def get_pure_digests(sign: int) -> str:
        cells = f"filter(_state.cells, _c -> _c.n = {sign} AND _c.checksum = hash(_c.digest))"
        return f"array_distinct({cells}.digest)"

    remaining = _sum_entries(
        f"concat(_state.cells, {_entries('_out[0]', -1, width)}, {_entries('_out[1]', 1, width)})"
    )
    step = build_state(
        remaining, "concat(_state.removed, _out[0])", "concat(_state.added, _out[1])"
    )
    step = _let("_out", f"array({get_pure_digests(1)}, {get_pure_digests(-1)})", step)
    can_peel = (
        "exists(_state.cells, _c -> abs(_c.n) = 1 AND _c.checksum = hash(_c.digest))"
    )
    initial_state = build_state(difference, _EMPTY_DIGESTS, _EMPTY_DIGESTS)
    return f"aggregate(sequence(1, {_PEEL_ROUNDS}), {initial_state}, (_state, _round) -> if({can_peel}, {step}, _state))"
