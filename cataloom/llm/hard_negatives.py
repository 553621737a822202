"""Exact hard negative mining for contrastive training: find rows of other labels that score close to a positive.

Each row is quantized once with ``bit_codes``. Positives and negatives then use the same search: an anchor's top-k rows
within score ranges (bands). Anchors and rows are partitioned into size-bounded blocks, and each task processes one pair
of blocks (a tile). The codes bound every score, so exact integer scores are only computed where the bounds overlap a band.

For the positive search, labels are first hashed into groups, each split into blocks according to its size. This avoids
shuffling anchors to other groups, while still spreading a heavily skewed label across many tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import comma_join, aliased_columns, with_columns
from cataloom.llm.bit_codes import Coded, BinaryQuantizer
from cataloom.llm.texts import slice_bytes
from cataloom.session import register_pickle_by_value
from cataloom.workspace import materialize, materialize_with_metrics

_INDEX_SCHEMA = """id bigint, label string, is_anchor boolean, vector binary,
    bits array<bigint>, alignments array<double>, remainder double"""
_HIT_COLUMNS = ("anchor", "band", "id", "score")
# Exclusive upper bound on scores, to prevent 64-bit overflow in sums.
_SCORE_LIMIT = 1 << 62
# The cumulative number of blocks searched grows by this factor each round.
_GROWTH_FACTOR = 16
# The top 1/N of candidates by estimated score are scored first to tighten the bands' lower bounds.
_CANDIDATES_PER_TRIAL = 32
# Maximum number of label hash groups. The driver collects two sizes per group.
_MAX_GROUPS = 1024


def mine_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    scale: int = 256,
    n_codes: int = 3,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from rows with an integer ``vec_id``, an ``embedding`` and a ``label``.

    Each component x is quantized to ``floor(scale * x)``, and a row's score is its inner product with the anchor. Rows
    are ranked by descending score, then ascending ID. An anchor's positives are the top ``n_positives`` rows with the
    same label and a different ID. Each positive gets the top ``n_negatives`` rows with other labels that score within
    ``percent_range`` of its score, so by default a positive with a score below zero gets none. The output columns are
    ``anchor_id``, ``positive_id``, ``rank`` (among that positive's negatives), ``negative_id``, ``positive_score`` and
    ``negative_score``. The cost is O(anchors * rows).

    Rows with a null ID, label, vector or component, or a non-finite component, are dropped. Shorter vectors are
    zero-padded, and a vector too large for 64-bit scores raises an error. Rows are not deduplicated, other columns
    are ignored, and empty input returns no rows. ``n_codes`` and ``block_bytes`` only affect performance.
    """
    if min(n_positives, n_negatives, n_codes) < 1:
        raise ValueError("n_positives, n_negatives and n_codes must be positive.")
    register_pickle_by_value()
    columns = aliased_columns(
        id="bigint(vec_id)", label="string(label)", vector="embedding"
    )
    rows = embeddings.select(
        *columns, is_anchor.eqNullSafe(True).alias("is_anchor")
    ).dropna()
    coder = BinaryQuantizer(
        rows.selectExpr("max(size(vector))").first()[0] or 1, n_codes
    )
    encoded = rows.mapInArrow(partial(_encode, coder, scale), _INDEX_SCHEMA).withColumn(
        "row", F.monotonically_increasing_id()
    )
    row_bytes = f"length(vector) + {8 * n_codes * (coder.n_words + 1) + 32}"
    size_exprs = {
        "rows": f"sum({row_bytes})",
        "anchors": f"sum(if(is_anchor, {row_bytes}, 0))",
    }
    index, total_bytes = materialize_with_metrics(
        encoded, "coded-vectors", **size_exprs
    )
    global_grid, label_grids = _plan_grids(index, size_exprs, total_bytes, block_bytes)

    anchors = index.filter("is_anchor").selectExpr("row AS anchor", "id AS anchor_id")
    unbounded_bands = with_columns(
        anchors, band="0L", low=f"{-_SCORE_LIMIT}L", high=f"{_SCORE_LIMIT}L"
    )
    low, high = (
        f"bigint(greatest(least({round_fn}(score * {percent}BD / 100), {_SCORE_LIMIT}), {-_SCORE_LIMIT}))"
        for round_fn, percent in zip(("ceil", "floor"), percent_range, strict=True)
    )
    positives = (
        _TiledSearch(index, coder, label_grids)
        .best(unbounded_bands, n_positives, same_label=True)
        .select(
            "anchor",
            *aliased_columns(
                band="bigint(rank)",
                positive_id="id",
                positive_score="score",
                low=low,
                high=high,
            ),
        )
    )
    negatives = _TiledSearch(index, coder, [global_grid]).best(
        positives.filter("low <= high"), n_negatives, same_label=False
    )
    triplets = negatives.join(positives, ["anchor", "band"]).join(anchors, "anchor")
    return triplets.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _BlockGrid(NamedTuple):
    """Row and anchor block counts for one label group. A group without anchors has no row blocks."""

    n_row_blocks: int = 0
    n_anchor_blocks: int = 1


def _label_group_expr(n_groups: int) -> str:
    return f"int(pmod(xxhash64(label), {n_groups}))"


def _plan_grids(
    index: DataFrame, size_exprs: dict[str, str], total: dict, block_bytes: int
) -> tuple[_BlockGrid, list[_BlockGrid]]:
    """Return the global grid and one grid per label group, whose blocks are no larger than the global grid's."""

    def count_blocks(n_bytes: int | None) -> int:
        return -(-(n_bytes or 1) // block_bytes)

    n_cores = index.sparkSession.sparkContext.defaultParallelism
    n_anchor_blocks = count_blocks(total["anchors"])
    global_grid = _BlockGrid(
        max(count_blocks(total["rows"]), n_cores // n_anchor_blocks), n_anchor_blocks
    )
    label_grids = [_BlockGrid()] * min(global_grid.n_row_blocks, _MAX_GROUPS)
    for group, row_bytes, anchor_bytes in (
        index.groupBy(F.expr(_label_group_expr(len(label_grids))))
        .agg(*aliased_columns(**size_exprs))
        .collect()
    ):
        if anchor_bytes:
            label_grids[group] = _BlockGrid(
                -(-global_grid.n_row_blocks * row_bytes // total["rows"]),
                count_blocks(anchor_bytes),
            )
    return global_grid, label_grids


@dataclass(frozen=True)
class _TiledSearch:
    """Top-k search that compares anchors only with rows in the same label group. ``grids`` has one entry per group."""

    index: DataFrame
    coder: BinaryQuantizer
    grids: list[_BlockGrid]

    def best(self, bands: DataFrame, n_wanted: int, same_label: bool) -> DataFrame:
        """Return ``id``, ``score`` and ``rank`` of the top rows scoring in [``low``, ``high``] per ``anchor`` and ``band``.

        Row blocks are searched in rounds of increasing size, each of which is materialized. Once a band has
        ``n_wanted`` hits, their lowest score becomes its lower bound. The number of shuffled hits therefore scales
        with the number of rounds rather than the number of blocks.
        """
        bands = bands.select("anchor", "band", "low", "high")
        top_hits = None
        n_searched = 0
        n_row_blocks = max(grid.n_row_blocks for grid in self.grids) or 1
        while n_searched < n_row_blocks:
            blocks = range(
                n_searched, min(max(n_searched, 1) * _GROWTH_FACTOR, n_row_blocks)
            )
            narrowed_bands = bands
            if top_hits is not None:
                thresholds = top_hits.filter(f"rank = {n_wanted}").select(
                    "anchor", "band", "score"
                )
                narrowed_bands = with_columns(
                    bands.join(thresholds, ["anchor", "band"], "left"),
                    low="greatest(low, score)",
                )
            hits = self._hits(
                narrowed_bands,
                blocks,
                partial(_search_tile, self.coder, n_wanted, same_label),
            )
            hits = hits if top_hits is None else hits.union(top_hits.drop("rank"))
            ranked = with_columns(
                hits,
                rank="row_number() OVER (PARTITION BY anchor, band ORDER BY score DESC, id)",
            )
            top_hits = materialize(ranked.filter(f"rank <= {n_wanted}"), "best-rows")
            n_searched = blocks.stop
        return top_hits

    def _hits(self, bands: DataFrame, blocks: range, search_tile: partial) -> DataFrame:
        """Replicate anchors across row blocks and rows across anchor blocks, then cogroup and search each tile."""

        def group_lookup_expr(values: Iterable[int]) -> str:
            return f"array({comma_join(values)})[{_label_group_expr(len(self.grids))}]"

        # Each group's tiles form a grid: its width is the number of row blocks, its height the number of anchor blocks.
        widths = [
            len(range(blocks.start, min(blocks.stop, grid.n_row_blocks)))
            for grid in self.grids
        ]
        heights = [grid.n_anchor_blocks for grid in self.grids]
        *offsets, n_tiles = accumulate(
            (width * height for width, height in zip(widths, heights)), initial=0
        )
        grid_exprs = {
            "corner": group_lookup_expr(offsets),
            "width": group_lookup_expr(widths),
            "height": group_lookup_expr(heights),
        }
        index_with_grid = with_columns(self.index, **grid_exprs).filter("width > 0")

        first_tile = "corner + int(pmod(xxhash64(row, 1), height)) * width"
        anchor_columns = aliased_columns(
            anchor="row",
            id="id",
            label="label",
            vector="vector",
            first_tile=first_tile,
            width="width",
        )
        anchors = (
            bands.groupBy("anchor")
            .agg(*aliased_columns(bands="collect_list(array(band, low, high))"))
            .join(index_with_grid.filter("is_anchor").select(*anchor_columns), "anchor")
            .selectExpr(
                "*", "explode(sequence(first_tile, first_tile + width - 1)) AS tile"
            )
            .drop("first_tile", "width")
        )
        n_row_blocks = group_lookup_expr(grid.n_row_blocks or 1 for grid in self.grids)
        rows = (
            with_columns(
                index_with_grid,
                block=f"int(pmod(xxhash64(row), {n_row_blocks})) - {blocks.start}",
            )
            .filter("block BETWEEN 0 AND width - 1")
            .selectExpr(
                "*",
                "explode(sequence(corner + block, corner + width * height - 1, width)) AS tile",
            )
            .drop("row", "is_anchor", "block", *grid_exprs)
        )
        left, right = (
            df.repartitionById(n_tiles or 1, "tile").groupBy("tile")
            for df in (anchors, rows)
        )
        schema = ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        return left.cogroup(right).applyInArrow(
            lambda anchors, rows: search_tile(anchors, rows), schema
        )


def _encode(
    coder: BinaryQuantizer, scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(1, (1 << 20) // coder.n_dimensions)
    for rows in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        values = np.zeros((len(rows), coder.n_dimensions))
        is_present = (
            np.arange(coder.n_dimensions)
            < rows["vector"].value_lengths().to_numpy()[:, None]
        )
        values[is_present] = (
            rows["vector"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        )
        is_valid = np.isfinite(values).all(axis=1)
        if not is_valid.any():
            continue
        values = np.floor(scale * values[is_valid])
        if np.square(values).sum(axis=1).max() >= _SCORE_LIMIT:
            raise ValueError(
                "A vector is too large for 64-bit scores; choose a smaller scale."
            )
        vectors = values.astype(np.min_scalar_type(-1 - int(np.abs(values).max())))
        codes = coder.encode(vectors)
        encoded_columns = {
            "vector": slice_bytes(
                vectors, np.arange(len(vectors) + 1) * vectors[0].nbytes
            ).cast(pa.binary()),
            "bits": _to_list_array(codes.bits.view(np.int64)),
            "alignments": _to_list_array(codes.alignments),
            "remainder": codes.remainders,
        }
        yield pa.record_batch(
            {name: rows[name].filter(is_valid) for name in ("id", "label", "is_anchor")}
            | encoded_columns
        )


def _search_tile(
    coder: BinaryQuantizer,
    n_wanted: int,
    same_label: bool,
    anchors: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    hits = [np.zeros((len(_HIT_COLUMNS), 0), np.int64)]
    if len(anchors) and len(rows):
        block = _Block(coder, rows)
        anchor_batches = anchors.select(["anchor", "id", "label", "bands"]).to_batches(
            1024
        )
        for anchor, vector in zip(
            (row for batch in anchor_batches for row in batch.to_pylist()),
            _vectors(coder, anchors),
        ):
            band_ids, lows, highs = np.array(anchor["bands"]).T
            band_idx, ids, scores = block.best(
                vector, anchor["label"], anchor["id"], same_label, lows, highs, n_wanted
            )
            hits.append(
                np.array(
                    [
                        np.full(len(ids), anchor["anchor"]),
                        band_ids[band_idx],
                        ids,
                        scores,
                    ]
                )
            )
    return pa.table(list(np.hstack(hits)), names=_HIT_COLUMNS)


class _Block:
    """A block of encoded rows, sorted by label."""

    def __init__(self, coder: BinaryQuantizer, rows: pa.Table):
        rows = rows.sort_by("label").combine_chunks()
        self._coder = coder
        self._ids = rows["id"].to_numpy()
        self._vectors = _vectors(coder, rows)
        bits = (
            _from_list_array(rows["bits"])
            .view(np.uint64)
            .reshape(coder.n_codes, coder.n_words, -1)
        )
        self._coded = Coded(
            bits, _from_list_array(rows["alignments"]), rows["remainder"].to_numpy()
        )
        labels = pc.run_end_encode(rows["label"].chunk(0))
        ends = labels.run_ends.to_pylist()
        self._of_label = dict(
            zip(labels.values.to_pylist(), map(slice, [0, *ends], ends))
        )

    def best(
        self,
        vector: np.ndarray,
        label: str,
        anchor_id: int,
        same_label: bool,
        lows: np.ndarray,
        highs: np.ndarray,
        n: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the band indices, IDs and scores of an anchor's top ``n`` rows in each band."""
        label_slice = self._of_label.get(label, slice(0, 0))
        search_slice = label_slice if same_label else slice(0, len(self._ids))
        estimates, errors = self._coder.estimate(vector, self._coded.part(search_slice))
        ids = self._ids[search_slice]
        vectors = self._vectors[search_slice]
        upper_bounds = estimates + errors
        is_candidate = (upper_bounds >= lows.min()) & (
            estimates - errors <= highs.max()
        )
        is_candidate[ids == anchor_id if same_label else label_slice] = False

        def score_and_rank(
            rows: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Return IDs, exact scores and per-band ranks (0 if outside the band) of in-range ``rows``, best first."""
            scores = np.einsum(
                "ij,j->i", vectors.take(rows, axis=0), vector.astype(np.int64)
            )
            order = np.flatnonzero((scores >= lows.min()) & (scores <= highs.max()))
            order = order[np.lexsort((ids[rows[order]], -scores[order]))]
            in_band = (lows[:, None] <= scores[order]) & (
                scores[order] <= highs[:, None]
            )
            return ids[rows[order]], scores[order], np.cumsum(in_band, axis=1) * in_band

        candidates = np.flatnonzero(is_candidate)
        if (n_trials := len(candidates) // _CANDIDATES_PER_TRIAL) >= n:
            _, scores, ranks = score_and_rank(
                candidates[np.argpartition(-estimates[candidates], n_trials)[:n_trials]]
            )
            lows, (full_bands, cutoff_idx) = lows.copy(), np.nonzero(ranks == n)
            lows[full_bands] = scores[cutoff_idx]
            candidates = candidates[upper_bounds[candidates] >= lows.min()]
        hit_ids, scores, ranks = score_and_rank(candidates)
        band_idx, hit_idx = np.nonzero((ranks > 0) & (ranks <= n))
        return band_idx, hit_ids[hit_idx], scores[hit_idx]


def _vectors(coder: BinaryQuantizer, rows: pa.Table) -> np.ndarray:
    """Decode the integer vectors in ``rows``. Each was stored in the narrowest dtype that fit its batch."""
    widths = pc.binary_length(rows["vector"]).to_numpy() // coder.n_dimensions
    vectors = np.zeros((len(rows), coder.n_dimensions), f"i{widths.max()}")
    for width in np.unique(widths):
        buffer = b"".join(rows["vector"].filter(widths == width).to_pylist())
        vectors[widths == width] = np.frombuffer(buffer, f"i{width}").reshape(
            -1, coder.n_dimensions
        )
    return vectors


def _to_list_array(values: np.ndarray) -> pa.Array:
    rows = values.reshape(-1, values.shape[-1]).T
    return pa.ListArray.from_arrays(
        np.arange(0, rows.size + 1, rows.shape[1], np.int32), rows.ravel()
    )


def _from_list_array(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1).T.copy()
