"""Measure how far term distributions diverge between sources in the same language.

Each source assigns every term in its language a share: a smoothed relative frequency scaled to an integer. All terms
missing from the source get the same share, its floor. With ``h`` the higher floor of two sources, their L1 distance
over the full vocabulary is

    sum |p - h|  +  sum |q - h|  -  2 * sum max(min(p, q) - h, 0)

The first two sums only need each source's share histogram. The correction only involves terms present in both sources.
Each term is stored as a sparse row of its shares, ordered by source, and the rows are inserted into an FP-tree (Han,
Pei and Yin, SIGMOD 2000). Corrections are then computed once per (node, ancestor) pair for all terms on a shared path.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import aliased_columns, with_columns
from cataloom.llm.packed import is_run_start
from cataloom.llm.texts import ASCII_NON_LETTER_TRANSLATION, Words, chunk_slices, utf8
from cataloom.operators.skew import skew_join
from cataloom.session import register_pickle_by_value
from cataloom.workspace import materialize

# Term counts are pre-aggregated over text blocks of this size before the shuffle.
_BLOCK_BYTES = 16 << 20
_TERM_COUNTS_SCHEMA = "lang string, term binary, uses array<struct<source: string, n: bigint, n_documents: bigint>>"
_PAIR_KEY = ("lang", "first", "second")


def audit_sources(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    scale: int = 10**9,
    top_terms: int = 50,
) -> DataFrame:
    """Compare each ``source`` with the others in its ``lang``, returning ``part``, ``item``, ``value`` and ``rank``.

    ``text`` is tokenized on non-letter ASCII characters, with A-Z lowercased. A language's vocabulary is the V terms
    that appear in at least ``min_documents`` of its rows. Given N occurrences of vocabulary terms, a term that occurs
    n times has the share ``1 + floor(scale * (n + smoothing) / (N + smoothing * V))``. All arithmetic is exact.

    When ``part`` is ``pair``, the item is another source and the value is the L1 distance between the two sources'
    shares over the vocabulary. When it is ``term``, the items are the ``top_terms`` terms present in the source whose
    share most exceeds the language-wide share. Rows are ranked by descending value, with ties broken by item byte order.

    Null text, language and source values are treated as empty strings. Sources with no vocabulary terms are still
    compared; if the language's vocabulary is empty, all distances are 0. Rows are not deduplicated, other columns are
    ignored, and empty input returns no rows. Each task holds 16 MB of text or one whole document, plus its tokens.
    """
    if smoothing < 1 or scale < 1:
        raise ValueError("smoothing and scale must be positive.")
    register_pickle_by_value()

    def share_expr(count: str, total: str) -> str:
        denominator = f"nullif({total} + {smoothing} * vocabulary, 0)"
        return f"coalesce(1 + CAST({count} + {smoothing} AS decimal(18)) * {scale}BD DIV {denominator}, 0)"

    texts = docs.select(
        *aliased_columns(lang="coalesce(lang, '')", source="coalesce(source, '')"),
        utf8("text").alias("text"),
    )
    counts = materialize(_filtered_term_counts(texts, min_documents), "term-counts")
    sources = materialize(
        with_columns(_sources(texts, counts), floor=share_expr("0", "total")), "sources"
    )
    shares = with_columns(
        skew_join(counts, sources, ["lang", "source"], "inner"),
        share=share_expr("n", "total"),
        share_in_lang=share_expr("n_in_lang", "total_in_lang"),
    )
    overrepresented = shares.filter("share > share_in_lang")
    terms = _rank_items(
        overrepresented.selectExpr(
            "lang", "source", "term AS item", "share - share_in_lang AS value"
        ),
        "term",
    )
    return _rank_items(_pairwise_distances(shares, sources), "pair").union(
        terms.filter(f"rank <= {top_terms}")
    )


def _filtered_term_counts(texts: DataFrame, min_documents: int) -> DataFrame:
    """Count terms per source (``n``) and per language (``n_in_lang``), dropping those below ``min_documents``."""
    term_window = "OVER (PARTITION BY lang, term)"
    counts = (
        texts.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA)
        .selectExpr("lang", "string(term) AS term", "uses")
        .repartition("lang", "term")
        .selectExpr("lang", "term", "inline(uses)")
        .groupBy("lang", "term", "source")
        .agg(*aliased_columns(n="sum(n)", n_documents="sum(n_documents)"))
    )
    flagged = with_columns(
        counts,
        n_in_lang=f"sum(n) {term_window}",
        is_kept=f"sum(n_documents) {term_window} >= {min_documents}",
        is_first_use=f"source = min(source) {term_window}",
    )
    return flagged.filter("is_kept").drop("is_kept", "n_documents")


def _sources(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return one row per language and source, with totals for both and the source's ``number`` within the language."""
    lang_window = "OVER (PARTITION BY lang)"
    totals = (
        texts.select("lang", "source")
        .unionByName(counts, allowMissingColumns=True)
        .groupBy("lang", "source")
        .agg(
            *aliased_columns(
                total="coalesce(sum(n), 0)",
                n_terms="count(n)",
                n_first_uses="count_if(is_first_use)",
            )
        )
    )
    return with_columns(
        totals,
        number="row_number() OVER (PARTITION BY lang ORDER BY source)",
        n_sources=f"int(count(*) {lang_window})",
        vocabulary=f"sum(n_first_uses) {lang_window}",
        total_in_lang=f"sum(total) {lang_window}",
    ).drop("n_first_uses")


def _pairwise_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the L1 distance (``value``) from each ``source`` to every other source (``item``) in its language."""
    corrections = _shared_term_rows(shares).mapInArrow(
        _compute_corrections, "lang string, first int, second int, value bigint"
    )
    pairs = (
        _distances_to_floors(shares, sources)
        .unionByName(corrections, allowMissingColumns=True)
        .groupBy(*_PAIR_KEY)
        .agg(
            *aliased_columns(one="min(source)", other="max(source)", value="sum(value)")
        )
    )
    return pairs.selectExpr(
        "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
    )


def _distances_to_floors(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """For each (source, partner) pair, compute the L1 distance from the source's shares to the pair's higher floor.

    The floors are sorted together with the source's share histogram, so running sums give all distances at once.
    Because the shares sum to little more than ``scale``, a histogram has at most about ``sqrt(2 * scale)`` rows.
    """
    histograms = (
        shares.selectExpr("lang", "source", "share AS level", "1L AS n")
        .union(sources.selectExpr("lang", "source", "floor", "vocabulary - n_terms"))
        .groupBy("lang", "source", "level")
        .agg(*aliased_columns(n="sum(n)"))
    )
    repartitioned = sources.repartition(
        int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "lang",
        "source",
    )
    pairs = repartitioned.selectExpr(
        "*", "explode(array_remove(sequence(1, n_sources), number)) AS partner"
    )
    floors = sources.selectExpr("lang", "number AS partner", "floor AS partners_floor")
    pair_floors = skew_join(pairs, floors, ["lang", "partner"], "inner").selectExpr(
        "lang",
        "source",
        "greatest(floor, partners_floor) AS level",
        "0L AS n",
        "least(number, partner) AS first",
        "greatest(number, partner) AS second",
    )

    def sum_above_minus_below(expr: str) -> str:
        partition_spec = "PARTITION BY lang, source"
        return f"(sum({expr}) OVER ({partition_spec}) - 2 * sum({expr}) OVER ({partition_spec} ORDER BY level))"

    distance_expr = (
        f"{sum_above_minus_below('n * level')} - level * {sum_above_minus_below('n')}"
    )
    distances = with_columns(
        pair_floors.unionByName(histograms, allowMissingColumns=True),
        value=distance_expr,
    )
    return distances.filter("first IS NOT NULL").select(*_PAIR_KEY, "source", "value")


def _shared_term_rows(shares: DataFrame) -> DataFrame:
    """Count multi-source terms per distinct path as ``n_terms``, sorted so paths with a common prefix are adjacent."""
    return (
        shares.groupBy("lang", "term")
        .agg(
            *aliased_columns(
                path="sort_array(collect_list(struct(number, share, floor)))"
            )
        )
        .filter("size(path) > 1")
        .groupBy("lang", "path")
        .agg(*aliased_columns(n_terms="count(*)"))
        # Range partitioning samples keys to the driver, so the key size must not grow with the number of sources.
        .repartitionByRange("lang", F.slice("path", 1, 2), F.xxhash64("path"))
        .sortWithinPartitions("lang", "path")
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    return items.selectExpr(
        "lang", "source", f"'{part}' AS part", "item", "value", rank_expr
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Sort so that each block spans fewer languages and sources, and therefore fewer distinct terms.
        sort_order = pc.sort_indices(
            batch, [("lang", "ascending"), ("source", "ascending")]
        )
        batch = batch.take(sort_order)
        yield from (
            _count_block(batch[block])
            for block in chunk_slices(batch["text"], _BLOCK_BYTES)
        )


def _count_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row of counts per language and term. ``docs`` must be sorted by language and source."""
    words = Words(docs["text"].to_pylist(), ASCII_NON_LETTER_TRANSLATION)
    token_ids, terms = words.numbered()
    keys = token_ids * np.int64(len(docs)) + np.repeat(
        np.arange(len(docs), dtype=np.int32), words.counts
    )
    del words
    keys, term_counts = np.unique(keys, return_counts=True)
    term_idx, doc_idx = np.divmod(keys, len(docs))

    lang_ids, source_ids = (
        docs[name].dictionary_encode().indices.to_numpy() for name in ("lang", "source")
    )
    is_row_start = is_run_start(term_idx) | is_run_start(lang_ids[doc_idx])
    run_starts = np.flatnonzero(is_row_start | is_run_start(source_ids[doc_idx]))
    source_counts = pa.StructArray.from_arrays(
        [
            docs["source"].take(doc_idx[run_starts]),
            np.add.reduceat(term_counts, run_starts),
            np.diff(run_starts, append=len(keys)),
        ],
        names=["source", "n", "n_documents"],
    )
    offsets = np.append(
        np.flatnonzero(is_row_start[run_starts]), len(run_starts)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "lang": docs["lang"].take(doc_idx[is_row_start]),
            "term": terms.take(term_idx[is_row_start]).cast(pa.binary()),
            "uses": pa.ListArray.from_arrays(offsets, source_counts),
        }
    )


class PatternTree:
    """One FP-tree per language, stored as arrays indexed by node. Each node is a (source, share) pair.

    ``rows`` has the columns ``lang``, ``path`` and ``n_terms``. A row only shares prefix nodes with the previous row,
    so sorted input produces the smallest tree. A node's ``n_terms`` counts the terms whose paths pass through it.
    """

    def __init__(self, rows: pa.RecordBatch):
        items = rows["path"].flatten()
        langs = rows["lang"].dictionary_encode()
        source_ids, shares, floors = (
            items.field(name).to_numpy() for name in ("number", "share", "floor")
        )
        lengths = rows["path"].value_lengths().to_numpy()
        n_terms = rows["n_terms"].to_numpy()
        lang_ids = langs.indices.to_numpy()

        # Insert all paths together, one level at a time. Root nodes have negative IDs.
        row_idx, item_idx, parents = (
            np.arange(len(rows)),
            np.cumsum(lengths) - lengths,
            -1 - lang_ids.astype(np.int64),
        )
        levels, n_nodes = [], 0
        for depth in range(lengths.max()):
            row_idx, item_idx, parents = (
                values[lengths[row_idx] > depth]
                for values in (row_idx, item_idx, parents)
            )
            is_new_node = (
                is_run_start(parents)
                | is_run_start(source_ids[item_idx])
                | is_run_start(shares[item_idx])
            )
            starts = np.flatnonzero(is_new_node)
            levels.append(
                (
                    parents[starts],
                    item_idx[starts],
                    lang_ids[row_idx[starts]],
                    np.add.reduceat(n_terms[row_idx], starts),
                )
            )
            item_idx, parents, n_nodes = (
                item_idx + 1,
                n_nodes + np.cumsum(is_new_node) - 1,
                n_nodes + len(starts),
            )
        self.parent, item_idx, self._lang, self.n_terms = map(
            np.concatenate, zip(*levels)
        )
        self._number = source_ids[item_idx]
        self._share = shares[item_idx]
        self._floor = floors[item_idx]
        self._langs = langs.dictionary

    def corrections(self) -> Iterator[pa.RecordBatch]:
        """Yield partial corrections (``value``) to add to the distance of each (``lang``, ``first``, ``second``) key."""
        nodes = np.flatnonzero(self.parent >= 0)
        ancestors = self.parent[nodes]
        while len(nodes):
            min_share = np.minimum(self._share[nodes], self._share[ancestors])
            overlap = np.maximum(
                min_share - np.maximum(self._floor[nodes], self._floor[ancestors]), 0
            )
            columns = (
                self._lang[nodes],
                self._number[ancestors],
                self._number[nodes],
                -2 * overlap * self.n_terms[nodes],
            )
            by_pair = pa.table(columns, names=[*_PAIR_KEY, "value"]).group_by(
                _PAIR_KEY, use_threads=False
            )
            for sums in by_pair.aggregate([("value", "sum")]).to_batches():
                columns = [
                    self._langs.take(sums["lang"]),
                    sums["first"],
                    sums["second"],
                    sums["value_sum"],
                ]
                yield pa.record_batch(columns, names=[*_PAIR_KEY, "value"])
            has_next_ancestor = self.parent[ancestors] >= 0
            nodes = nodes[has_next_ancestor]
            ancestors = self.parent[ancestors[has_next_ancestor]]


def _compute_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield from PatternTree(batch).corrections()
