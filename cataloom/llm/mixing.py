"""Mix sources to target weights using hash-threshold sampling.

Each document gets a deterministic sampling hash (``draw``). A source is repeated in full as often as its target
allows, and the remainder is sampled with a threshold on that hash. The threshold comes from a histogram of sizes
by the hash's leading bits, refining only the bucket where the budget is reached. Documents are never sorted,
and no task receives more of a source than its histogram. Samples are nested: the mix for a smaller budget is a
subset of the mix for a larger one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cataloom.functions.sql import aliased_columns, with_columns
from cataloom.llm.frames import join_lookup, unused_column_prefix
from cataloom.operators.ordering import scan_ordered, sum_before
from cataloom.workspace import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 60
_BITS_PER_LEVEL = 12

# Weights keyed by source, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def draw(*key_columns: Column | str, seed: int = 0) -> Column:
    """Return a deterministic sampling hash of a document's key columns, by default ``doc_id`` and ``text``."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *(key_columns or ("doc_id", "text"))), 64 - _DRAW_BITS
    )


def with_size(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace ``size``, the number of words delimited by ASCII whitespace, or 0 for a null text."""
    return docs.withColumn(
        "size",
        F.coalesce(F.regexp_count(text_column, F.lit(_WORD)), F.lit(0)).cast("bigint"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 3,
) -> DataFrame:
    """Return the ``source_size``, ``target``, full ``passes`` and ``threshold`` for each ``source`` and ``budget``.

    ``sizes`` has a ``source``, ``size`` and ``draw`` per document and is scanned several times. A budget is a
    multiple of the total size and is allocated to sources by weight. Each target is capped at ``max_passes`` times
    its source's size. The excess is redistributed, or dropped if no source has capacity. A null source is treated
    like any other, a source without a weight gets no allocation, and a null size counts as 0.

    Each source gets as close to its target as a threshold allows: within half a document. Documents with the
    same ``draw``, such as duplicate rows, count as one and are sampled together.
    """
    sizes = sizes.select("source", F.coalesce("size", F.lit(0)).alias("size"), "draw")
    sources = materialize(
        sizes.groupBy("source").agg(*aliased_columns(source_size="sum(size)")),
        "sources",
    )
    sources = materialize(_with_weight(sources, weights), "weighted-sources")
    targets = reduce(
        DataFrame.union,
        (
            _allocate_budget(sources, float(budget), max_passes)
            for budget in set(budgets)
        ),
    )
    targets = with_columns(
        targets, passes="coalesce(int(try_divide(target, source_size)), 0)"
    )
    remainders = targets.selectExpr(
        "source", "budget", "target - passes * source_size AS wanted"
    ).filter("wanted > 0")
    plan = join_lookup(
        targets,
        _find_sampling_thresholds(sizes, remainders),
        source=F.col("source"),
        budget=F.col("budget"),
    )
    return materialize(plan.fillna(0, "threshold"), "mix-plan")


def apply_plan(
    docs: DataFrame, plan: DataFrame, sampling_hash: Column, budget: float = 1.0
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix for ``budget``, plus its ``source_size`` and ``target``.

    Documents whose source is missing from the plan get 0 copies and nulls in the other two columns.
    """
    rule_column = unused_column_prefix(docs)
    rules = plan.filter(F.col("budget") == budget)
    rules = rules.select(
        "source",
        "source_size",
        "target",
        F.struct("passes", "threshold").alias(rule_column),
    )
    copies = F.coalesce(
        F.col(rule_column)["passes"]
        + (sampling_hash < F.col(rule_column)["threshold"]).cast("int"),
        F.lit(0),
    )
    return (
        join_lookup(docs, rules, source=F.col("source"))
        .withColumn("copies", copies)
        .drop(rule_column)
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus according to ``plan_mix``, returning one row per copy, numbered from 1 in ``copy``.

    Any existing ``copy`` column is replaced. Null texts have no words, duplicate rows get the same number of copies,
    and empty input returns no rows. Counting a text's words holds all of them in memory at once.
    """
    sampling_hash = draw(seed=seed)
    sizes = with_size(docs.select("source", "text", sampling_hash.alias("draw"))).drop(
        "text"
    )
    plan = plan_mix(materialize(sizes, "sizes"), weights, [budget], max_passes)
    rows = docs.select(
        "source", sampling_hash.alias("draw"), F.struct("*").alias("row")
    )
    sampled = apply_plan(rows, plan, F.col("draw"), budget).filter("copies > 0")
    repeated = sampled.select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    return repeated.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0.")
    if isinstance(weights, Mapping):
        lookup = sources.sparkSession.createDataFrame(
            list(zip(weights, values)), "source string, weight double"
        )
        return join_lookup(sources, lookup, source=F.col("source")).fillna(
            0.0, "weight"
        )
    flagged = with_columns(sources, is_null="source IS NULL")
    ranked = scan_ordered(flagged, [], ["is_null", "source"], place=sum_before("1"))
    weight = F.lit(values)[(F.col("place") % len(values)).cast("int")]
    return ranked.select("source", "source_size", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    cap = max_passes * F.col("source_size")
    weight = F.col("weight")
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * rate
        total, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or n_capped == prev_n_capped:
            target = F.least(cap.cast("double"), weight * rate)
            return sources.select(
                "source",
                F.lit(budget).alias("budget"),
                "source_size",
                target.alias("target"),
            )
        rate = max(rate, (budget * total - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _find_sampling_thresholds(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source and budget, find the ``draw`` threshold whose cumulative size is closest to ``wanted``."""
    preceding_size = (
        "sum(size) OVER (PARTITION BY source, budget ORDER BY bucket) - size"
    )
    threshold = "CASE WHEN low < high THEN NULL WHEN 2 * (wanted - below) >= size THEN high + 1 ELSE low END"
    boundaries = remainders.withColumn("bucket", F.lit(0))
    resolved = []
    for shift in range(_DRAW_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        in_bucket = F.expr(
            f"source <=> its_source AND shiftright(draw, {shift + _BITS_PER_LEVEL}) = its_bucket"
        )
        histogram = (
            sizes.filter("size > 0")
            .join(
                boundaries.withColumnsRenamed(
                    {"source": "its_source", "bucket": "its_bucket"}
                ),
                in_bucket,
            )
            .groupBy(
                "source",
                "budget",
                "wanted",
                *aliased_columns(bucket=f"shiftright(draw, {shift})"),
            )
            .agg(*aliased_columns(size="sum(size)", low="min(draw)", high="max(draw)"))
        )
        cutoffs = with_columns(histogram, below=preceding_size).filter(
            "below < wanted AND wanted <= below + size"
        )
        cutoffs = with_columns(cutoffs, wanted="wanted - below", threshold=threshold)
        cutoffs = materialize(
            cutoffs.select("source", "budget", "bucket", "wanted", "threshold"),
            "boundaries",
        )
        resolved.append(
            cutoffs.filter("threshold IS NOT NULL").select(
                "source", "budget", "threshold"
            )
        )
        boundaries = cutoffs.filter("threshold IS NULL").drop("threshold")
        if boundaries.isEmpty():
            break
    return reduce(DataFrame.union, resolved)
