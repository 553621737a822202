"""Pair each document with the next one in Spark SQL, without an unpartitioned window."""

from pyspark.sql import DataFrame

from cataloom.functions.sql import aliased_columns
from cataloom.operators.ordering import last_before, scan_ordered
from cataloom.workspace import materialize_with_metrics

# A bucket holds the documents whose ids differ only in their lowest eight bits.
_ID_BUCKET = f"shiftright(coalesce(bigint(doc_id), {(1 << 63) - 1}L), 8)"


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` by ascending id, wrapping from the last document to the first.

    Null texts become empty strings, null ids sort last, and ties are broken by text. The first text of each id bucket
    is copied to the end of the previous bucket, so the window can be partitioned by bucket. With dense ids, few texts
    are shuffled twice.
    """
    rows = docs.selectExpr(
        "doc_id",
        "coalesce(text, '') AS text",
        f"{_ID_BUCKET} AS slice",
        "false AS is_guest",
    )
    first_texts = rows.groupBy("slice").agg(
        *aliased_columns(text="min_by(text, struct(doc_id IS NULL, doc_id, text))")
    )
    first_texts, metrics = materialize_with_metrics(
        first_texts, "first-texts", last_slice="coalesce(max(slice), 0)"
    )
    buckets = scan_ordered(
        first_texts.select("slice"), [], ["slice"], slice_before=last_before("slice")
    )
    boundary_rows = first_texts.join(buckets, "slice").selectExpr(
        "text",
        f"coalesce(slice_before, {metrics['last_slice']}L) AS slice",
        "true AS is_guest",
    )
    next_text_expr = "lead(text) OVER (PARTITION BY slice ORDER BY is_guest, doc_id NULLS LAST, text) AS next_text"
    paired = rows.unionByName(boundary_rows, allowMissingColumns=True).selectExpr(
        "*", next_text_expr
    )
    return paired.filter("NOT is_guest").select("doc_id", "text", "next_text")
