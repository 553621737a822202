"""Deduplicate stored HTTP attempts to the final response per URL and parse the response bodies."""

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cataloom.functions.extractors import Extractor
from cataloom.functions.sql import with_columns
from cataloom.operators.bloom import bloom_filter_rows
from cataloom.operators.markup import read_markup
from cataloom.operators.skew import last_per_key

# Sort order of the attempts for a URL, and the key used to deduplicate attempts.
FETCH_ORDER = ("fetched_at", "request_id", "attempt")
ATTEMPT_KEY = ("request_id", "attempt")

IS_USABLE = "status <=> 200"

# The fetcher's retry policy: these statuses and transport errors are retried up to five times.
RETRIED_STATUSES = (429, 500, 502, 503, 504)
MAX_ATTEMPTS = 6


def decode_bodies(captures: DataFrame) -> DataFrame:
    """Decode raw bodies as UTF-8 regardless of the declared charset, replacing invalid bytes with U+FFFD."""
    return captures.selectExpr(
        "capture_id",
        "url",
        "make_valid_utf8(string(body)) AS html",
        "is_valid_utf8(string(body)) AS valid_utf8",
    )


def keep_final_attempts(attempts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the latest attempt per URL and ``within`` keys, even if it failed and an earlier one succeeded."""
    return last_per_key(attempts, ["url", *within], FETCH_ORDER)


def get_final_responses(responses: DataFrame) -> DataFrame:
    """Return the final response per URL with a ``usable`` flag. The body is null for unusable responses."""
    return keep_final_attempts(_with_usable_body(responses)).selectExpr(
        "url",
        "request_id",
        "attempt",
        "fetched_at",
        "status",
        f"{IS_USABLE} AS usable",
        "html",
    )


def filter_usable_responses(responses: DataFrame) -> DataFrame:
    """Keep responses with status 200, dropping all other statuses and transport errors."""
    return responses.filter(IS_USABLE)


def attach_markup(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Join ``targets`` to their final responses on ``url``, dropping rows without a usable one.

    A Bloom filter on the target URLs prunes other responses at scan time. The join then reuses the shuffle
    that selects the final responses, so only the markup of target pages is shuffled, and only once.
    """
    final_responses = get_final_responses(bloom_filter_rows(responses, targets, "url"))
    return targets.hint("merge").join(filter_usable_responses(final_responses), "url")


def parse_attempts(
    responses: DataFrame, extractors: Sequence[Extractor], within: Sequence[str] = ()
) -> DataFrame:
    """Replace each body with its extracted fields, as input for ``keep_final_attempts`` with the same ``within``.

    Pages are parsed in the scan stage, so only the extracted fields are shuffled.
    Attempts superseded within the same batch are dropped before parsing, so a polled URL
    is parsed once per batch regardless of how often it was fetched.
    """
    return read_markup(
        _with_usable_body(responses),
        extractors,
        thin=partial(_get_last_attempt_indices, ["url", *within]),
    )


def parse_final_responses(responses: DataFrame, *extractors: Extractor) -> DataFrame:
    """Return one row per URL with its final status and, for usable responses, the extracted fields."""
    return keep_final_attempts(parse_attempts(responses, extractors))


def _with_usable_body(responses: DataFrame) -> DataFrame:
    return with_columns(responses, html=f"if({IS_USABLE}, coalesce(html, ''), NULL)")


def _get_last_attempt_indices(keys: list[str], batch: pa.RecordBatch) -> Iterable[int]:
    indices = pc.sort_indices(batch, [(name, "ascending") for name in FETCH_ORDER])
    last_index_by_key = dict(
        zip(
            zip(*batch.select(keys).take(indices).to_pydict().values()),
            indices.to_pylist(),
        )
    )
    return last_index_by_key.values()
