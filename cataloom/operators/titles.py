"""The title table: one row per title, compacted from the dataset and updated from newly fetched pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cataloom.functions.dates import extract_date_parts, is_valid_date
from cataloom.functions.sql import comma_join, aliased_columns, with_columns
from cataloom.functions.text import is_known
from cataloom.operators.catalog import attach_details, override_staff
from cataloom.operators.records import SAVE_ORDER, read_jsonl
from cataloom.operators.skew import first_per_key
from cataloom.record import CARD_KEY, TITLE_COLUMNS

REPAIRED_COLUMNS = ("media_type", "director", "writers", "voice_actors")
STABLE_COLUMNS = ("title", "episodes", "air_date", "director", "media_type")

_IS_TYPE_MISSING = f"NOT {is_known('media_type')}"
_IS_CAST_MISSING = "coalesce(array_size(voice_actors), 0) = 0"


def get_title_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the records with a non-empty ``detail_url``, parsing only that field and ``columns``."""
    return read_jsonl(lines, ["detail_url", *columns]).filter("detail_url <> ''")


def build_current_catalog(
    lines: DataFrame, columns: Sequence[str] = TITLE_COLUMNS
) -> DataFrame:
    """Return the latest record for each title, with its record count and first and last seen timestamps.

    Supports batch and streaming input. Selecting fewer ``columns`` reduces the shuffle size.
    If ``lines`` has a ``batch_id`` column, later commits take precedence regardless of timestamp.
    """
    order_by = comma_join(
        ["batch_id", *SAVE_ORDER] if "batch_id" in lines.columns else SAVE_ORDER
    )
    stats = {
        "n_records": "count(*)",
        "first_seen": "min(appended_at)",
        "last_seen": "max(appended_at)",
    }
    return (
        get_title_records(lines, columns)
        .groupBy("detail_url")
        .agg(
            *aliased_columns(
                newest=f"max_by(struct({comma_join(columns)}), struct({order_by}))",
                **stats,
            )
        )
        .selectExpr("detail_url", "newest.*", *stats)
    )


def upsert_catalog(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the upserted row and merge ``action`` for each title in ``updates``.

    A title's first card overwrites all its title fields; other columns of ``existing`` are preserved.
    """
    fields = f"struct({comma_join(TITLE_COLUMNS)})"
    keyed = updates.filter("detail_url <> ''").selectExpr(
        "detail_url", *CARD_KEY, f"{fields} AS fresh"
    )
    deduplicated = first_per_key(keyed, ["detail_url"], CARD_KEY).select(
        "detail_url", "fresh"
    )
    merged = with_columns(
        deduplicated.join(
            existing.selectExpr("*", "true AS is_stored"), "detail_url", "left"
        ),
        **{name: f"fresh.{name}" for name in TITLE_COLUMNS},
        action=f"if(is_stored, if(fresh <=> {fields}, 'unchanged', 'updated'), 'inserted')",
    )
    return merged.drop("is_stored", "fresh")


def incomplete_titles(titles: DataFrame) -> DataFrame:
    """Return the titles with a missing media type or cast."""
    return titles.filter(f"{_IS_TYPE_MISSING} OR {_IS_CAST_MISSING}")


def repair_enrichment(incomplete: DataFrame, details: DataFrame) -> DataFrame:
    """Backfill ``incomplete`` titles from their page details and add an ``outcome`` column."""
    fields = f"struct({comma_join(REPAIRED_COLUMNS)})"
    repaired = with_columns(
        override_staff(
            attach_details(with_columns(incomplete, as_saved=fields), details)
        ),
        media_type=f"if({_IS_TYPE_MISSING} AND details IS NOT NULL, details.media_type, media_type)",
        voice_actors=f"if({_IS_CAST_MISSING} AND details.cast_ok, details.voice_actors, voice_actors)",
    )
    outcome = f"CASE WHEN details IS NULL THEN 'no_page' WHEN as_saved <=> {fields} THEN 'unchanged' ELSE 'changed' END"
    return repaired.selectExpr(*incomplete.columns, f"{outcome} AS outcome")


def find_conflicting_fields(lines: DataFrame) -> DataFrame:
    """Find stable fields with conflicting values across a title's records, and the most frequent value of each."""
    stack_args = comma_join(
        f"'{name}', {'string(nullif(episodes, 0))' if name == 'episodes' else name}"
        for name in STABLE_COLUMNS
    )
    return (
        get_title_records(lines, STABLE_COLUMNS)
        .selectExpr(
            "detail_url",
            f"stack({len(STABLE_COLUMNS)}, {stack_args}) AS (field, value)",
        )
        .filter(is_known("value"))
        .groupBy("detail_url", "field", "value")
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("detail_url", "field")
        .agg(
            *aliased_columns(
                n_values="count(*)",
                top_value="min_by(value, struct(-n, value))",
                top_count="max(n)",
                n_known="sum(n)",
            )
        )
        .filter("n_values >= 2")
    )


def parse_air_dates(titles: DataFrame) -> DataFrame:
    """Parse ``air_date`` into ``air_year``, ``air_month`` and ``air_day`` where available, and add ``date_state``."""
    parsed = with_columns(titles, numbers=extract_date_parts("air_date"))
    parsed = with_columns(
        parsed, numbers=f"if({is_valid_date('numbers')}, numbers, NULL)"
    )
    return with_columns(
        parsed,
        date_state=f"""CASE array_size(numbers) WHEN 3 THEN 'day' WHEN 2 THEN 'month' WHEN 1 THEN 'year'
            ELSE if({is_known("air_date")}, 'invalid', 'missing') END""",
        air_year="get(numbers, 0)",
        air_month="get(numbers, 1)",
        air_day="get(numbers, 2)",
    ).drop("numbers")
