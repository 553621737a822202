"""Test scalability properties, such as splitting skewed keys and avoiding HTML shuffles."""

import re
from functools import partial
from random import Random
from statistics import median

import pytest

from cataloom.functions import extractors
from cataloom.operators.bloom import bloom_filter_rows
from cataloom.operators.ordering import (
    group_total,
    last_before,
    flag_median_rows,
    next_value,
    row_number,
    scan_ordered,
    sum_before,
)
from cataloom.operators.skew import skew_join
from cataloom.plans import dataset, fetching, list_pages, quality, title_pages
from cataloom.site import RANKED_CARDS
from cataloom.sources.keyed_table import KeyedTable
from cataloom.streaming import details
from tests.support.frames import (
    assert_rows,
    get_executed_plan,
    sum_plan_metric,
    settings,
)
from tests.support.inputs import (
    SITE,
    add_file,
    detail_page,
    listing,
    response,
    write_tables,
)


@pytest.mark.parametrize("slice_by", [None, "id DIV 70"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_scans_match_native_window_functions(
    spark, many_partitions, keys, slice_by
):
    df = spark.range(2000).selectExpr(
        "id",
        "if(id % 3 = 0, id % 100, -1) AS key",
        "if(id % 401 = 5, id, NULL) AS rare",
    )
    result_df = scan_ordered(
        df,
        keys,
        ["id"],
        slice_by,
        number=row_number(),
        earlier=sum_before("rare"),
        carried=last_before("rare"),
        following=next_value("id"),
        total=group_total("id"),
    )
    partition_clause = "PARTITION BY key" if keys else ""
    preceding_window = f"OVER ({partition_clause} ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY id)",
        f"coalesce(sum(rare) {preceding_window}, 0)",
        f"last(rare, true) {preceding_window}",
        f"lead(id) OVER ({partition_clause} ORDER BY id)",
        f"sum(id) OVER ({partition_clause})",
    )
    assert_rows(result_df, expected_df.collect())


def test_flagged_rows_average_to_exact_median(spark, many_partitions):
    groups = [[1], [1, 1], [2, 0, 2], [1, 5, 1], [3, 1, 1, 1], [0, 1, 2, 3, 4, 5, 6]]
    rows = [
        (key, value**2, n)
        for key, weights in enumerate(groups)
        for value, n in enumerate(weights)
    ]
    flagged_df = flag_median_rows(
        spark.createDataFrame(rows, "key int, value int, n int"), ["key"], "value", "n"
    )
    expected = enumerate(
        median(v for k, v, n in rows if k == key for _ in range(n))
        for key in range(len(groups))
    )
    assert_rows(flagged_df.where("is_middle").groupBy("key").avg("value"), expected)


def test_skew_join_splits_hot_key_when_regular_join_does_not(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "sha1(string(id)) AS payload"
    )
    counts_df = df.groupBy("key").count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" not in get_executed_plan(df.join(counts_df, "key", "left"))
        assert "skew=true" in get_executed_plan(skew_join(df, counts_df, "key"))


@pytest.mark.parametrize(
    "query",
    [list_pages.base_records, title_pages.person_credits, fetching.markup_health],
)
def test_pages_are_parsed_once_and_before_any_shuffle(spark, sample_tables, query):
    _, upstream_plan = get_executed_plan(query(spark, sample_tables)).split(
        "MapInArrow"
    )
    assert "Exchange" not in upstream_plan.split("FileScan")[0]


@pytest.mark.parametrize(
    "query", [dataset.read_jsonl, quality.missing_profile, quality.duplicate_records]
)
def test_lines_are_parsed_once_and_inside_the_jvm(spark, sample_tables, query):
    plan = get_executed_plan(query(spark, sample_tables))
    assert plan.count("from_json") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_statuses_are_counted_without_reading_bodies(spark, sample_tables):
    assert "html" not in get_executed_plan(
        fetching.retry_outcomes(spark, sample_tables)
    )


def test_top_titles_are_limited_before_the_shuffle(spark, sample_tables):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(list_pages.top_titles(spark, sample_tables)),
    )


def test_list_page_html_is_shuffled_once(spark, sample_tables):
    pages_df = list_pages.attach_list_pages(spark, sample_tables)
    nodes = spark._jvm.PythonSQLUtils.explainString(
        pages_df._jdf.queryExecution(), "formatted"
    ).split("\n\n")
    assert (
        sum(
            bool(
                re.match(r"\s*\(\d+\) Exchange\nInput.*(html|valueWithExtremum)", node)
            )
            for node in nodes
        )
        == 1
    )


def test_shuffle_size_scales_with_pending_pages_not_archive_size(spark, tmp_path):
    rng = Random(0)

    def make_responses(paths) -> list[tuple]:
        return [
            response(rng.getrandbits(60), path, rng.randbytes(2000).hex())
            for path in paths
        ]

    def measure_shuffle_bytes(n_pending: int) -> int:
        pages_df = list_pages.attach_list_pages(spark, tables)
        assert pages_df.count() == n_pending
        return sum_plan_metric(pages_df, "Exchange", "dataSize")

    tables = write_tables(
        tmp_path,
        listings=[listing(1, 100)],
        responses=make_responses(f"/a?page={n}" for n in range(101)),
    )
    baseline_bytes = measure_shuffle_bytes(100)
    add_file(
        tmp_path,
        "responses",
        make_responses(f"/subject/{number}" for number in range(3000)),
    )
    assert measure_shuffle_bytes(100) < 1.05 * baseline_bytes
    add_file(tmp_path, "progress", [(1, page, 1) for page in range(91)])
    assert measure_shuffle_bytes(10) < 0.15 * baseline_bytes


@pytest.mark.parametrize(
    ("max_words", "most_others"), [(1, 19_000), (200, 400), (1 << 21, 2)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_words, most_others):
    filtered_df = bloom_filter_rows(
        spark.range(20_000), spark.range(0, 20_000, 20), "id", max_words
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 > 0)"
    ).first()
    assert true_positives == 1000 and false_positives <= most_others


def test_html_entities_trigger_parsing_only_if_they_could_encode_an_id(spark):
    cases = [
        ("it&#39;s &#980;", False),
        ("<ul id=&#098;rowserItemList>", True),
        ("<ul id=browserItem&#X4C;ist>", True),
    ]
    pages_df = spark.createDataFrame(cases, "html string, wanted boolean")
    assert_rows(
        pages_df.selectExpr("html", extractors.cards(RANKED_CARDS).applies), cases
    )


def test_large_batch_of_title_details_is_written_once(spark, tmp_path, monkeypatch):
    written_runs = []

    class SpyKeyedTable(KeyedTable):
        def _write(self, *args):
            written_runs.append(super()._write(*args))
            return written_runs[-1]

    def stream_media_types():
        return title_pages.stream_title_details(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).select("url", "media_type")

    monkeypatch.setattr(details, "KeyedTable", partial(SpyKeyedTable, rows_per_slice=5))
    add_file(
        tmp_path,
        "responses",
        [response(n, f"/subject/{n}", detail_page("TV")) for n in range(30)],
    )
    assert_rows(
        stream_media_types(), [(f"{SITE}/subject/{n}", "TV") for n in range(30)]
    )
    assert [(run.n_rows, run.n_slices) for run in written_runs] == [(30, 6), (30, 6)]
    late_rows = [
        response(30 + n, f"/subject/{n}", detail_page("OVA"), hour=hour)
        for n, hour in enumerate((1, -1))
    ]
    add_file(tmp_path, "responses", late_rows)
    assert_rows(
        stream_media_types(),
        [(f"{SITE}/subject/{n}", "TV" if n else "OVA") for n in range(30)],
    )
