"""Test entity resolution for people using names, links and co-occurring credits."""

from statistics import fmean

from cataloom.operators.identities import resolve_people
from cataloom.plans import people, title_pages, titles
from cataloom.workspace import materialize
from tests.support.frames import assert_rows


def test_merges_name_variants_and_disambiguates_shared_names(spark):
    linked_casts = {
        "north": {"1": "Ann Lee", "2": "Bo", "3": "Cy"},
        "north2": {"1": "AnnLee", "2": "Bo"},
        "south": {"9": "Ann Lee", "7": "Di", "8": "Ed"},
    }
    credit_rows = [
        (url, "CV", person_id, name)
        for url, cast in linked_casts.items()
        for person_id, name in cast.items()
    ]
    casts = {
        "south/": ["AnnLee"],
        "sequel": ["ann lee", "Di", "Ed"],
        "new": ["Zo e", "21"],
        "newer": ["Zoe"],
    }
    title_rows = [(url, None, [], cast) for url, cast in casts.items()]
    schema = "detail_url string, director string, writers array<string>, voice_actors array<string>"
    resolved_df = resolve_people(
        spark.createDataFrame(title_rows, schema),
        spark.createDataFrame(
            credit_rows, "title_url string, role string, person_id string, name string"
        ),
    )
    expected = [
        ("south/", "AnnLee", "id:9", "linked"),
        ("sequel", "ann lee", "id:9", "company"),
        ("sequel", "Di", "id:7", "sole_bearer"),
        ("sequel", "Ed", "id:8", "sole_bearer"),
        ("new", "Zo e", "name:zoe", "name_only"),
        ("newer", "Zoe", "name:zoe", "name_only"),
    ]
    assert_rows(
        resolved_df.select("detail_url", "name", "person", "evidence"), expected
    )


def test_resolves_people_when_title_pages_are_held_out(spark, sample_tables):
    holdout_filter = "crc32(binary(rtrim('/', {}))) % 5 = 0"
    linked_df = people.resolve_people(spark, sample_tables).filter(
        "evidence = 'linked' AND confidence = 1"
    )
    ground_truth = {
        row[:3]: row.person
        for row in linked_df.filter(holdout_filter.format("detail_url")).collect()
    }

    credits_df = title_pages.person_credits(spark, sample_tables).filter(
        "NOT " + holdout_filter.format("title_url")
    )
    credits_df = materialize(credits_df, "credits")
    linked_ids = {f"id:{row.person_id}" for row in credits_df.collect()}
    titles_df = titles.get_current_titles(
        spark, sample_tables, "director", "writers", "voice_actors"
    )
    actual = [
        row
        for row in resolve_people(titles_df, credits_df).collect()
        if ground_truth.get(row[:3]) in linked_ids
    ]
    assert (
        len(actual) > 500
        and fmean(row.person == ground_truth[row[:3]] for row in actual) > 0.97
    )
