import corpus_pipeline
from cataloom.workspace import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.support.frames import assert_rows

CONFLICTING_COLUMNS = "score lang_pred fingerprint id row spans items n_words size draw copies target _spare".split()


def test_each_stage_transforms_documents_and_preserves_extra_columns(spark, odd_corpus):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    docs = docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, odd_corpus), name)
        outputs[name] = docs.collect()
    ids = {name: [row.doc_id for row in rows] for name, rows in outputs.items()}

    clean_ids = {*range(48), None, 202}
    assert clean_ids | {200, 201} <= set(ids["language_id"]) and not {
        100,
        101,
        102,
        106,
    } & set(ids["language_id"])
    assert (
        set(ids["language_id"]) - set(ids["near_dedup"]) == {200}
        and ids["near_dedup"].count(0) == 1
    )
    assert set(ids["near_dedup"]) - set(ids["decontamination"]) - {104} == {201}
    (masked_row,) = set(outputs["pii"]) - set(outputs["decontamination"])
    assert (
        masked_row.doc_id == 202
        and masked_row.text.endswith(" <EMAIL>")
        and masked_row.n_chars == len(masked_row.text)
    )
    assert len(outputs["pii"]) == len(outputs["decontamination"])
    assert {row[:-1] for row in outputs["source_mix"]} < set(map(tuple, outputs["pii"]))
    assert {1, 2} <= {row["copy"] for row in outputs["source_mix"]} <= {1, 2, 3}

    assert_rows(
        corpus_pipeline.run(spark, odd_corpus),
        [row.asDict() for row in outputs["source_mix"]],
    )


def test_language_filter_keeps_texts_with_letters_when_unlabeled(
    spark, frame, odd_corpus
):
    rows = [(1, "text", None, None, 4), (2, "42", None, None, 2)]
    assert_rows(
        corpus_pipeline.keep_known_languages(
            spark, frame(rows, DOCUMENTS_SCHEMA), odd_corpus
        ),
        rows[:1],
    )


def test_each_stage_handles_empty_input(spark, frame, odd_corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert_rows(stage(spark, frame([], DOCUMENTS_SCHEMA), odd_corpus), [])
