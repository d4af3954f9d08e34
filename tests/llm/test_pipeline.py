import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.comparing import assert_rows, assert_same_rows
from tierflow.llm.queries import read_table

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage_to_injected_documents(
    spark, frame, medium_archive, tmp_path
):
    docs, labels, benchmark = (
        read_table(spark, medium_archive, name)
        for name in ("documents", "labels", "benchmark")
    )
    clean_docs = docs.join(labels, "doc_id").where(
        "quality = 1 AND toxic = 0 AND lang = 'en' AND n_chars > 2000"
    )
    word_pool = " ".join(
        row.text
        for row in clean_docs.where("NOT text RLIKE '[0-9]'").orderBy("doc_id").take(12)
    ).split()
    base_texts = [" ".join(word_pool[start::6]) for start in range(4)]
    # The email address and the low-quality text are synthetic.
    texts = [
        base_texts[0],
        base_texts[0],
        base_texts[0] + " the",
        f"{base_texts[1]} {benchmark.first().text}",
        f"{base_texts[2]} jo@example.org",
        base_texts[3],
    ]
    rows = [
        (-i, text, "en", "planted", len(text))
        for i, text in enumerate([*texts, "OF!! THE!! " * 99], 1)
    ]
    tables = {
        "documents": docs.union(frame(rows, docs.schema)),
        "labels": labels,
        "benchmark": benchmark,
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows(
        mix.where("doc_id < 0").select("doc_id").distinct(), [(-3,), (-5,), (-6,)]
    )
    assert mix.where("contains(lower(text), 'example.')").isEmpty()
    assert mix.where("doc_id = -5 AND contains(text, '@')").count() == 2


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality", [3, 3, 4, 5, None]),
        ("near_duplicates", [1, 2, 3, 5, None]),
        ("decontamination", [1, 2, 3, 3, 4, 5, None]),
        ("personal_data", [1, 2, 3, 3, 4, 5, None]),
    ],
)
def test_stage_preserves_schema_and_handles_edge_cases_and_empty_input(
    spark, corpus, words, small_archive, name, kept
):
    rows = [
        (1, None),
        (2, ""),
        (3, "of the"),
        (3, "of the"),
        (4, "of the"),
        (5, " ".join(words(80_000))),
        (None, "a"),
    ]
    docs = corpus(rows).selectExpr("*", "bigint(NULL) AS n_chars")
    actual = STAGES[name](spark, docs, small_archive)
    assert actual.dtypes == docs.dtypes
    assert_rows(actual.select("doc_id", "doc"), [(doc_id, "extra") for doc_id in kept])
    assert_rows(STAGES[name](spark, corpus([]), small_archive), [])


@pytest.mark.parametrize(
    "rows, taken",
    [([], None), ([(1, None), (None, "a b"), (2, "c d e"), (2, "c d e")], 12)],
)
def test_mixing_handles_edge_case_rows_and_empty_input(
    spark, corpus, small_archive, rows, taken
):
    mix = STAGES["mixing"](
        spark, corpus(rows).selectExpr("*", "NULL AS source"), small_archive
    )
    assert_rows(mix.selectExpr("sum(n_words)"), [(taken,)])


@pytest.mark.parametrize("name", STAGES)
def test_task_retries_do_not_change_results(spark, small_archive, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    docs = read_table(spark, small_archive, "documents")
    flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
    assert_same_rows(
        *(STAGES[name](spark, df, small_archive) for df in (flaky_docs, docs))
    )
