import math
import random

import numpy as np
import pytest

from tests.comparing import assert_rows, assert_same_rows
from tierflow.llm import queries
from tierflow.llm.quality import fit_log_ratios, resample, select_documents

EXAMPLES_SCHEMA = "doc_id long, wanted boolean"


def test_separates_clean_from_low_quality_and_toxic_documents_in_holdout(
    spark, large_archive
):
    examples = queries.quality_examples(spark, large_archive).where(
        "pmod(hash(doc_id), 4) > 0"
    )
    held_out = queries.read_table(spark, large_archive, "labels").where(
        "pmod(hash(doc_id), 4) = 0"
    )
    predictions = select_documents(
        queries.read_table(spark, large_archive, "documents"), examples
    ).join(held_out, "doc_id")
    selection_rate = (
        predictions.toPandas().groupby(["quality", "toxic"]).selected.mean()
    )
    assert (
        selection_rate[1, 0] > 0.99
        and selection_rate[0, 0] < 0.02
        and selection_rate[1, 1] < 0.1
    )


def test_detects_unseen_inflections_and_repeated_words(corpus, frame, words):
    # "zyxquv" plus any suffix is a placeholder for a toxic word. The low-quality text is also synthetic.
    rng, vocabulary = random.Random(3), words(300)

    def make_text(*toxic_suffixes: str) -> str:
        return " ".join(
            [
                *rng.sample(vocabulary, 100),
                *(f"zyxquv{suffix}" for suffix in toxic_suffixes),
            ]
        )

    positives = [make_text() for _ in range(200)]
    negatives = [
        *(make_text(suffix) for suffix in words(20)),
        *(f"{word} " * 100 for word in words(20)),
    ]
    unseen = {
        -1: make_text(),
        -2: make_text("ung", "isch"),
        -3: "pfpf " * 30,
        -4: f"very very {make_text()}",
    }
    examples = frame(
        [
            (doc_id, doc_id < len(positives))
            for doc_id in range(len(positives + negatives))
        ],
        EXAMPLES_SCHEMA,
    )
    actual = select_documents(
        corpus([*enumerate(positives + negatives), *unseen.items()]), examples
    )
    assert_rows(
        actual.where("doc_id < 0 AND selected").select("doc_id"), [(-1,), (-4,)]
    )


def test_samples_documents_in_proportion_to_weights(spark):
    log_ratios = spark.range(40_000).selectExpr(
        "id AS doc_id", "1L AS n_grams", f"id % 2 * {math.log(3)}D AS log_ratio"
    )
    sampled = resample(log_ratios, k=2000).where("selected").toArrow()
    assert len(sampled) == 2000
    assert (sampled["doc_id"].to_numpy() % 2).mean() == pytest.approx(0.75, abs=0.03)
    assert_same_rows(
        resample(log_ratios.repartition(3), k=2000).where("selected"), sampled
    )


def test_raw_model_includes_unlabelled_documents(corpus, frame):
    examples = frame([(0, True)], EXAMPLES_SCHEMA)
    baseline_ratios = fit_log_ratios(corpus([(0, "plain words " * 50)]), examples)
    ratios_with_spam = fit_log_ratios(
        corpus([(0, "plain words " * 50), (1, "buy " * 100)]), examples
    )
    assert not baseline_ratios.any()
    assert (
        (ratios_with_spam > 0).sum() == 4
        and (ratios_with_spam < 0).sum() == 2
        and np.isfinite(ratios_with_spam).all()
    )


def test_handles_edge_case_rows_and_labels(corpus, frame, words):
    rows = [
        (1, None),
        (2, " "),
        (3, "one"),
        (3, "one"),
        (None, "no id"),
        (4, " ".join(words(200_000))),
    ]
    examples = frame(
        [(None, True), (3, None), (4, True), (4, False), (9, True)], EXAMPLES_SCHEMA
    )
    actual = select_documents(corpus(rows), examples).select(
        "doc_id", "log_ratio", "selected"
    )
    assert_rows(actual, [(doc_id, 0.0, doc_id not in (1, 2)) for doc_id, _ in rows])


def test_empty_input_returns_no_rows(corpus, frame):
    assert_rows(select_documents(corpus([]), frame([], EXAMPLES_SCHEMA)), [])
