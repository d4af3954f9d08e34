import random
from itertools import pairwise

import pytest

from tests.comparing import assert_rows, assert_same_rows, run_sql
from tierflow.llm import queries
from tierflow.llm.licenses import scan_licenses
from tierflow.plans.statements import load_statement

LABELS_EXPR = "array_join(sort_array(array_distinct(findings.label)), ',')"


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filtered_scan_matches_brute_force(corpus, threshold):
    rng = random.Random(3)
    templates = [
        rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=size)
        for size in (2, 3, 5, 6, 8, 10, 10)
    ]
    texts = [
        rng.choices("abcdefg", [9, 5, 3, 2, 1, 1, 4], k=rng.randint(0, 70))
        for _ in range(80)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for start in range(0, len(text), 10):
            for label, bigrams in enumerate(
                set(pairwise(template)) for template in templates
            ):
                containment = len(
                    bigrams.intersection(pairwise(text[start : start + 20]))
                ) / len(bigrams)
                expected += [(doc_id, str(label), start, containment)] * (
                    containment >= threshold
                )
    template_labels = {
        " ".join(template): str(label) for label, template in enumerate(templates)
    }
    scanned = scan_licenses(
        corpus([(i, " ".join(text)) for i, text in enumerate(texts)]),
        template_labels,
        {},
        threshold,
        20,
    )
    actual = scanned.selectExpr("doc_id", "inline(findings)").select(
        "doc_id", "label", "first_word", "containment"
    )
    assert_rows(actual, expected)


def test_handles_reworded_and_wrapped_notices_and_edge_case_rows(corpus, words):
    wrapped_notice = "# Redistribution and use in source or binary forms, with or\n# without modification, are permitted"
    wrapped_notice += "\n# provided that the following conditions are met:"
    long_text = " ".join([*words(200_000), "ALL rights\nreserved"])
    rows = [
        (1, None),
        (2, ""),
        (3, wrapped_notice),
        (4, long_text),
        (5, "all rights"),
        (6, "reserved"),
        (None, "CC BY-SA"),
    ]
    rows += [(7, "mit Licensed under the Apache License, Version 2.0")] * 2
    expected = [
        (1, 0, ""),
        (2, 0, ""),
        (3, 21, "bsd"),
        (4, 200_003, "reserved"),
        (5, 2, ""),
        (6, 1, ""),
    ]
    expected += [(None, 3, "cc-by,cc-by-sa"), (7, 9, "apache"), (7, 9, "apache")]
    assert_rows(
        scan_licenses(corpus(rows).coalesce(1)).selectExpr(
            "doc_id", "n_words", LABELS_EXPR
        ),
        expected,
    )


def test_empty_input_returns_no_rows(corpus):
    assert_rows(scan_licenses(corpus([])), [])


def test_rejects_template_longer_than_half_a_block(corpus):
    with pytest.raises(ValueError, match="half a block"):
        scan_licenses(corpus([]), {"a b c": "x"}, block_words=4)


def test_sample_corpus_phrases_match_reference_sql(spark, medium_archive):
    actual = queries.license_labels(spark, medium_archive).toArrow()
    expected = run_sql(
        load_statement("llm/license_phrases", "tierflow"), medium_archive
    )
    assert_same_rows(actual.drop_columns(["labels", "score"]), expected)
    assert set(actual["labels"].to_pylist()) == {
        "",
        "apache",
        "cc-by,cc-by-nc",
        "gpl",
        "mit",
        "reserved",
    }
