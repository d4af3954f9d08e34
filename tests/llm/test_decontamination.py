import random

import pytest

from tests.comparing import assert_rows, get_physical_plan, run_sql
from tierflow.llm import queries
from tierflow.llm.decontamination import (
    BLOCK_BYTES,
    flag_contamination,
    find_leaked_items,
)

ITEMS_SCHEMA = "item_id long, text string"


def five_grams(words: list[str]) -> set[tuple]:
    return set(zip(*(words[offset:] for offset in range(5))))


@pytest.mark.parametrize("threshold, block_bytes", [(0.8, BLOCK_BYTES), (0.4, 8000)])
def test_matches_brute_force_for_full_truncated_and_split_items(
    corpus, frame, words, threshold, block_bytes
):
    rng = random.Random(2)
    items = [words(size) for size in (5, 6, 9, 14, 20, 33, 47, 60, 130, 400)]
    docs = []
    for _ in range(150):
        item = rng.choice(items)
        excerpt = item[: rng.choice([len(item), rng.randint(1, len(item))])]
        split_at = rng.choice([0, len(excerpt) // 2])
        docs.append(
            words(rng.choice([0, 40, 3000]))
            + excerpt[:split_at]
            + words(200)
            + excerpt[split_at:]
            + words(3)
        )
    scored_pairs = [
        (doc_id, item_id, len(item_ngrams & doc_ngrams) / len(item_ngrams))
        for doc_id, doc_ngrams in enumerate(map(five_grams, docs))
        for item_id, item_ngrams in enumerate(map(five_grams, items))
    ]
    rows = [
        [(i, " ".join(text)) for i, text in enumerate(texts)] for texts in (docs, items)
    ]
    actual = find_leaked_items(
        corpus(rows[0]),
        frame(rows[1], ITEMS_SCHEMA),
        threshold=threshold,
        block_bytes=block_bytes,
    )
    assert_rows(actual, [pair for pair in scored_pairs if pair[2] >= threshold])
    assert "Exchange" not in get_physical_plan(actual)


def test_handles_edge_case_documents_and_items(corpus, frame, words):
    # Synthetic benchmark questions.
    question = "Wie groß ist die Fläche von Köln in Hektar?"
    items = frame(
        [(1, question), (1, question), (2, None), (3, "?"), (None, "red green blue")],
        ITEMS_SCHEMA,
    )
    long_text = " ".join([*words(200_000), question])
    rows = [
        (1, None),
        (2, ""),
        (3, "WIE GROSS ist\ndie “Fläche” von KÖLN, in\xa0Hektar"),
        (4, long_text),
        (4, long_text),
    ]
    docs = corpus([*rows, (5, "green blue red"), (None, "so red, green, blue it is")])
    clean_rows = [(doc_id, False, 0, "", 0.0) for doc_id in (1, 2, 5)]
    contaminated_rows = [(doc_id, True, 1, "1", 1.0) for doc_id in (3, 4, 4)]
    assert_rows(
        flag_contamination(docs, find_leaked_items(docs, items)),
        [*clean_rows, *contaminated_rows, (None, True, 1, "", 1.0)],
    )


def test_empty_input_returns_no_pairs(corpus, frame):
    assert_rows(find_leaked_items(corpus([]), frame([(1, "a b")], ITEMS_SCHEMA)), [])
    assert_rows(find_leaked_items(corpus([(1, "a b")]), frame([], ITEMS_SCHEMA)), [])


def test_detects_all_verbatim_leaks_in_sample_corpus(spark, medium_archive):
    sql = "SELECT DISTINCT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    verbatim_ids = set(run_sql(sql, medium_archive)["doc_id"].to_pylist())
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, medium_archive).collect()
        if row.contaminated
    }
    assert verbatim_ids <= flagged_ids and 0 < len(flagged_ids) < 1.2 * len(
        verbatim_ids
    )
