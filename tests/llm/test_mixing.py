from collections import Counter

import pytest

from tests.comparing import assert_rows, assert_same_rows, run_sql
from tierflow.llm import queries
from tierflow.llm.mixing import (
    extract_spans,
    mix_sources,
    assign_cyclic_weights,
    shard_quotas,
)
from tierflow.plans.statements import load_statement

DOCS_SCHEMA = "doc_id long, text string, source string, size string, target string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_shard_quotas_match_sequential_sainte_lague_apportionment(frame, words):
    weights = {"a": 53.0, "b": 24.0, "c": 23.0}
    docs = frame(
        [(i, " ".join(words(25)), "abc"[i % 3], None, None) for i in range(120)],
        DOCS_SCHEMA,
    )
    allocated, quotas = Counter(), Counter()
    for block_index in range(150):
        next_source = max(
            weights, key=lambda source: weights[source] / (2 * allocated[source] + 1)
        )
        allocated[next_source] += 1
        quotas[block_index // 7, next_source] += 1

    def build_mix(df, seed):
        return mix_sources(
            df,
            frame(list(weights.items()), WEIGHTS_SCHEMA),
            0.5,
            1,
            10,
            blocks_per_shard=7,
            seed=seed,
        )

    mix = build_mix(docs, seed=0)
    assert_rows(
        shard_quotas(mix),
        [(*key, blocks, 10 * blocks) for key, blocks in quotas.items()],
    )
    assert_same_rows(build_mix(docs.repartition(5), seed=0), mix)
    assert (
        not build_mix(docs, seed=1)
        .select("doc_id", "taken")
        .exceptAll(mix.select("doc_id", "taken"))
        .isEmpty()
    )


def test_mix_and_span_text_with_edge_case_rows_and_weights(frame, words):
    texts = {
        1: None,
        2: " ",
        3: "a\tb\n\nc",
        4: " ".join(words(100_000)),
        5: "unweighted",
        None: "no id",
    }
    sources = {1: None, 2: "blank", 3: None, 4: "long", 5: "other", None: None}
    docs = frame(
        [(i, texts[i], sources[i], "extra", "extra") for i in [*texts, 3]], DOCS_SCHEMA
    )
    weights = frame(
        [
            (None, 1.0),
            ("long", 0.5),
            ("long", 0.5),
            ("blank", 9.0),
            ("other", None),
            ("no", 1.0),
        ],
        WEIGHTS_SCHEMA,
    )
    mix = mix_sources(docs, weights, share=3, max_epochs=2, block_words=8)
    expected = [
        (1, 0, 16.0, 0),
        (2, 0, 0.0, 0),
        (3, 3, 16.0, 6),
        (3, 3, 16.0, 6),
        (None, 2, 16.0, 4),
    ]
    expected += [(4, 100_000, 200_000.0, 200_000), (5, 1, 0.0, 0)]
    assert_rows(mix.select("doc_id", "size", "target", "taken"), expected)

    spans = extract_spans(docs, mix).collect()
    words_by_doc = {doc_id: text.split() for doc_id, text in texts.items() if text}
    for span in spans:
        assert (
            span.text.split()
            == words_by_doc[span.doc_id][
                span.first_word : span.first_word + span.n_words
            ]
        )
    assert Counter(
        span.seat for span in spans for _ in span.text.split()
    ) == dict.fromkeys(range(25_002), 8)


def test_weights_cycle_in_code_point_order_with_nulls_last(frame):
    docs = frame([(source,) for source in (None, "b", "é", "B", "b")], "source string")
    assert_rows(
        assign_cyclic_weights(docs, [3, 1, 2]),
        [("B", 3.0), ("b", 1.0), ("é", 2.0), (None, 3.0)],
    )


def test_empty_input_returns_empty_mix(frame):
    assert_rows(queries.weighted_mix(frame([], DOCS_SCHEMA)), [])


def test_sample_corpus_mix_meets_reference_sql_targets(spark, small_archive):
    mix = queries.source_mix(spark, small_archive).toArrow()
    assert_same_rows(
        mix.select(range(4)),
        run_sql(load_statement("llm/mix_targets", "tierflow"), small_archive),
    )
    mix_pdf = mix.to_pandas()
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    source_totals = mix_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.02
    )
