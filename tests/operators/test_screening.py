from random import Random

import pytest

from tests.archives import at
from tests.comparing import assert_rows, assert_same_rows
from tierflow.operators import screening
from tierflow.operators.screening import PREFILTER_THRESHOLD_SETTING, KeyScreen
from tierflow.operators.stored import snapshot, upsert
from tierflow.sources.partitioning import IDS_PER_PARTITION_SETTING
from tierflow.sources.tables import Table


@pytest.mark.parametrize(("word_bits", "most_listed"), [(19, 101), (1, 1000)])
def test_key_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, word_bits, most_listed
):
    monkeypatch.setattr(screening, "_WORD_BITS", word_bits)
    prefilter = KeyScreen(spark.range(100).selectExpr("nullif(id, 0) AS id"))
    candidates_df, unmatched_df = prefilter.split(
        spark.range(1000).selectExpr("int(nullif(id, 0)) AS id")
    )
    assert (
        unmatched_df.where("id IS NULL OR id < 100").isEmpty()
        and candidates_df.count() < most_listed
    )
    assert_rows(
        candidates_df.union(unmatched_df), [(row_id or None,) for row_id in range(1000)]
    )


def test_prefilter_does_not_change_upsert_or_snapshot_results(
    spark, frame, setting, tmp_path, monkeypatch
):
    monkeypatch.setattr("tierflow.sources.tables._LEAST_ROWS_PER_FILE", 3)
    setting(IDS_PER_PARTITION_SETTING, 100)
    rng = Random(0)
    keys = ["id", "kind"]
    thresholds = (0, 1 << 62)
    tables = {
        threshold: [
            Table(spark, f"{tmp_path}/{name}-{threshold}")
            for name in ("now", "history")
        ]
        for threshold in thresholds
    }
    for run in (1, 2, 3):
        column_values = [
            [None, *range(80 * run)],
            [None, "a", "b"],
            "xyz",
            [None, *map(at, range(3 * run))],
        ]
        rows = [tuple(map(rng.choice, column_values)) for _ in range(300)]
        for threshold, (current, history) in tables.items():
            setting(PREFILTER_THRESHOLD_SETTING, threshold)
            upsert(
                current,
                frame(rows, "id int, kind string, name string, changed timestamp_ntz"),
                keys,
                "changed",
            )
            snapshot(history, current, keys, "changed")
    for prefiltered, baseline in zip(*tables.values()):
        assert_same_rows(prefiltered.read(), baseline.read())
        assert (prefiltered.count(), prefiltered.high_water_mark) == (
            baseline.count(),
            baseline.high_water_mark,
        )
