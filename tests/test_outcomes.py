"""Prediction versions, thresholds and the drill-down over small made-up tables."""

from pyspark.sql import functions as F

from chatlake.plans.history import extend_history, read_history
from chatlake.plans.outcomes import threshold_what_if, usage_cube
from chatlake.sources.catalog import Lakehouse
from chatlake.sources.exports import PREDICT_EXPORT_SCHEMA, SILVER_SCHEMA


def test_history_is_the_same_file_by_file(spark):
    """Labels of made-up predictions that change, return and repeat, one of them in many rows."""
    labels = {"a": [(1, "x"), (1, "x"), (2, None), (None, "x")], "b": [(1, "y"), (2, None)],
              "c": [(2, "z"), (1, "x"), (3, "x")], "d": [(1, "x")] * 40 + [(3, "y"), (3, "x")]}
    rows = [(i, 7, label, float("nan"), 0.5, None, None, "m", name, n)
            for name, found in labels.items() for n, (i, label) in enumerate(found)]
    exported = spark.createDataFrame(rows, PREDICT_EXPORT_SCHEMA)
    expected, last = [], {}
    for i, _, label, *_, name, _ in rows:
        if i is not None and (i not in last or last[i][1] != label):
            last[i] = (last.get(i, (0,))[0] + 1, label)
            expected.append((i, last[i][0], label, name))
    for batches in (["abcd"], ["a", "b", "b", "c", "d", "d", "a"], ["ab", "cd"]):
        lh = Lakehouse.scratch(spark)
        for names in batches:
            extend_history(spark, lh, exported.where(F.col("_file").isin(*names)))
        found = read_history(spark, lh).collect()
        assert sorted((r.ID, r.version, r.INTENT_NAME, r.valid_from) for r in found) == sorted(expected)
        starts = {(r.ID, r.version): r.valid_from for r in found}
        assert all(r.valid_to == starts.get((r.ID, r.version + 1)) for r in found)
        assert all(r.INTENT_CONFIDENCE is None for r in found)


def test_thresholds_at_their_edges(spark):
    scores = [k / 100 for k in range(-1, 103)] + [0.285, 0.57999999999999996, None, float("nan")]
    rows = [(i, i, None, s, 0.5 if i % 3 else None, None, None, None, "u", "text", "", "web", None)
            for i, s in enumerate(scores)]
    found = threshold_what_if(spark.createDataFrame(rows, SILVER_SCHEMA)).collect()
    assert len(found) == 101
    for r in found:
        rejected = {i for i, s in enumerate(scores) if s is not None and s < r.threshold_pct / 100}
        now = {i for i, s in enumerate(scores) if i % 3 and s is not None and s < 0.5}
        assert (r.predictions, r.rejected, r.newly_rejected, r.newly_accepted) == (
            len(scores), len(rejected), len(rejected - now), len(now - rejected))


def test_cube_tells_missing_values_from_subtotals(spark):
    rows = [(1, 1, None, 0.9, 0.5, "2024-07-01 10:00:00", None, "m", sender, "text", "", channel, None)
            for sender in ("u", "v", "", None) for channel in (None, "web")]
    cube = usage_cube(spark.createDataFrame(rows, SILVER_SCHEMA))
    found = {(r.level, r.channel): (r.queries, r.users) for r in cube.collect()}
    assert len(found) == 12
    assert found["channel", None] == found["channel", "web"] == (4, 2)
    assert found["total", None] == (8, 2)
    assert usage_cube(spark.createDataFrame([], SILVER_SCHEMA)).count() == 0
