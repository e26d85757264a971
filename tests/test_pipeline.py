"""Two loads and a repeat over small hand-written exports, then the gold tables.

Rows are made up for the test; times are July 2024 written the way the
exports print them.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatlake.operators.usersets import count_users
from chatlake.plans import gold as G
from chatlake.plans import silver as S
from chatlake.plans.daily import daily_run, merge_batch_into_gold
from chatlake.sources.catalog import Lakehouse, SchemaDriftError
from chatlake.sources.exports import CHAT_EXPORT_SCHEMA, PREDICT_EXPORT_SCHEMA


def export_text(day: int, hms: str) -> str:
    t = dt.datetime.strptime(f"2024-07-{day:02d} {hms}", "%Y-%m-%d %H:%M:%S")
    return t.strftime("%d-%b-%y %I.%M.%S.000000000 %p").upper()


CHAT = [  # load, _row, ID, SENDER_ID, day, time
    (1, 1, 1, "u1", 2, "09:00:00"), (1, 2, 2, "u2", 2, "15:40:45"),
    (1, 3, 2, "dup", 2, "15:41:00"), (1, 4, 3, "", 2, "23:59:59"),
    (1, 5, 4, "u1", 3, "08:00:00"), (1, 6, 5, None, 3, "09:00:00"),
    (2, 7, 6, "u3", 4, "10:00:00"),
]
PREDICT = [  # load, _row, ID, ID_CHATLOG, intent, confidence, threshold, created, updated
    (1, 1, 101, 1, "price", 0.90, 0.5, (2, "09:00:01"), (2, "09:00:01")),
    (1, 2, 102, 2, "fallback", 0.10, 0.5, (2, "15:40:46"), (2, "15:40:46")),
    (1, 3, 103, 2, "price", 0.49, 0.5, (2, "15:40:47"), (2, "15:40:47")),
    (1, 4, 103, 2, "order", 0.99, 0.5, (2, "15:40:48"), (2, "15:40:48")),
    (1, 5, 104, 3, "order", 0.50, 0.5, (3, "00:00:01"), (3, "00:00:01")),
    (1, 6, 105, 4, "ask, other", None, 0.5, (3, "08:00:01"), (3, "08:00:01")),
    (1, 7, 106, 99, None, 0.80, None, (3, "08:30:00"), (3, "08:30:00")),
    (1, 8, 107, 5, None, 0.20, 0.5, None, None),
    (2, 9, 108, 6, "fallback", 0.30, 0.5, (4, "10:00:01"), (4, "10:00:01")),
    (2, 10, 109, 1, "price", 0.70, 0.5, (2, "10:00:00"), (4, "11:00:00")),
    (2, 11, 110, 4, "price", 0.70, 0.5, (3, "08:30:00"), (3, "08:30:00")),
]
EDITED_101 = (2, 1, 101, 1, "order", 0.95, 0.5, (2, "09:00:01"), (4, "09:00:00"))


def exports(spark, load: int):
    chat = [(i, s, export_text(d, t), export_text(d, t), "text", f"m{i}", "web",
             "chat_20240705_n00.xlsx", r) for (ld, r, i, s, d, t) in CHAT if ld <= load]
    preds = []
    for row in PREDICT:
        if load == 2 and row[1] == 1:
            row = EDITED_101
        ld, r, i, ref, intent, c, thr, created, updated = row
        if ld <= load:
            preds.append((i, ref, intent, c, thr, created and export_text(*created),
                          updated and export_text(*updated), "nlu-3.3",
                          "predict_20240705_n00.xlsx", r))
    return (spark.createDataFrame(chat, CHAT_EXPORT_SCHEMA),
            spark.createDataFrame(preds, PREDICT_EXPORT_SCHEMA))


def _silver(spark, lh):
    return {r.ID: (r.SENDER_ID, r.FINAL_INTENT) for r in lh.read(spark, lh.silver).collect()}


EXPECTED_SILVER = {101: ("u1", "price"), 102: ("u2", "fallback"), 103: ("u2", "bot_khong_hieu"),
                   104: ("", "order"), 105: ("u1", "ask, other"), 106: (None, None),
                   107: (None, "bot_khong_hieu"), 108: ("u3", "fallback"), 109: ("u1", "price")}
EXPECTED_DAILY = {dt.date(2024, 7, 2): (4, 2), dt.date(2024, 7, 3): (3, 1),
                  dt.date(2024, 7, 4): (1, 1)}
EXPECTED_INTENTS = {
    (dt.date(2024, 7, 2), "bot_khong_hieu"): (1, 0), (dt.date(2024, 7, 2), "fallback"): (1, 1),
    (dt.date(2024, 7, 2), "price"): (2, 0), (dt.date(2024, 7, 3), None): (1, 0),
    (dt.date(2024, 7, 3), "ask, other"): (1, 0), (dt.date(2024, 7, 3), "order"): (1, 0),
    (dt.date(2024, 7, 4), "fallback"): (1, 1)}


def daily_of(spark, lh):
    return {r.log_date: (r.total_messages, r.unique_users)
            for r in G.read_daily(spark, lh).collect()}


def intents_of(spark, lh):
    return {(r.log_date, r.intent_group): (r.total_queries, r.fallback_queries)
            for r in G.read_intents(spark, lh).collect()}


@pytest.fixture()
def loaded(spark):
    lh = Lakehouse.scratch(spark)
    first = S.load(spark, lh, *exports(spark, 1))
    return lh, first


def test_two_loads_and_a_repeat(spark, loaded):
    lh, first = loaded
    assert first.batch_rows == 7
    assert first.new_checkpoint == dt.datetime(2024, 7, 3, 8, 30)
    second = S.load(spark, lh, *exports(spark, 2))
    assert second.batch_rows == 2
    assert sorted(r.ID for r in second.rows.collect()) == [108, 109]
    assert second.new_checkpoint == dt.datetime(2024, 7, 4, 10, 0, 1)
    again = S.load(spark, lh, *exports(spark, 2))
    assert again.batch_rows == 0 and again.new_checkpoint == second.new_checkpoint
    assert _silver(spark, lh) == EXPECTED_SILVER
    assert lh.read(spark, lh.silver).count() == len(EXPECTED_SILVER)
    log = {r.run_id: r for r in S.read_runs(lh, spark).collect()}
    assert [log[i].status for i in (1, 2, 3)] == ["succeeded", "succeeded", "no_new_data"]
    assert log[2].rows_written == 2 and log[2].predict_rows_read == 11
    assert log[3].checkpoint_after == second.new_checkpoint


def test_messages_cut_by_the_cutoff_when_asked(spark, loaded):
    lh, _ = loaded
    S.load(spark, lh, *exports(spark, 2), chat_scope="since")
    assert _silver(spark, lh)[109] == (None, "price")


def test_gold_rebuild_refresh_merge_and_backfill_agree(spark, loaded):
    lh, _ = loaded
    G.rebuild_gold(spark, lh)
    batch = S.load(spark, lh, *exports(spark, 2)).rows
    merge_batch_into_gold(spark, lh, batch)
    assert daily_of(spark, lh) == EXPECTED_DAILY
    assert intents_of(spark, lh) == EXPECTED_INTENTS

    rebuilt = Lakehouse.scratch(spark)
    S.adopt_silver(spark, rebuilt, lh.read(spark, lh.silver).drop("log_date"))
    G.rebuild_gold(spark, rebuilt)
    assert daily_of(spark, rebuilt) == EXPECTED_DAILY
    assert intents_of(spark, rebuilt) == EXPECTED_INTENTS
    dated_rows = rebuilt.read(spark, rebuilt.silver).where("log_date IS NOT NULL").count()
    assert sum(t for t, _ in daily_of(spark, rebuilt).values()) == dated_rows
    assert sum(t for t, _ in intents_of(spark, rebuilt).values()) == dated_rows
    sets = count_users(rebuilt.read(spark, rebuilt.user_sets)).collect()
    assert {r.log_date: r.unique_users for r in sets} == {d: u for d, (_, u) in
                                                          EXPECTED_DAILY.items()}

    G.refresh_gold_days(spark, rebuilt, [dt.date(2024, 7, 2), dt.date(2024, 7, 9)])
    G.refresh_gold_days(spark, rebuilt, [dt.date(2024, 7, 2)])
    assert daily_of(spark, rebuilt) == EXPECTED_DAILY
    assert intents_of(spark, rebuilt) == EXPECTED_INTENTS

    backfilled = Lakehouse.scratch(spark)
    S.adopt_silver(spark, backfilled, lh.read(spark, lh.silver).drop("log_date"))
    G.backfill(spark, backfilled, dt.date(2024, 7, 2), dt.date(2024, 7, 4))
    G.backfill(spark, backfilled, dt.date(2024, 7, 2), dt.date(2024, 7, 4))
    assert daily_of(spark, backfilled) == EXPECTED_DAILY
    assert intents_of(spark, backfilled) == EXPECTED_INTENTS
    steps = backfilled.read(spark, backfilled.refresh_log).count()
    assert steps == 6


def test_scheduled_run_refreshes_touched_days_only(spark, loaded):
    lh, _ = loaded
    G.rebuild_gold(spark, lh)
    touched = daily_run(spark, lh, *exports(spark, 2))
    assert touched == [dt.date(2024, 7, 2), dt.date(2024, 7, 4)]
    assert daily_of(spark, lh) == EXPECTED_DAILY
    assert daily_run(spark, lh, *exports(spark, 2)) == []


def test_refresh_of_emptied_day_drops_it(spark, loaded):
    from chatlake.sources.catalog import overwrite_table
    from chatlake.sources.workspace import materialize
    lh, _ = loaded
    G.rebuild_gold(spark, lh)
    assert dt.date(2024, 7, 3) in daily_of(spark, lh)
    kept = materialize(lh.read(spark, lh.silver).where(F.col("log_date") != dt.date(2024, 7, 3)))
    overwrite_table(lh, lh.silver, kept, ["log_date"])
    G.refresh_gold_days(spark, lh, [dt.date(2024, 7, 3)])
    assert dt.date(2024, 7, 3) not in daily_of(spark, lh)
    assert all(d != dt.date(2024, 7, 3) for d, _ in intents_of(spark, lh))
    assert lh.read(spark, lh.user_sets).where("log_date = date'2024-07-03'").count() == 0
    assert dt.date(2024, 7, 2) in daily_of(spark, lh)


def test_schema_drift_fails_then_recreates(spark, loaded):
    lh, _ = loaded

    def add_note(df):
        return df.withColumn("REVIEW_NOTE", F.lit(None).cast("string"))

    runs = lh.read(spark, lh.load_log).count()
    with pytest.raises(SchemaDriftError):
        S.load(spark, lh, *exports(spark, 2), transform=add_note)
    assert lh.read(spark, lh.load_log).count() == runs
    assert len(_silver(spark, lh)) == 7
    result = S.load(spark, lh, *exports(spark, 2), on_mismatch="recreate", transform=add_note)
    assert result.recreated and result.batch_rows == 10
    assert "REVIEW_NOTE" in lh.read(spark, lh.silver).columns


def test_reordered_columns_append_by_name(spark, loaded):
    lh, _ = loaded

    def reverse(df):
        return df.select(*reversed(df.columns))

    result = S.load(spark, lh, *exports(spark, 2), transform=reverse)
    assert result.batch_rows == 2
    assert _silver(spark, lh) == EXPECTED_SILVER


def test_restart_after_a_stopped_run(spark, loaded):
    lh, first = loaded
    S.start_run(lh, spark, first.new_checkpoint)
    rows = S.restart(spark, lh, *exports(spark, 2))
    assert sorted(r.ID for r in rows.collect()) == [108, 109]
    statuses = [r.status for r in S.read_runs(lh, spark).orderBy("run_id").collect()]
    assert statuses == ["succeeded", "failed", "succeeded"]
    assert S.restart(spark, lh, *exports(spark, 2)).count() == 0


def test_late_batch_never_moves_checkpoint_back(spark, loaded):
    lh, first = loaded
    chat, preds = exports(spark, 1)
    late = preds.where("ID = 101").withColumn("ID", F.lit(500).cast("long")).withColumn(
        "LAST_UPDATED_TIME", F.lit(export_text(9, "10:00:00")))
    result = S.load(spark, lh, chat, late)
    assert result.batch_rows == 1
    assert result.batch_max == dt.datetime(2024, 7, 2, 9, 0, 1)
    assert result.new_checkpoint == first.new_checkpoint


def test_replay_matches_loads_run_one_after_another(spark):
    from chatlake.functions.times import parse_export_time
    from chatlake.plans.quality import replay_daily_loads
    from chatlake.sources.exports import LOAD_LOG_SCHEMA

    chat, preds = exports(spark, 2)
    starts = [dt.datetime(2024, 7, 2, 12), dt.datetime(2024, 7, 3, 12), dt.datetime(2024, 7, 5)]
    log = spark.createDataFrame(
        [(i + 1, t, t, "succeeded", None, None, None, None, None) for i, t in enumerate(starts)],
        LOAD_LOG_SCHEMA)
    replayed = {r.run_id: (r.replayed_checkpoint, r.replayed_rows)
                for r in replay_daily_loads(preds, log).collect()}

    lh = Lakehouse.scratch(spark)
    arrival = F.coalesce(parse_export_time(F.col("CREATED_TIME")),
                         parse_export_time(F.col("LAST_UPDATED_TIME")))
    brute = {}
    for i, t in enumerate(starts):
        seen = preds.where(arrival.isNull() | (arrival <= F.lit(t.isoformat(sep=" "))
                                               .cast("timestamp_ntz")))
        r = S.load(spark, lh, chat, seen)
        brute[i + 1] = (r.new_checkpoint, r.batch_rows)
    assert replayed == brute
    assert brute[1] == (dt.datetime(2024, 7, 2, 10), 3)


def test_restart_keeps_what_the_stopped_run_appended(spark, loaded):
    from chatlake.sources.catalog import append_by_name
    lh, first = loaded
    chat, preds = exports(spark, 2)
    run_id = S.start_run(lh, spark, first.new_checkpoint)
    batch = S.build_batch(chat, preds, lh.read(spark, lh.silver), first.new_checkpoint)
    batch.write.parquet(S.staged_batch_path(spark, lh, run_id))
    staged = spark.read.parquet(S.staged_batch_path(spark, lh, run_id))
    # The stopped run got part of its batch into silver before it died.
    append_by_name(lh, lh.silver, S.to_silver_rows(staged.where("ID = 108")))
    rows = S.restart(spark, lh, chat, preds)
    assert sorted(r.ID for r in rows.collect()) == [108, 109]
    assert _silver(spark, lh) == EXPECTED_SILVER
    assert lh.read(spark, lh.silver).count() == len(EXPECTED_SILVER)
    statuses = [r.status for r in S.read_runs(lh, spark).orderBy("run_id").collect()]
    assert statuses == ["succeeded", "failed", "succeeded"]


def broken(df):
    """``df`` with a row on which any write fails."""
    return df.withColumn(df.columns[0], F.when(F.rand() >= 0, F.raise_error(F.lit("broken")))
                         .cast(df.schema[0].dataType))


def test_a_failed_replacement_keeps_the_old_table(spark, loaded):
    from chatlake.sources.catalog import overwrite_table
    lh, _ = loaded
    for table, parts in ((lh.silver, ["log_date"]), (lh.load_log, [])):
        rows = lh.read(spark, table).count()
        with pytest.raises(Exception, match="broken"):
            overwrite_table(lh, table, broken(lh.read(spark, table)), parts)
        assert lh.read(spark, table).count() == rows > 0


def test_next_daily_run_repairs_one_that_failed_completely(spark, loaded, monkeypatch):
    lh, _ = loaded
    G.rebuild_gold(spark, lh)

    def fail(*_, **__):
        raise RuntimeError("refresh failed")

    with monkeypatch.context() as m:
        m.setattr(G, "refresh_gold_days", fail)
        with pytest.raises(RuntimeError):
            daily_run(spark, lh, *exports(spark, 2))
    assert daily_of(spark, lh) != EXPECTED_DAILY
    assert daily_run(spark, lh, *exports(spark, 2)) == [dt.date(2024, 7, 2), dt.date(2024, 7, 4)]
    assert daily_of(spark, lh) == EXPECTED_DAILY


@pytest.mark.parametrize("change", [lambda df: df.withColumn("DEVICE", F.lit("phone")),
                                    lambda df: df.drop("CHANNEL")])
def test_a_changed_export_file_is_noticed(spark, loaded, change):
    from chatlake.sources.exports import read_chat_export, read_predict_export
    from chatlake.sources.workspace import new_folder
    lh, _ = loaded
    folder = new_folder(spark, "changed-exports")
    chat, preds = exports(spark, 2)
    change(chat).write.parquet(f"{folder}/chat_export.parquet")
    preds.write.parquet(f"{folder}/predict_export.parquet")
    chat, preds = read_chat_export(spark, folder), read_predict_export(spark, folder)
    with pytest.raises(SchemaDriftError):
        S.load(spark, lh, chat, preds)
    assert S.load(spark, lh, chat, preds, on_mismatch="recreate").recreated
    columns = lh.read(spark, lh.silver).columns
    assert ("DEVICE" in columns) == ("DEVICE" in chat.columns)
    assert ("CHANNEL" in columns) == ("CHANNEL" in chat.columns)


def test_replay_leaves_out_runs_that_failed(spark):
    from chatlake.plans.quality import replay_daily_loads
    from chatlake.sources.exports import LOAD_LOG_SCHEMA
    log = [(1, dt.datetime(2024, 7, 2, 12), "succeeded"), (2, dt.datetime(2024, 7, 3, 12), "failed"),
           (3, dt.datetime(2024, 7, 5), "succeeded")]
    rows = spark.createDataFrame([(i, t, t, s, None, None, None, None, None) for i, t, s in log],
                                 LOAD_LOG_SCHEMA)
    got = {r.run_id: (r.replayed_checkpoint, r.replayed_rows)
           for r in replay_daily_loads(exports(spark, 2)[1], rows).collect()}
    first = dt.datetime(2024, 7, 2, 10)
    assert got == {1: (first, 3), 2: (first, 0), 3: (dt.datetime(2024, 7, 4, 10, 0, 1), 7)}


def test_quarantine_passes_readable_rows_on(spark):
    from chatlake.plans.quality import quarantine_times
    lh = Lakehouse.scratch(spark)
    lh.ensure_namespace(spark)
    chat, _ = exports(spark, 1)
    bad = chat.withColumn("CREATED_TIME", F.when(F.col("ID") == 1, "n/a")
                          .when(F.col("ID") == 3, "").otherwise(F.col("CREATED_TIME")))
    readable = quarantine_times(spark, lh, bad, "chat_export")
    assert sorted(map(tuple, readable.collect())) == sorted(
        map(tuple, bad.where("ID <> 1").collect()))
    assert [r.ID for r in lh.read(spark, lh.quarantine).collect()] == [1]
