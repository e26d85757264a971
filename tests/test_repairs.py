"""Repairs, erasures, conversations and table switches over small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatlake.operators.neighbours import with_next
from chatlake.operators.usersets import extend_sender_keys, sender_keys
from chatlake.plans import gold as G
from chatlake.plans import silver as S
from chatlake.plans.archive import archive_days_before, rows_per_day
from chatlake.plans.audit import audited_load, publish
from chatlake.plans.conversations import conversation_sessions, intent_transitions
from chatlake.plans.erasure import forget_users
from chatlake.plans.repair import _changes, repair_silver
from chatlake.sources import catalog
from chatlake.sources.catalog import Lakehouse, append_by_name, create_table_as, overwrite_table
from chatlake.sources.exports import CHAT_EXPORT_SCHEMA, PREDICT_EXPORT_SCHEMA, SILVER_SCHEMA


def silver_row(i, sender, created, intent="price", text="hi", updated=None):
    return (i, i, intent, 0.9, 0.5, created, updated or created, "nlu-3.3", sender, "text", text,
            "web", intent)


def lakehouse(spark, rows) -> Lakehouse:
    lh = Lakehouse.scratch(spark)
    S.adopt_silver(spark, lh, spark.createDataFrame(rows, SILVER_SCHEMA))
    G.rebuild_gold(spark, lh)
    return lh


def silver_rows(spark, lh) -> list[tuple]:
    return sorted((tuple(r) for r in lh.read(spark, lh.silver).select(SILVER_SCHEMA.names).collect()),
                  key=str)


def stored_daily(spark, lh) -> dict:
    return {str(r[0]): (r[1], r[2]) for r in G.read_daily(spark, lh).collect()}


# ------------------------------------------------------------------ repair --

def prediction(i, ref, intent, created, updated, row):
    return (i, ref, intent, 0.9, 0.5, created, updated, "nlu-3.3", "p.xlsx", row)


def test_repair_moves_adds_and_drops_rows_on_their_days_only(spark):
    a, b, c = "2024-07-01 10:00:00", "2024-07-02 10:00:00", "2024-07-03 10:00:00"
    lh = lakehouse(spark, [
        silver_row(1, "u1", a), silver_row(2, "u2", a), silver_row(2, "u2", a),
        silver_row(3, "u3", c), silver_row(None, None, c), silver_row(4, "u4", a, text="kept")])
    untouched = lh.read(spark, lh.silver).where("log_date = DATE'2024-07-03'").inputFiles()
    chat = spark.createDataFrame(
        [(1, "new", a, a, "text", "edited", "web", "c.xlsx", 1)], CHAT_EXPORT_SCHEMA)
    predict = spark.createDataFrame([
        prediction(1, 1, "order", b, c, 1),            # now on another day, with its message
        prediction(4, 99, "fallback", "n/a", None, 2),  # its message and times are unknown
        prediction(5, None, "order", b, b, 3)], PREDICT_EXPORT_SCHEMA)
    days = repair_silver(spark, lh, chat, predict)
    assert set(days) == {dt.date(2024, 7, 1), dt.date(2024, 7, 2)}
    expected = [
        (1, 1, "order", 0.9, 0.5, b, c, "nlu-3.3", "new", "text", "edited", "web", "order"),
        silver_row(2, "u2", a), silver_row(3, "u3", c), silver_row(None, None, c),
        (4, 99, "fallback", 0.9, 0.5, a, a, "nlu-3.3", "u4", "text", "kept", "web", "fallback"),
        (5, None, "order", 0.9, 0.5, b, b, "nlu-3.3", None, None, None, None, "order")]
    assert silver_rows(spark, lh) == sorted(expected, key=str)
    assert stored_daily(spark, lh) == {"2024-07-01": (2, 2), "2024-07-02": (2, 1),
                                       "2024-07-03": (2, 1)}
    assert lh.read(spark, lh.silver).where("log_date = DATE'2024-07-03'").inputFiles() == untouched
    assert repair_silver(spark, lh, chat, predict) == []


def test_changes_are_found_without_moving_texts(spark):
    time = "2024-07-01 10:00:00"
    other = "2024-07-02 10:00:00"
    nulls = (3, 3, "price", 0.9, 0.5, time, time, "nlu-3.3", None, "a", None, "web", "price")
    moved = (3, 3, "price", 0.9, 0.5, time, time, "nlu-3.3", "a", None, None, "web", "price")
    silver = S.with_log_date(spark.createDataFrame(
        [silver_row(1, "u1", time), silver_row(2, "u2", time), nulls, silver_row(4, "u4", time),
         silver_row(5, "u5", time)], SILVER_SCHEMA))
    right = S.with_log_date(spark.createDataFrame(
        [silver_row(1, "u1", time), silver_row(2, "u2", other), moved, silver_row(4, "new", time),
         silver_row(5, "u5", None)], SILVER_SCHEMA)).withColumn("MATCHED", F.expr("ID <> 4"))
    found = _changes(silver, right)
    day, next_day = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    assert sorted(map(tuple, found.collect())) == [(2, day, next_day), (3, day, day)]
    plan = found._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moves = [part for part in plan.split("\n\n") if "Exchange\n" in part]
    assert moves and not any("MESSAGE_TEXT" in part for part in moves)


# ----------------------------------------------------------------- erasure --

def test_archived_days_still_count_and_never_come_back(spark):
    old, new = "2024-08-01 10:00:00", "2024-09-02 10:00:00"
    lh = lakehouse(spark, [silver_row(1, "u1", old), silver_row(1, "u1", old), silver_row(None, "u2", old),
                           silver_row(2, "u1", new), silver_row(3, "u3", None)])
    before, silver = stored_daily(spark, lh), silver_rows(spark, lh)
    assert archive_days_before(spark, lh, dt.date(2024, 9, 1)) == [dt.date(2024, 8, 1)]
    assert [r[0] for r in silver_rows(spark, lh)] == [2, 3]

    # As if a run had stopped before silver gave the day up.
    left = spark.createDataFrame([r for r in silver if r[5] == old], SILVER_SCHEMA)
    append_by_name(lh, lh.silver, S.with_log_date(left))
    archive_days_before(spark, lh, dt.date(2024, 9, 1))
    assert archive_days_before(spark, lh, dt.date(2024, 9, 1)) == []
    assert sorted(map(tuple, lh.read_loaded(spark).select(SILVER_SCHEMA.names).collect()),
                  key=str) == silver

    G.refresh_gold_days(spark, lh, [dt.date(2024, 8, 1)])
    assert stored_daily(spark, lh) == before
    time = "01/08/2024 11:00:00"
    late = [prediction(i, None, "price", time, time, i) for i in (1, 9)]
    S.load(spark, lh, spark.createDataFrame([], CHAT_EXPORT_SCHEMA),
           spark.createDataFrame(late, PREDICT_EXPORT_SCHEMA))
    assert 1 not in [r[0] for r in silver_rows(spark, lh)]
    forget_users(spark, lh, spark.createDataFrame([("u1",)], "SENDER_ID string"))
    assert lh.read_loaded(spark).where("SENDER_ID = 'u1'").isEmpty()
    days = {str(r.log_date): (r.silver_rows, r.archived_rows) for r in rows_per_day(spark, lh).collect()}
    assert days["2024-08-01"][1] == 3 and days["None"][1] == 0


def test_erased_users_leave_every_table_and_their_keys_stay_free(spark):
    rows = [silver_row(1, "u1", "2024-07-01 10:00:00"), silver_row(2, "u2", "2024-07-01 11:00:00"),
            silver_row(3, "u3", "2024-07-02 11:00:00"), silver_row(4, "u3 ", "2024-07-03 11:00:00"),
            silver_row(5, None, "2024-07-03 11:00:00"), silver_row(6, "u3", None)]
    lh = lakehouse(spark, rows)
    before = {r.SENDER_ID: r.sender_key for r in sender_keys(spark, lh).collect()}
    newest = max(before, key=before.get)
    for _ in range(2):
        forget_users(spark, lh, spark.createDataFrame(
            [(newest,), ("u3",), (None,), ("",), ("nobody",)], "SENDER_ID string"))
        gone = {newest, "u3"}
        expected = [tuple(None if r[8] in gone and k in (8, 10) else v for k, v in enumerate(r))
                    for r in rows]
        assert silver_rows(spark, lh) == sorted(expected, key=str)
        left = {r.SENDER_ID: r.sender_key for r in sender_keys(spark, lh).collect()}
        assert left == {u: k for u, k in before.items() if u not in gone}
        users = {day: len({r[8] for r in rows if r[5] and r[5][:10] == day} - gone - {None})
                 for day in ("2024-07-01", "2024-07-02", "2024-07-03")}
        assert {d: u for d, (_, u) in stored_daily(spark, lh).items()} == users
    extend_sender_keys(spark, lh, spark.createDataFrame([("later",)], "SENDER_ID string"))
    now = {r.SENDER_ID: r.sender_key for r in sender_keys(spark, lh).collect()}
    assert now["later"] == max(before.values()) + 1


# ----------------------------------------------------------- conversations --

def test_conversations_equal_a_plain_loop(spark):
    """Two made-up users, one busy enough to span ranges and to talk across midnight."""
    start, rows = dt.datetime(2024, 7, 1, 22), []
    gaps = [0, 60, 1800, 1801, 5, 0, 900, 3600, 1799, 20000, 0] * 12
    for sender, shift in (("busy", 0), ("other", 7)):
        at = start
        for i, gap in enumerate(gaps[:len(gaps) - shift * 10]):
            at += dt.timedelta(seconds=gap + (shift if gap else 0))
            rows.append(silver_row(i // 2, sender, str(at), ["price", "fallback", None][i % 3]))
    rows += [silver_row(1, None, str(start)), silver_row(1, "", str(start)), rows[3],
             silver_row(1, "busy", "n/a")]
    silver = spark.createDataFrame(rows, SILVER_SCHEMA)

    used = sorted({r for r in rows if r[8] and r[5] != "n/a"},
                  key=lambda r: (r[8], r[5], r[0], r[12] or ""))
    sessions, pairs = [], {}
    for r in used:
        at = dt.datetime.fromisoformat(r[5])
        last = sessions[-1] if sessions else None
        if last and last[0] == r[8] and at - last[2] <= dt.timedelta(minutes=30):
            pairs[last[6], r[12]] = pairs.get((last[6], r[12]), 0) + 1
        else:
            last = [r[8], at, at, 0, 0, False, None]
            sessions.append(last)
        failed = r[12] == "fallback"
        last[5] = failed or (last[5] and at == last[2])
        last[2], last[3], last[4], last[6] = at, last[3] + 1, last[4] + failed, r[12]
    assert any(s[1].date() < s[2].date() for s in sessions), "no conversation crosses midnight"
    assert sorted(map(tuple, conversation_sessions(silver).collect())) == sorted(
        tuple(s[:6]) for s in sessions)
    found = intent_transitions(silver).collect()
    assert {(r.from_intent, r.to_intent): r.transitions for r in found} == pairs
    totals = {}
    for r in found:
        totals[r.from_intent] = totals.get(r.from_intent, 0) + r.share
    assert all(abs(t - 1) < 1e-9 for t in totals.values())


def test_one_key_is_spread_over_many_ranges(spark):
    rows = with_next(spark.range(5000).selectExpr("'busy' AS who", "id"), ["who", "id"])
    assert rows.where("next.id <=> id + 1").count() == 4999
    assert rows.where("next IS NULL").count() == 1



# ------------------------------------------------------------------- audit --

def test_rejected_rows_never_reach_silver_and_nothing_is_published_twice(spark):
    day = "2024-07-05 10:00:00"
    lh = lakehouse(spark, [silver_row(1, "u1", "2024-07-01 10:00:00")])
    chat = spark.createDataFrame([], CHAT_EXPORT_SCHEMA)
    rows = [prediction(2, 1, "a", day, day, 1), prediction(None, 1, "b", day, day, 2),
            prediction(3, 1, "c", "n/a", day, 3), prediction(4, 1, "d", day, day, 4)[:3]
            + (1.5,) + prediction(4, 1, "d", day, day, 4)[4:],
            (5, 1, "e", None, None, day, day, "nlu-3.3", "p.xlsx", 5)]
    predict = spark.createDataFrame(rows, PREDICT_EXPORT_SCHEMA)
    judged = audited_load(spark, lh, chat, predict)
    verdicts = {2: "ok", None: "no_id", 3: "no_time", 4: "bad_score", 5: "ok"}
    assert {r.ID: r.VERDICT for r in judged.collect()} == verdicts
    for again in (lambda: None, lambda: publish(spark, lh, judged),
                  lambda: audited_load(spark, lh, chat, predict)):
        again()
        assert sorted(r.ID for r in lh.read(spark, lh.silver).collect()) == [1, 2, 5]
        assert sorted(r.VERDICT for r in lh.read(spark, lh.rejected).collect()) == [
            "bad_score", "no_id", "no_time"]


# ------------------------------------------------------------------ tables --

def test_readers_keep_the_old_table_whatever_step_fails(spark, monkeypatch):
    lh = Lakehouse.scratch(spark)
    create_table_as(lh, "t", spark.sql("SELECT 1 AS a, DATE'2024-07-01' AS d"), ["d"])
    for name in ("_new_version", "_insert", "_publish"):
        with monkeypatch.context() as patch:
            patch.setattr(catalog, name, lambda *_, **__: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                overwrite_table(lh, "t", spark.sql("SELECT 'new' AS b"))
        assert [tuple(r) for r in lh.read(spark, "t").collect()] == [(1, dt.date(2024, 7, 1))]
    for text in ("x", "y", "z"):
        overwrite_table(lh, "t", spark.sql(f"SELECT '{text}' AS b"))
        assert [tuple(r) for r in lh.read(spark, "t").collect()] == [(text,)]
        tables = [t.name for t in spark.catalog.listTables(lh.namespace) if not t.isTemporary]
        # The name, the version that it shows, the one before, and what failures left.
        assert len(tables) <= 5


def test_counters_left_out_get_their_default(spark):
    lh = Lakehouse.scratch(spark)
    G.ensure_gold_tables(spark, lh)
    append_by_name(lh, lh.daily, spark.sql("SELECT DATE'2024-07-01' AS log_date, 3L AS unique_users"))
    stored = catalog.stored_table(lh, spark, lh.intents)
    spark.sql(f"INSERT INTO {stored} (log_date, intent_group) VALUES (DATE'2024-07-01', 'price')")
    assert stored_daily(spark, lh) == {"2024-07-01": (0, 3)}
    assert [tuple(r)[1:] for r in G.read_intents(spark, lh).collect()] == [("price", 0, 0)]
    with pytest.raises(catalog.SchemaDriftError):
        append_by_name(lh, lh.daily, spark.sql("SELECT 3L AS unique_users"))
