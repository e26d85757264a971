"""Reference SQL for DuckDB: what each query returns, stated over the source tables.

These statements restate the queries in plain SQL over views named
``chat_export``, ``predict_export``, ``processed_logs`` and ``load_log``.  They
serve as independent checks of the Spark plans (the tests compare both), so
they use different means where they can: export times are parsed with
``try_strptime`` over a list of formats behind a layout check, instead of the
regular-expression field split the Spark code uses.
"""

from __future__ import annotations

# --------------------------------------------------------------- snippets --

_NORMALISED = (r"regexp_replace(regexp_replace(@C, '^\s+|\s+$', '', 'g'), "
               r"'(\s)(\d{1,2})\.(\d{2})\.(\d{2})', '\1\2:\3:\4')")
_LAYOUT = (r"'^(\d{1,2}-[A-Za-z]{3}-(\d{2}|\d{4})(\s\d{1,2}:\d{2}:\d{2}(\.\d+)?(\s[AaPp][Mm])?)?"
           r"|\d{1,2}/\d{1,2}/(\d{2}|\d{4})(\s\d{1,2}:\d{2}:\d{2}(\.\d+)?)?"
           r"|\d{1,2}-\d{1,2}-\d{4}(\s\d{1,2}:\d{2}:\d{2}(\.\d+)?)?"
           r"|\d{1,2}\.\d{1,2}\.\d{4}(\s\d{1,2}:\d{2}:\d{2}(\.\d+)?)?"
           r"|\d{4}-\d{2}-\d{2}(\s\d{2}:\d{2}:\d{2}(\.\d+)?)?)$'")
_FORMATS = ("['%d-%b-%Y %I:%M:%S %p', '%d-%b-%Y %H:%M:%S', '%d-%b-%Y', "
            "'%d/%m/%Y %H:%M:%S', '%d/%m/%Y', '%d-%m-%Y %H:%M:%S', '%d-%m-%Y', "
            "'%d.%m.%Y %H:%M:%S', '%d.%m.%Y', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d']")
_BASE = (r"regexp_replace(regexp_replace(regexp_replace(@N, '(:\d{2})\.\d+', '\1'), "
         r"'^(\d{1,2}/\d{1,2}/|\d{1,2}-[A-Za-z]{3}-)(\d{2})(\s|$)', '\120\2\3'), '\s', ' ', 'g')")
_FRACTION = r"regexp_extract(@N, ':\d{2}\.(\d+)', 1)"
_HOURS_OK = (r"(NOT regexp_matches(@N, '\s[AaPp][Mm]$') "
             r"OR CAST(regexp_extract(@N, '\s(\d{1,2}):', 1) AS INTEGER) BETWEEN 1 AND 12)")


def export_time(column: str) -> str:
    """DuckDB expression: export time text -> TIMESTAMP (NULL when unreadable)."""
    n = _NORMALISED.replace("@C", column)
    base = _BASE.replace("@N", n)
    frac = _FRACTION.replace("@N", n)
    return (f"(CASE WHEN regexp_matches({n}, {_LAYOUT}) AND {_HOURS_OK.replace('@N', n)} "
            f"THEN try_strptime({base}, {_FORMATS}) "
            f"+ to_microseconds(CAST(rpad(left({frac}, 6), 6, '0') AS BIGINT)) END)")


_SILVER_DAY = (r"(CASE WHEN regexp_matches(CREATED_TIME, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') "
               r"THEN CAST(try_strptime(CREATED_TIME, '%Y-%m-%d %H:%M:%S') AS DATE) END)")
_SILVER_TS = (r"(CASE WHEN regexp_matches(CREATED_TIME, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') "
              r"THEN try_strptime(CREATED_TIME, '%Y-%m-%d %H:%M:%S') END)")
_USER = "(SENDER_ID IS NOT NULL AND SENDER_ID <> '')"
_CUTOFF = "(SELECT max(checkpoint_after) FROM load_log)"

_PREDICTIONS = f"""
pp AS (
  SELECT ID, ID_CHATLOG, INTENT_NAME,
         CASE WHEN isnan(INTENT_CONFIDENCE) THEN NULL ELSE INTENT_CONFIDENCE END
           AS INTENT_CONFIDENCE,
         CASE WHEN isnan(NLU_THRESHOLD) THEN NULL ELSE NLU_THRESHOLD END AS NLU_THRESHOLD,
         {export_time('CREATED_TIME')} AS ct, {export_time('LAST_UPDATED_TIME')} AS ut,
         MODEL_VERSION, _file, _row
  FROM predict_export)"""
_MESSAGES = f"""
mp AS (
  SELECT ID, SENDER_ID, {export_time('CREATED_TIME')} AS ct, MESSAGE_TYPE, MESSAGE_TEXT, CHANNEL,
         _file, _row
  FROM chat_export),
md AS (SELECT * FROM mp QUALIFY row_number() OVER (PARTITION BY ID ORDER BY _file, _row) = 1)"""
_FIRST_PREDICTIONS = """
pd AS (SELECT * FROM @SRC QUALIFY row_number() OVER (PARTITION BY ID ORDER BY _file, _row) = 1)"""
_LABELLED = """
en AS (SELECT pd.*, md.SENDER_ID, md.MESSAGE_TYPE, md.MESSAGE_TEXT, md.CHANNEL,
              md.ID IS NOT NULL AS matched
       FROM pd LEFT JOIN md ON pd.ID_CHATLOG = md.ID),
cl AS (SELECT *, CASE WHEN INTENT_NAME = 'fallback' THEN 'fallback'
                      WHEN INTENT_CONFIDENCE IS NOT NULL AND NLU_THRESHOLD IS NOT NULL
                           AND INTENT_CONFIDENCE < NLU_THRESHOLD THEN 'bot_khong_hieu'
                      ELSE INTENT_NAME END AS FINAL_INTENT
       FROM en)"""
_NOT_LOADED = ("NOT EXISTS (SELECT 1 FROM processed_logs s "
               "WHERE s.ID IS NOT DISTINCT FROM @T.ID)")
_BATCH_COLUMNS = ("ID, ID_CHATLOG, INTENT_NAME, INTENT_CONFIDENCE, NLU_THRESHOLD, "
                  "ct AS CREATED_TIME, ut AS LAST_UPDATED_TIME, MODEL_VERSION, SENDER_ID, "
                  "MESSAGE_TYPE, MESSAGE_TEXT, CHANNEL, FINAL_INTENT")
_SILVER_DATED = f"""
sd AS (SELECT *, {_SILVER_DAY} AS log_date FROM processed_logs
       WHERE {_SILVER_DAY} IS NOT NULL)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_ALL_FIRST = _FIRST_PREDICTIONS.replace("@SRC", "pp")
_SINCE = f"""
pf AS (SELECT * FROM pp WHERE {_CUTOFF} IS NULL OR ct > {_CUTOFF} OR ut > {_CUTOFF})"""
_SINCE_FIRST = _FIRST_PREDICTIONS.replace("@SRC", "pf")

# ------------------------------------------------------------ export views --

PARSE_EXPORT_TIMES_SQL = f"""
SELECT _file, _row, ID, {export_time('CREATED_TIME')} AS created_time,
       {export_time('LAST_UPDATED_TIME')} AS last_updated_time
FROM predict_export"""

DEDUP_MESSAGES_SQL = _with(_MESSAGES) + """
SELECT ID, SENDER_ID, ct AS created_time, MESSAGE_TYPE, MESSAGE_TEXT, CHANNEL, _file, _row
FROM md"""

DEDUP_PREDICTIONS_SQL = _with(_PREDICTIONS, _ALL_FIRST) + """
SELECT ID, ID_CHATLOG, INTENT_NAME, INTENT_CONFIDENCE, NLU_THRESHOLD, ct AS created_time,
       ut AS last_updated_time, MODEL_VERSION, _file, _row FROM pd"""

MESSAGES_CREATED_SINCE_SQL = f"""
SELECT _file, _row, ID, {export_time('CREATED_TIME')} AS created_time FROM chat_export
WHERE {_CUTOFF} IS NULL OR {export_time('CREATED_TIME')} > {_CUTOFF}"""

PREDICTIONS_CHANGED_SINCE_SQL = _with(_PREDICTIONS) + f"""
SELECT _file, _row, ID, ct AS created_time, ut AS last_updated_time FROM pp
WHERE {_CUTOFF} IS NULL OR ct > {_CUTOFF} OR ut > {_CUTOFF}"""

ENRICH_PREDICTIONS_SQL = _with(_PREDICTIONS, _ALL_FIRST, _MESSAGES) + """
SELECT pd.ID, pd.ID_CHATLOG, pd.INTENT_NAME, pd.INTENT_CONFIDENCE, pd.NLU_THRESHOLD,
       pd.ct AS created_time, pd.ut AS last_updated_time, pd.MODEL_VERSION,
       md.SENDER_ID, md.MESSAGE_TYPE, md.MESSAGE_TEXT, md.CHANNEL
FROM pd LEFT JOIN md ON pd.ID_CHATLOG = md.ID"""

CLASSIFY_INTENT_SQL = _with(_PREDICTIONS, _ALL_FIRST) + """
SELECT ID, INTENT_NAME, INTENT_CONFIDENCE, NLU_THRESHOLD,
       CASE WHEN INTENT_NAME = 'fallback' THEN 'fallback'
            WHEN INTENT_CONFIDENCE IS NOT NULL AND NLU_THRESHOLD IS NOT NULL
                 AND INTENT_CONFIDENCE < NLU_THRESHOLD THEN 'bot_khong_hieu'
            ELSE INTENT_NAME END AS FINAL_INTENT
FROM pd"""

EXCLUDE_LOADED_IDS_SQL = _with(_PREDICTIONS, _ALL_FIRST) + f"""
SELECT ID, _file, _row, ct AS created_time, ut AS last_updated_time FROM pd
WHERE {_NOT_LOADED.replace('@T', 'pd')}"""

ORPHAN_PREDICTIONS_SQL = _with(_PREDICTIONS, _ALL_FIRST, _MESSAGES) + """
SELECT ID, ID_CHATLOG, ct AS created_time,
       CASE WHEN ID_CHATLOG IS NULL THEN 'null_reference' ELSE 'unknown_message' END AS reason
FROM pd WHERE NOT EXISTS (SELECT 1 FROM md WHERE md.ID = pd.ID_CHATLOG)"""

MESSAGES_WITHOUT_PREDICTION_SQL = _with(_MESSAGES) + """
SELECT CAST(ct AS DATE) AS message_date, MESSAGE_TYPE, count(*) AS messages FROM md
WHERE NOT EXISTS (SELECT 1 FROM predict_export p WHERE p.ID_CHATLOG = md.ID)
GROUP BY ALL"""

DUPLICATE_ID_REPORT_SQL = """
WITH cv AS (
  SELECT ID, count(*) AS n, min(_file) AS lo, max(_file) AS hi FROM chat_export
  WHERE ID IS NOT NULL
  GROUP BY ID, SENDER_ID, CREATED_TIME, LAST_UPDATED_TIME, MESSAGE_TYPE, MESSAGE_TEXT, CHANNEL),
pv AS (
  SELECT ID, count(*) AS n, min(_file) AS lo, max(_file) AS hi FROM predict_export
  WHERE ID IS NOT NULL
  GROUP BY ID, ID_CHATLOG, INTENT_NAME, INTENT_CONFIDENCE, NLU_THRESHOLD, CREATED_TIME,
           LAST_UPDATED_TIME, MODEL_VERSION)
SELECT 'chat_export' AS source, ID, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions,
       min(lo) AS first_file, max(hi) AS last_file
FROM cv GROUP BY ID HAVING sum(n) >= 2
UNION ALL
SELECT 'predict_export', ID, CAST(sum(n) AS BIGINT), count(*), min(lo), max(hi)
FROM pv GROUP BY ID HAVING sum(n) >= 2"""

EDITS_NEVER_APPLIED_SQL = _with(_PREDICTIONS, _ALL_FIRST) + """,
sv AS (SELECT DISTINCT * FROM processed_logs WHERE ID IS NOT NULL)
SELECT sv.ID, sv.INTENT_NAME AS silver_intent, pd.INTENT_NAME AS export_intent,
       CASE WHEN isnan(sv.INTENT_CONFIDENCE) THEN NULL ELSE sv.INTENT_CONFIDENCE END
         AS silver_confidence,
       pd.INTENT_CONFIDENCE AS export_confidence, pd.ut AS export_updated_time
FROM sv JOIN pd ON sv.ID = pd.ID
WHERE sv.INTENT_NAME IS DISTINCT FROM pd.INTENT_NAME
   OR (CASE WHEN isnan(sv.INTENT_CONFIDENCE) THEN NULL ELSE sv.INTENT_CONFIDENCE END)
      IS DISTINCT FROM pd.INTENT_CONFIDENCE"""

LATE_ROWS_MISSED_SQL = _with(_PREDICTIONS, _ALL_FIRST) + f"""
SELECT ID, ct AS created_time, ut AS last_updated_time FROM pd
WHERE {_NOT_LOADED.replace('@T', 'pd')}
  AND (ct IS NULL OR ct <= {_CUTOFF}) AND (ut IS NULL OR ut <= {_CUTOFF})"""


def _bad_cells(source: str, column: str) -> str:
    return (f"SELECT '{source}' AS source, _file, _row, '{column}' AS time_column, ID, "
            f"{column} AS raw_text FROM {source} WHERE {column} IS NOT NULL "
            f"AND NOT regexp_matches({column}, '^\\s*$') AND {export_time(column)} IS NULL")


TIME_PARSE_QUARANTINE_SQL = "\nUNION ALL\n".join(
    _bad_cells(s, c) for s in ("chat_export", "predict_export")
    for c in ("CREATED_TIME", "LAST_UPDATED_TIME"))

# ------------------------------------------------------------------- loads --

INITIAL_LOAD_SQL = _with(_PREDICTIONS, _ALL_FIRST, _MESSAGES, _LABELLED) + f"""
SELECT {_BATCH_COLUMNS} FROM cl"""

INCREMENTAL_INGEST_SQL = _with(_PREDICTIONS, _SINCE, _SINCE_FIRST, _MESSAGES, _LABELLED) + f"""
SELECT {_BATCH_COLUMNS} FROM cl WHERE {_NOT_LOADED.replace('@T', 'cl')}"""

RESTART_AFTER_STOP_SQL = INCREMENTAL_INGEST_SQL

NEXT_CHECKPOINT_SQL = f"""
WITH b AS ({INCREMENTAL_INGEST_SQL})
SELECT {_CUTOFF} AS previous_checkpoint, (SELECT max(CREATED_TIME) FROM b) AS batch_max,
       greatest({_CUTOFF}, (SELECT max(CREATED_TIME) FROM b)) AS new_checkpoint,
       (SELECT count(*) FROM b) AS batch_rows"""

STREAM_CATCH_UP_SQL = _with(_PREDICTIONS, _ALL_FIRST, _MESSAGES, _LABELLED) + f"""
SELECT {_BATCH_COLUMNS} FROM cl WHERE {_NOT_LOADED.replace('@T', 'cl')}"""

STREAM_DEDUP_PREDICTIONS_SQL = DEDUP_PREDICTIONS_SQL

SCHEMA_DRIFT_LOAD_SQL = f"""
SELECT *, CAST(NULL AS VARCHAR) AS REVIEW_NOTE FROM ({INITIAL_LOAD_SQL})"""

WORKBOOK_SCAN_SQL = "SELECT * FROM chat_export"

SILVER_REPARTITION_BY_DAY_SQL = f"SELECT *, {_SILVER_DAY} AS log_date FROM processed_logs"

# ------------------------------------------------------------- gold tables --

DAILY_CHAT_STATS_SQL = _with(_SILVER_DATED) + f"""
SELECT log_date, count(*) AS total_messages,
       count(DISTINCT CASE WHEN {_USER} THEN SENDER_ID END) AS unique_users,
       count(DISTINCT SENDER_ID) AS distinct_senders_raw
FROM sd GROUP BY log_date"""

DAILY_DISTINCT_SENDERS_SQL = _with(_SILVER_DATED) + f"""
SELECT DISTINCT log_date, SENDER_ID FROM sd WHERE {_USER}"""

DAILY_INTENT_STATS_SQL = _with(_SILVER_DATED) + """
SELECT log_date, FINAL_INTENT AS intent_group, count(*) AS total_queries,
       count(*) FILTER (WHERE FINAL_INTENT = 'fallback') AS fallback_queries
FROM sd GROUP BY log_date, FINAL_INTENT"""

GOLD_REBUILD_SQL = _with(_SILVER_DATED) + f"""
SELECT log_date, count(*) AS total_messages,
       count(DISTINCT CASE WHEN {_USER} THEN SENDER_ID END) AS unique_users
FROM sd GROUP BY log_date"""

DAILY_USER_SETS_SQL = GOLD_REBUILD_SQL
GOLD_BACKFILL_BY_DAY_SQL = GOLD_REBUILD_SQL
GOLD_SERVING_EXPORT_SQL = GOLD_REBUILD_SQL
STREAM_DAILY_ACTIVE_USERS_SQL = GOLD_REBUILD_SQL
STREAM_DAILY_INTENT_COUNTS_SQL = DAILY_INTENT_STATS_SQL

GOLD_REFRESH_DAY_SQL = f"""
SELECT * FROM ({DAILY_INTENT_STATS_SQL}) WHERE log_date = DATE '2024-09-14'"""

_GROWN_DAILY = f"""
WITH b AS (@BATCH),
rows AS (SELECT {_SILVER_DAY} AS log_date, SENDER_ID FROM processed_logs
         UNION ALL SELECT CAST(CREATED_TIME AS DATE), SENDER_ID FROM b)
SELECT log_date, count(*) AS total_messages,
       count(DISTINCT CASE WHEN {_USER} THEN SENDER_ID END) AS unique_users
FROM rows WHERE log_date IS NOT NULL @WHERE GROUP BY log_date"""

MERGE_GOLD_DELTAS_SQL = (_GROWN_DAILY.replace("@BATCH", INCREMENTAL_INGEST_SQL)
                         .replace("@WHERE", ""))
SCHEDULED_DAILY_RUN_SQL = (_GROWN_DAILY.replace("@BATCH", INCREMENTAL_INGEST_SQL).replace(
    "@WHERE", "AND log_date IN (SELECT CAST(CREATED_TIME AS DATE) FROM b)"))
STREAM_INGEST_AND_REFRESH_SQL = (_GROWN_DAILY.replace("@BATCH", STREAM_CATCH_UP_SQL)
                                 .replace("@WHERE", ""))

# ---------------------------------------------------------------- reports --

_INTENT_TOTALS = f"""
WITH d AS ({DAILY_INTENT_STATS_SQL}),
t AS (SELECT intent_group, CAST(sum(total_queries) AS BIGINT) AS total,
             CAST(sum(fallback_queries) AS BIGINT) AS fallback FROM d GROUP BY intent_group)"""

FALLBACK_PCT_SQL = _INTENT_TOTALS + """
SELECT intent_group, total, fallback, CAST(round(fallback * 100.0 / total, 2) AS DOUBLE)
       AS fallback_pct
FROM t ORDER BY total DESC"""

INTENT_SHARE_SQL = _INTENT_TOTALS + """
SELECT intent_group, total, CAST(total AS DOUBLE) / sum(total) OVER () AS share FROM t"""

TOP_INTENTS_SQL = _INTENT_TOTALS + """
SELECT row_number() OVER (ORDER BY total DESC, intent_group ASC NULLS LAST) AS rank,
       intent_group, total FROM t"""

GOLD_FIRST_ROWS_SQL = f"""
SELECT * FROM ({DAILY_INTENT_STATS_SQL})
ORDER BY log_date, intent_group ASC NULLS FIRST LIMIT 10"""

DAILY_VOLUME_SERIES_SQL = _with(_SILVER_DATED) + """
SELECT log_date, count(*) AS total_messages FROM sd GROUP BY log_date ORDER BY log_date"""

DAILY_VOLUME_TREND_SQL = _with(_SILVER_DATED) + """,
p AS (SELECT log_date, count(*) AS y FROM sd GROUP BY log_date),
q AS (SELECT log_date, CAST(y AS DOUBLE) AS y,
             CAST(log_date - (SELECT min(log_date) FROM p) AS DOUBLE) AS x FROM p)
SELECT min(log_date) AS first_day, count(*) AS days,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(y, x) END AS slope,
       CASE WHEN count(*) = 1 THEN avg(y) ELSE regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) = 1 THEN NULL ELSE regr_r2(y, x) END AS r2
FROM q"""

TABLE_ROW_COUNTS_SQL = f"""
SELECT 'processed_logs' AS table_name, count(*) AS row_count FROM processed_logs
UNION ALL SELECT 'gold_chat_stats_daily', count(*) FROM ({GOLD_REBUILD_SQL})
UNION ALL SELECT 'gold_fallback_stats_daily', count(*) FROM ({DAILY_INTENT_STATS_SQL})"""

RECENT_LOADS_SQL = """
SELECT run_id, started_at, finished_at, status, checkpoint_after, rows_written FROM load_log
ORDER BY started_at DESC, run_id DESC LIMIT 10"""

DAILY_UNANSWERED_RATE_SQL = _with(_SILVER_DATED) + """
SELECT log_date, count(*) AS total,
       count(*) FILTER (WHERE FINAL_INTENT = 'fallback') AS fallback,
       count(*) FILTER (WHERE FINAL_INTENT = 'bot_khong_hieu') AS not_understood,
       CAST(count(*) FILTER (WHERE FINAL_INTENT IN ('fallback', 'bot_khong_hieu')) AS DOUBLE)
         / count(*) AS unanswered_rate
FROM sd GROUP BY log_date"""

LOW_CONFIDENCE_BY_INTENT_SQL = """
WITH s AS (SELECT INTENT_NAME,
                  CASE WHEN isnan(INTENT_CONFIDENCE) THEN NULL ELSE INTENT_CONFIDENCE END AS c,
                  CASE WHEN isnan(NLU_THRESHOLD) THEN NULL ELSE NLU_THRESHOLD END AS t
           FROM processed_logs)
SELECT INTENT_NAME, count(*) AS predictions,
       count(*) FILTER (WHERE INTENT_NAME IS DISTINCT FROM 'fallback' AND c < t) AS below_threshold,
       count(*) FILTER (WHERE c = t) AS at_threshold,
       CAST(count(*) FILTER (WHERE INTENT_NAME IS DISTINCT FROM 'fallback' AND c < t) AS DOUBLE)
         / count(*) AS below_share
FROM s GROUP BY INTENT_NAME"""

CONFIDENCE_HISTOGRAM_SQL = """
SELECT MODEL_VERSION,
       CAST(CASE WHEN INTENT_CONFIDENCE IS NULL OR isnan(INTENT_CONFIDENCE) THEN NULL
                 WHEN INTENT_CONFIDENCE = 1.0 THEN 9
                 ELSE floor(INTENT_CONFIDENCE * 10) END AS INTEGER) AS bucket,
       count(*) AS rows
FROM processed_logs GROUP BY ALL"""

TOP_SENDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, SENDER_ID) AS INTEGER) AS rank,
       SENDER_ID, count(*) AS rows
FROM processed_logs WHERE {_USER} GROUP BY SENDER_ID
ORDER BY rows DESC, SENDER_ID LIMIT 20"""

UNRECOGNIZED_QUESTIONS_SQL = f"""
WITH q AS (
  SELECT trim(regexp_replace(lower(nfc_normalize(MESSAGE_TEXT)), '\\s+', ' ', 'g')) AS question,
         SENDER_ID
  FROM processed_logs
  WHERE FINAL_INTENT IN ('fallback', 'bot_khong_hieu') AND MESSAGE_TYPE = 'text'
    AND MESSAGE_TEXT IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, question) AS INTEGER) AS rank,
       question, count(*) AS rows,
       count(DISTINCT CASE WHEN {_USER} THEN SENDER_ID END) AS users
FROM q WHERE question <> '' GROUP BY question
ORDER BY rows DESC, question LIMIT 50"""

_USER_DAYS = _with(_SILVER_DATED) + f""",
ud AS (SELECT DISTINCT log_date, SENDER_ID FROM sd WHERE {_USER})"""

PERIOD_UNIQUE_USERS_SQL = _USER_DAYS + f"""
SELECT (SELECT min(log_date) FROM sd) AS first_day, (SELECT max(log_date) FROM sd) AS last_day,
       (SELECT count(*) FROM sd) AS total_messages,
       (SELECT count(DISTINCT SENDER_ID) FROM ud) AS unique_users,
       (SELECT count(*) FROM ud) AS sum_daily_users"""

WEEKLY_ACTIVE_USERS_SQL = _with(_SILVER_DATED) + f"""
SELECT CAST(date_trunc('week', log_date) AS DATE) AS week_start, count(*) AS messages,
       count(DISTINCT CASE WHEN {_USER} THEN SENDER_ID END) AS unique_users
FROM sd GROUP BY ALL"""

MONTHLY_ACTIVE_USERS_SQL = _with(_SILVER_DATED) + f"""
SELECT CAST(date_trunc('month', log_date) AS DATE) AS month_start, count(*) AS messages,
       count(DISTINCT CASE WHEN {_USER} THEN SENDER_ID END) AS unique_users
FROM sd GROUP BY ALL"""

ROLLING_7DAY_ACTIVE_USERS_SQL = _USER_DAYS + """,
days AS (SELECT DISTINCT log_date FROM sd)
SELECT d.log_date,
       (SELECT count(*) FROM ud WHERE ud.log_date = d.log_date) AS active_1d,
       (SELECT count(DISTINCT SENDER_ID) FROM ud
        WHERE ud.log_date BETWEEN d.log_date - 6 AND d.log_date) AS active_7d
FROM days d"""

NEW_VS_RETURNING_USERS_SQL = _USER_DAYS + """,
firsts AS (SELECT SENDER_ID, min(log_date) AS first_day FROM ud GROUP BY SENDER_ID),
days AS (SELECT DISTINCT log_date FROM sd)
SELECT d.log_date,
       (SELECT count(*) FROM ud WHERE ud.log_date = d.log_date) AS active_users,
       (SELECT count(*) FROM firsts f WHERE f.first_day = d.log_date) AS new_users,
       (SELECT count(*) FROM ud WHERE ud.log_date = d.log_date)
         - (SELECT count(*) FROM firsts f WHERE f.first_day = d.log_date) AS returning_users
FROM days d"""

WEEKLY_RETENTION_COHORTS_SQL = _USER_DAYS + """,
c AS (SELECT SENDER_ID, CAST(date_trunc('week', min(log_date)) AS DATE) AS cohort_week
      FROM ud GROUP BY SENDER_ID),
w AS (SELECT DISTINCT SENDER_ID, CAST(date_trunc('week', log_date) AS DATE) AS week FROM ud),
a AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset
      FROM w JOIN c USING (SENDER_ID))
SELECT a.cohort_week, a.week_offset, count(*) AS users,
       (SELECT count(*) FROM c WHERE c.cohort_week = a.cohort_week) AS cohort_size
FROM a GROUP BY a.cohort_week, a.week_offset"""

SENDER_ACTIVITY_SQL = f"""
SELECT SENDER_ID, count(*) AS rows, count(DISTINCT {_SILVER_DAY}) AS active_days,
       min({_SILVER_TS}) AS first_seen, max({_SILVER_TS}) AS last_seen,
       count(*) FILTER (WHERE FINAL_INTENT = 'fallback') AS fallback_rows,
       count(*) FILTER (WHERE FINAL_INTENT = 'bot_khong_hieu') AS not_understood_rows
FROM processed_logs WHERE {_USER} GROUP BY SENDER_ID"""

HOURLY_VOLUME_SQL = _with(_SILVER_DATED) + f"""
SELECT CAST(isodow(log_date) AS INTEGER) AS weekday, CAST(hour({_SILVER_TS}) AS INTEGER) AS hour,
       count(*) AS rows, count(DISTINCT CASE WHEN {_USER} THEN SENDER_ID END) AS users
FROM sd GROUP BY ALL"""

CHANNEL_DAILY_VOLUME_SQL = _with(_SILVER_DATED) + f"""
SELECT log_date, CHANNEL, count(*) AS messages,
       count(DISTINCT CASE WHEN {_USER} THEN SENDER_ID END) AS users,
       CAST(count(*) FILTER (WHERE FINAL_INTENT IN ('fallback', 'bot_khong_hieu')) AS DOUBLE)
         / count(*) AS unanswered_share
FROM sd GROUP BY ALL"""

MODEL_VERSION_DAILY_SQL = _with(_SILVER_DATED) + """
SELECT log_date, MODEL_VERSION, count(*) AS predictions,
       avg(CASE WHEN isnan(INTENT_CONFIDENCE) THEN NULL ELSE INTENT_CONFIDENCE END)
         AS mean_confidence,
       CAST(count(*) FILTER (WHERE FINAL_INTENT = 'fallback') AS DOUBLE) / count(*)
         AS fallback_share
FROM sd GROUP BY ALL"""


def _column_quality(name: str, kind: str) -> str:
    blank = (f"count(*) FILTER (WHERE regexp_matches({name}, '^\\s*$'))"
             if kind == "text" else "0")
    nan = f"count(*) FILTER (WHERE isnan({name}))" if kind == "double" else "0"
    return (f"SELECT '{name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS null_count, "
            f"CAST({blank} AS BIGINT) AS blank_count, CAST({nan} AS BIGINT) AS nan_count, "
            f"count(DISTINCT {name}) AS distinct_count FROM processed_logs")


SILVER_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_column_quality(n, k) for n, k in [
    ("ID", "long"), ("ID_CHATLOG", "long"), ("INTENT_NAME", "text"),
    ("INTENT_CONFIDENCE", "double"), ("NLU_THRESHOLD", "double"), ("CREATED_TIME", "text"),
    ("LAST_UPDATED_TIME", "text"), ("MODEL_VERSION", "text"), ("SENDER_ID", "text"),
    ("MESSAGE_TYPE", "text"), ("MESSAGE_TEXT", "text"), ("CHANNEL", "text"),
    ("FINAL_INTENT", "text")])


# ---------------------------------------------------- repairs and insights --

def _repaired(column: str) -> str:
    new = {"CREATED_TIME": "strftime(c.ct, '%Y-%m-%d %H:%M:%S')",
           "LAST_UPDATED_TIME": "strftime(c.ut, '%Y-%m-%d %H:%M:%S')"}.get(column, f"c.{column}")
    if column in ("SENDER_ID", "MESSAGE_TYPE", "MESSAGE_TEXT", "CHANNEL"):
        return f"CASE WHEN c.matched THEN {new} ELSE s.{column} END AS {column}"
    if column.endswith("_TIME"):
        return f"coalesce({new}, s.{column}) AS {column}"
    return f"CASE WHEN c.ID IS NULL THEN s.{column} ELSE {new} END AS {column}"


SILVER_COLUMN_NAMES = ["ID", "ID_CHATLOG", "INTENT_NAME", "INTENT_CONFIDENCE", "NLU_THRESHOLD",
                       "CREATED_TIME", "LAST_UPDATED_TIME", "MODEL_VERSION", "SENDER_ID",
                       "MESSAGE_TYPE", "MESSAGE_TEXT", "CHANNEL", "FINAL_INTENT"]

SILVER_REPAIR_SQL = _with(_PREDICTIONS, _ALL_FIRST, _MESSAGES, _LABELLED) + f"""
SELECT {", ".join(map(_repaired, SILVER_COLUMN_NAMES))}
FROM processed_logs s LEFT JOIN cl c ON s.ID = c.ID
UNION
SELECT ID, ID_CHATLOG, INTENT_NAME, INTENT_CONFIDENCE, NLU_THRESHOLD,
       strftime(ct, '%Y-%m-%d %H:%M:%S'), strftime(ut, '%Y-%m-%d %H:%M:%S'), MODEL_VERSION,
       SENDER_ID, MESSAGE_TYPE, MESSAGE_TEXT, CHANNEL, FINAL_INTENT
FROM cl WHERE {_NOT_LOADED.replace('@T', 'cl')}"""

PREDICTION_RECONCILIATION_SQL = _with(_PREDICTIONS) + f""",
silver AS (SELECT ID, bool_or({_SILVER_TS} IS NOT NULL) AS dated FROM processed_logs GROUP BY ID),
due AS (SELECT ID, coalesce(bool_or(ct > {_CUTOFF} OR ut > {_CUTOFF}), false)
               OR {_CUTOFF} IS NULL AS due FROM pp GROUP BY ID),
nth AS (SELECT ID, _file, row_number() OVER (PARTITION BY ID ORDER BY _file, _row) AS nth FROM pp)
SELECT _file, CASE WHEN nth > 1 THEN 'repeated' WHEN dated THEN 'in_gold'
                   WHEN NOT dated THEN 'undated' WHEN due THEN 'pending' ELSE 'missed' END AS fate,
       count(*) AS rows
FROM nth LEFT JOIN silver ON nth.ID IS NOT DISTINCT FROM silver.ID
     LEFT JOIN due ON nth.ID IS NOT DISTINCT FROM due.ID
GROUP BY ALL"""

_CONVERSATIONS = f"""
WITH u AS (SELECT DISTINCT *, {_SILVER_TS} AS ts FROM processed_logs
           WHERE {_USER} AND {_SILVER_TS} IS NOT NULL),
g AS (SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY SENDER_ID ORDER BY ts)
                          + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM u),
c AS (SELECT *, sum(fresh) OVER (PARTITION BY SENDER_ID ORDER BY ts) AS nth,
             coalesce(FINAL_INTENT IN ('fallback', 'bot_khong_hieu'), false) AS failure FROM g)"""

CONVERSATION_SESSIONS_SQL = _CONVERSATIONS + """,
e AS (SELECT *, max(ts) OVER (PARTITION BY SENDER_ID, nth) AS last_ts FROM c)
SELECT SENDER_ID, min(ts) AS session_start, max(ts) AS session_end, count(*) AS queries,
       count(*) FILTER (WHERE failure) AS failed,
       bool_or(failure AND ts = last_ts) AS ended_unanswered
FROM e GROUP BY SENDER_ID, nth"""

INTENT_TRANSITIONS_SQL = _CONVERSATIONS + """,
n AS (SELECT FINAL_INTENT AS from_intent, lead(FINAL_INTENT) OVER w AS to_intent,
             lead(1) OVER w AS more
      FROM c WINDOW w AS (PARTITION BY SENDER_ID, nth
                          ORDER BY ts, ID NULLS FIRST, FINAL_INTENT NULLS FIRST)),
t AS (SELECT from_intent, to_intent, count(*) AS transitions FROM n WHERE more = 1 GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_intent) AS share FROM t"""

STAGED_LOAD_AUDIT_SQL = f"""
SELECT ID, CREATED_TIME, INTENT_CONFIDENCE,
       CASE WHEN ID IS NULL THEN 'no_id' WHEN CREATED_TIME IS NULL THEN 'no_time'
            WHEN INTENT_CONFIDENCE < 0 OR INTENT_CONFIDENCE > 1 THEN 'bad_score'
            ELSE 'ok' END AS verdict
FROM ({INCREMENTAL_INGEST_SQL})"""

GOLD_DATA_DICTIONARY_SQL = f"""
WITH a AS (SELECT count(*) AS n FROM ({GOLD_REBUILD_SQL})),
b AS (SELECT count(*) AS n FROM ({DAILY_INTENT_STATS_SQL}))
SELECT 'gold_chat_stats_daily' AS table_name, position, column_name, data_type, default_value,
       comment, n AS table_rows
FROM a, (VALUES (1, 'log_date', 'date', NULL, 'Ngày thống kê'),
                (2, 'total_messages', 'bigint', '0', 'Tổng số tin nhắn'),
                (3, 'unique_users', 'bigint', NULL, 'User duy nhất (bitmap)'))
        v(position, column_name, data_type, default_value, comment)
UNION ALL
SELECT 'gold_fallback_stats_daily', v.*, n
FROM b, (VALUES (1, 'log_date', 'date', NULL, 'Ngày thống kê'),
                (2, 'intent_group', 'string', NULL, 'Nhóm ý định'),
                (3, 'total_queries', 'bigint', '0', 'Tổng câu hỏi'),
                (4, 'fallback_queries', 'bigint', '0', 'Số fallback')) v"""

MERGE_INTENT_DELTAS_SQL = f"""
WITH b AS ({INCREMENTAL_INGEST_SQL}),
r AS (SELECT {_SILVER_DAY} AS log_date, FINAL_INTENT AS intent_group FROM processed_logs
      UNION ALL SELECT CAST(CREATED_TIME AS DATE), FINAL_INTENT FROM b)
SELECT log_date, intent_group, count(*) AS total_queries,
       count(*) FILTER (WHERE intent_group = 'fallback') AS fallback_queries
FROM r WHERE log_date IS NOT NULL GROUP BY ALL"""

DASHBOARD_FROM_EXPORTS_SQL = f"""
WITH b AS (SELECT *, CAST(CREATED_TIME AS DATE) AS log_date FROM ({INITIAL_LOAD_SQL})
           WHERE CREATED_TIME IS NOT NULL)
SELECT 'daily_messages' AS chart, CAST(log_date AS VARCHAR) AS label, count(*) AS value
FROM b GROUP BY log_date
UNION ALL
SELECT 'daily_users', CAST(log_date AS VARCHAR), count(DISTINCT CASE WHEN {_USER} THEN SENDER_ID END)
FROM b GROUP BY log_date
UNION ALL
SELECT 'intent_queries', FINAL_INTENT, count(*) FROM b GROUP BY FINAL_INTENT"""

MESSAGE_OUTCOMES_SQL = f"""
WITH m AS ({DEDUP_MESSAGES_SQL}), p AS ({ENRICH_PREDICTIONS_SQL}), c AS ({CLASSIFY_INTENT_SQL}),
n AS (SELECT ID_CHATLOG, count(*) AS predictions,
             count(*) FILTER (WHERE FINAL_INTENT IN ('fallback', 'bot_khong_hieu')) AS failed,
             count(FINAL_INTENT) AS labelled
      FROM p JOIN c ON p.ID IS NOT DISTINCT FROM c.ID GROUP BY ID_CHATLOG)
SELECT ID, SENDER_ID, created_time, MESSAGE_TYPE, CHANNEL, coalesce(predictions, 0) AS predictions,
       coalesce(failed, 0) AS failed,
       CASE WHEN predictions IS NULL THEN 'not_classified' WHEN labelled > failed THEN 'answered'
            WHEN failed > 0 THEN 'failed' ELSE 'no_label' END AS outcome
FROM m LEFT JOIN n ON m.ID = n.ID_CHATLOG"""

THRESHOLD_WHAT_IF_SQL = """
WITH s AS (SELECT MODEL_VERSION,
                  CASE WHEN NOT isnan(INTENT_CONFIDENCE) THEN INTENT_CONFIDENCE END AS score,
                  CASE WHEN NOT isnan(NLU_THRESHOLD) THEN NLU_THRESHOLD END AS today
           FROM processed_logs WHERE INTENT_NAME IS DISTINCT FROM 'fallback'),
r AS (SELECT MODEL_VERSION, CAST(pct AS INTEGER) AS threshold_pct,
             coalesce(score < CAST(pct AS DOUBLE) / 100, false) AS rejects,
             coalesce(score < today, false) AS now
      FROM s, range(101) t(pct))
SELECT MODEL_VERSION, threshold_pct, count(*) AS predictions,
       count(*) FILTER (WHERE rejects) AS rejected,
       count(*) FILTER (WHERE rejects AND NOT now) AS newly_rejected,
       count(*) FILTER (WHERE now AND NOT rejects) AS newly_accepted
FROM r GROUP BY ALL"""

USAGE_CUBE_SQL = _with(_SILVER_DATED) + f""",
d AS (SELECT CAST(date_trunc('month', log_date) AS DATE) AS month, CHANNEL AS channel,
             FINAL_INTENT AS intent_group, CASE WHEN {_USER} THEN SENDER_ID END AS sender
      FROM sd)
SELECT CASE grouping(month, channel, intent_group)
         WHEN 0 THEN 'month,channel,intent_group' WHEN 1 THEN 'month,channel'
         WHEN 2 THEN 'month,intent_group' WHEN 3 THEN 'month' WHEN 4 THEN 'channel,intent_group'
         WHEN 5 THEN 'channel' WHEN 6 THEN 'intent_group' ELSE 'total' END AS level,
       month, channel, intent_group, count(*) AS queries,
       count(*) FILTER (WHERE intent_group IN ('fallback', 'bot_khong_hieu')) AS failed,
       count(DISTINCT sender) AS users
FROM d GROUP BY CUBE (month, channel, intent_group) HAVING count(*) > 0"""

PREDICTION_HISTORY_SQL = _with(_PREDICTIONS) + """,
v AS (SELECT *, row(ID_CHATLOG, INTENT_NAME, INTENT_CONFIDENCE, NLU_THRESHOLD, MODEL_VERSION) AS now
      FROM pp WHERE ID IS NOT NULL),
s AS (SELECT *, lag(now) OVER w IS DISTINCT FROM now OR row_number() OVER w = 1 AS starts
      FROM v WINDOW w AS (PARTITION BY ID ORDER BY _file, _row))
SELECT ID, CAST(row_number() OVER w AS INTEGER) AS version, ID_CHATLOG, INTENT_NAME,
       INTENT_CONFIDENCE, NLU_THRESHOLD, MODEL_VERSION, _file AS valid_from,
       lead(_file) OVER w AS valid_to
FROM s WHERE starts WINDOW w AS (PARTITION BY ID ORDER BY _file, _row)"""


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query whose result SQL can state exactly."""
    return {name[:-4].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and name.isupper() and isinstance(sql, str)}
