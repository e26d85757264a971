"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from chatlake import jobs
from chatlake.plans.reference_sql import reference_queries
from compare import diff, duckdb_rows

SQL = reference_queries()
NAMES = sorted(n for n in SQL if hasattr(jobs, n))
# Jobs that write tables and run many small steps; checked on the smallest scale only.
STATEFUL = {"gold_backfill_by_day", "gold_rebuild", "daily_user_sets", "gold_refresh_day",
            "gold_serving_export", "incremental_ingest", "initial_load", "next_checkpoint",
            "restart_after_stop", "scheduled_daily_run", "merge_gold_deltas",
            "silver_repartition_by_day", "time_parse_quarantine", "staged_load_audit",
            "gold_data_dictionary", "merge_intent_deltas", "dashboard_from_exports"}


def _check(spark, data_dir, name):
    cols, expected = duckdb_rows(data_dir, SQL[name])
    df = getattr(jobs, name)(spark, data_dir)
    assert list(df.columns) == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in STATEFUL])
def test_odd_rows(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)
