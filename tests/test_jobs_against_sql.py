"""Each job at sf0.01 returns exactly the rows its DuckDB statement describes."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from touchline.plans import duckdb_sql as q
from touchline.plans import jobs


MORE_CASES = [
    (jobs.scd_detect_changes, q.SCD_DETECT_CHANGES_SQL),
    (jobs.scd_insert_new, q.SCD_INSERT_NEW_SQL),
    (jobs.scd_close_versions, q.SCD_CLOSE_VERSIONS_SQL),
    (jobs.scd_open_versions, q.SCD_OPEN_VERSIONS_SQL),
    (jobs.scd6_apply, q.PLAYER_DIM_SQL),
    (jobs.scd_change_summary, q.SCD_CHANGE_SUMMARY_SQL),
    (jobs.scd_initial_load, q.SCD_INITIAL_LOAD_SQL),
    (jobs.dimension_extend, q.DIMENSION_EXTEND_SQL),
    (jobs.warehouse_bootstrap, q.WAREHOUSE_BOOTSTRAP_SQL),
    (jobs.standings_reconciliation, q.STANDINGS_RECONCILIATION_SQL),
    (jobs.daily_warehouse_load, q.DAILY_STEP_COUNTS_SQL),
    (jobs.report_team_form, q.TEAM_FORM_SQL),
    (jobs.report_head_to_head, q.HEAD_TO_HEAD_SQL),
]


@pytest.mark.parametrize("job,sql", MORE_CASES, ids=[j.__name__ for j, _ in MORE_CASES])
def test_more_jobs_match_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", MORE_CASES, ids=[j.__name__ for j, _ in MORE_CASES])
def test_more_jobs_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
