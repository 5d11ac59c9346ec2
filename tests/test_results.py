"""Compare each job that has reference SQL with the result of running that SQL in DuckDB."""

import pytest

from smeltery.jobs import JOBS
from smeltery.settings import configured
from tests.support import assert_matches_sql, get_physical_plan, get_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]

# Jobs that use a different code path for hot keys or tables too large to broadcast.
SIZE_AWARE_JOBS = [
    "bronze_ingest",
    "cdc_sequence_audit",
    "cdc_version_history",
    "classify_by_rules",
    "conflicting_ids",
    "duplicate_clusters",
    "gold_backfill_by_load",
    "load_diff",
    "load_version_history",
    "orphan_districts",
    "recover_missing_ids",
    "repair_states",
    "reparent_districts",
    "resent_files",
    "resolve_successor_ids",
    "silver_quarantine",
    "stream_bronze_ingest",
]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_realistic_data(spark, sample_dir, name):
    assert_matches_sql(
        JOBS[name](spark, sample_dir), get_reference_sql(name), sample_dir
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    with configured(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
        )


@pytest.mark.parametrize("name", SIZE_AWARE_JOBS)
def test_large_data_code_paths_match_reference_sql(
    spark, awkward_dir, as_if_huge, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables_and_avoids_python_udfs_and_cross_joins(
    spark, empty_dir, written_plans, name
):
    result_df = JOBS[name](spark, empty_dir)
    plan = "".join([*written_plans, get_physical_plan(result_df)])
    assert not [
        operator
        for operator in ("Python", "Cartesian", "NestedLoop")
        if operator in plan
    ]
    if name in JOBS_WITH_REFERENCE_SQL:
        assert_matches_sql(result_df, get_reference_sql(name), empty_dir)
    else:
        assert len(result_df.collect()) == (3 if name == "evolve_bronze_schema" else 0)
