"""Tests for the query plans and results of the history jobs that read the load archive."""

import re
from datetime import date

import pytest

from smeltery.plans.history import diff_loads, versions_from_loads
from smeltery.sources.inputs import read_input
from tests.support import to_multiset, make_df, get_physical_plan


@pytest.mark.parametrize("job", [diff_loads, versions_from_loads])
def test_input_is_scanned_once_even_with_skewed_ids(
    spark, awkward_dir, as_if_huge, job
):
    plan = get_physical_plan(job(read_input(spark, awkward_dir, "municipios_loads")))
    assert plan.count(") Scan parquet") == 1
    assert plan.index("partial_min") < plan.index("hashpartitioning(municipio_id")


@pytest.mark.parametrize("job", [diff_loads, versions_from_loads])
def test_shuffle_by_id_excludes_derived_columns(spark, awkward_dir, job):
    plan = get_physical_plan(job(read_input(spark, awkward_dir, "municipios_loads")))
    shuffled_columns = re.findall(
        r"(\w+)#", re.findall(r"\) Exchange\nInput.*", plan)[-1]
    )
    assert sorted(shuffled_columns) == [
        "ingestion_date",
        "municipio_id",
        "municipio_name",
        "state",
    ]


def test_versions_plan_has_no_hash_aggregate(spark, awkward_dir):
    versions = versions_from_loads(read_input(spark, awkward_dir, "municipios_loads"))
    assert "HashAggregate" not in get_physical_plan(versions)


def test_null_attributes_differ_from_missing_record_and_duplicates_count_once(spark):
    jan, feb, mar, apr, may = (date(2023, month, 1) for month in range(1, 6))
    null_attribute_rows = [("1", None, None, day) for day in (jan, jan, feb, apr)]
    renamed_rows = [
        ("2", "Itu", "SP", feb),
        ("2", None, "AC", feb),
        ("2", " itu", "sp", feb),
    ]
    renamed_rows += [("2", "", None, apr), ("2", None, None, may)]
    invalid_id_rows = [(None, None, None, mar), ("x", "Itu", "SP", mar)]
    bronze = make_df(
        spark, "municipios_loads", null_attribute_rows + renamed_rows + invalid_id_rows
    )
    assert to_multiset(versions_from_loads(bronze)) == to_multiset(
        [
            (1, jan, mar, None, None, 2),
            (1, apr, may, None, None, 1),
            (2, feb, mar, "ITU", "SP", 1),
            (2, apr, may, "", None, 1),
            (2, may, None, None, None, 1),
        ]
    )
    assert to_multiset(diff_loads(bronze)) == to_multiset(
        [
            (mar, 1, "D", None, None, None, None),
            (apr, 1, "I", None, None, None, None),
            (may, 1, "D", None, None, None, None),
            (feb, 2, "I", None, None, "ITU", "SP"),
            (mar, 2, "D", "ITU", "SP", None, None),
            (apr, 2, "I", None, None, "", None),
            (may, 2, "U", "", None, None, None),
        ]
    )
