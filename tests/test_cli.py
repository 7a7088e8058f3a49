"""The command-line runner lists jobs and writes a job's result to a new path."""

import datetime as dt
import tempfile

import pytest

from tillbook.__main__ import job_names, main, parameters
from tillbook.plans import jobs


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "loyalty_tier_from_orders" in listed


def test_writes_result_to_a_new_path_only(spark, odd_dir):
    out = f"{tempfile.mkdtemp(prefix='tillbook-cli-')}/health"
    assert main(["store_stock_health", odd_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["store_id", "well_stocked", "moderate", "low"] and written.count() > 0
    with pytest.raises(Exception):
        main(["store_stock_health", odd_dir, "--out", out])


def test_parameters_take_their_declared_types(capsys):
    assert parameters(jobs.declining_customers, ["year=2024"]) == {"year": 2024}
    assert parameters(jobs.order_history, ["start=2025-01-31", "end=none"]) == {"start": dt.date(2025, 1, 31), "end": None}
    assert parameters(jobs.product_search, ["name=100%", "category_id=3"]) == {"name": "100%", "category_id": 3}
    with pytest.raises(SystemExit):
        main(["declining_customers", "/nowhere", "--set", "month=3"])
    assert "it takes: year" in capsys.readouterr().err


def test_a_job_runs_for_the_year_asked_for(spark, odd_dir):
    out = f"{tempfile.mkdtemp(prefix='tillbook-cli-')}/declining"
    assert main(["declining_customers", odd_dir, "--set", "year=2023", "--out", out]) == 0
    expected = jobs.declining_customers(spark, odd_dir, 2023).collect()
    assert sorted(spark.read.parquet(out).collect()) == sorted(expected) and expected
