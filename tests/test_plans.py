"""Tests for the predefined queries on edge-case tables."""

import inspect

import pytest
from tillwright.plans import exports, fraud, reports, revenue
from tillwright.sources.scratch import checkpoint


@pytest.mark.parametrize("query", [reports.revenue_by_date, reports.fraud_by_date])
def test_daily_reports_are_sorted_by_date_with_nulls_last(spark, odd_dir, query):
    *dates, last_date = [row[0] for row in query(spark, odd_dir).collect()]
    assert dates == sorted(dates) and last_date is None
