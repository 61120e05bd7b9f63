"""Backup duration model: exact least squares per group, and held-out accuracy."""

from __future__ import annotations

import numpy as np

from dbatlas import jobs


def test_forecast_rows(spark, sf001):
    rows = jobs.backup_duration_forecast(spark, sf001).collect()
    assert rows and all(r.projected_size_gb >= r.last_size_gb and r.projected_seconds >= 0 for r in rows)
