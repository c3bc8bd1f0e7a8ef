"""Approximate attempt-duration percentiles stay within their error bounds of the exact quantiles."""

from __future__ import annotations

import math
import os

import pytest

from sheetwright import jobs
from tests.compare import duck

EXACT = """
WITH a AS (
  SELECT DISTINCT attempt_id, worker, epoch_us(ended_at) - epoch_us(started_at) AS us
  FROM export_attempts WHERE ended_at IS NOT NULL
)
SELECT worker, count(*) AS n, avg(us / 1e6) AS mean_seconds, list(us / 1e6 ORDER BY us) AS sorted
FROM a GROUP BY worker
"""


def _at(sorted_values: list[float], q: float) -> float:
    """Value at rank ceil(q * n), counting from 1."""
    return sorted_values[max(1, math.ceil(q * len(sorted_values))) - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_within_bounds(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = {r.worker: r for r in jobs.worker_attempt_durations(spark, base).collect()}
    exact = {w: (n, mean, vals) for w, n, mean, vals in duck(base).sql(EXACT).fetchall()}
    assert set(got) == set(exact)
    for worker, (n, mean, vals) in exact.items():
        r = got[worker]
        assert r.n_attempts == n
        assert r.mean_seconds == pytest.approx(mean, rel=1e-9)
        assert _at(vals, 0.49) <= r.p50_seconds <= _at(vals, 0.51)
        assert _at(vals, 0.94) <= r.p95_seconds <= _at(vals, 0.96)
