"""Final results of the registered streaming jobs against SQL statements."""

from __future__ import annotations

import os

import pytest

from custlens import jobs
from custlens.streaming import streaming_sql as q

from .conftest import data_root
from .oracle import assert_same, duck

CASES = [
    (jobs.streaming_current_plan, q.CURRENT_PLAN_SQL),
    (jobs.daily_ledger_totals_on_time, q.DAILY_LEDGER_TOTALS_ON_TIME_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    assert_same(job(spark, base), duck(base), sql)
