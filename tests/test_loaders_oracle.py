"""Loading jobs against SQL statements of their results."""

from __future__ import annotations

import os

import pytest

from custlens import jobs
from custlens.sources import loaders_sql as q

from .conftest import data_root
from .oracle import assert_same, duck

CASES = [
    (jobs.load_loyalty_tables, q.LOAD_LOYALTY_TABLES_SQL),
    (jobs.load_subscription_tables, q.LOAD_SUBSCRIPTION_TABLES_SQL),
    (jobs.load_bank_tables, q.LOAD_BANK_TABLES_SQL),
    (jobs.append_ledger_batches, q.APPEND_LEDGER_BATCHES_SQL),
    (jobs.ingest_ledger_feed, q.INGEST_LEDGER_FEED_SQL),
    (jobs.merge_plan_changes, q.MERGE_PLAN_CHANGES_SQL),
    (jobs.upsert_members, q.UPSERT_MEMBERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    assert_same(job(spark, base), duck(base), sql)
