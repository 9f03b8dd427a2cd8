"""Node allocation queries against their SQL statements."""

from __future__ import annotations

import os

import pytest

from custlens import jobs
from custlens.plans import allocation_sql as q

from .conftest import data_root
from .oracle import assert_same, duck

CASES = [
    (jobs.unique_nodes, q.UNIQUE_NODES_SQL),
    (jobs.nodes_per_region, q.NODES_PER_REGION_SQL),
    (jobs.customers_per_region, q.CUSTOMERS_PER_REGION_SQL),
    (jobs.distinct_nodes_per_region, q.DISTINCT_NODES_PER_REGION_SQL),
    (jobs.distinct_customers_per_region, q.DISTINCT_CUSTOMERS_PER_REGION_SQL),
    (jobs.avg_reallocation_days, q.AVG_REALLOCATION_DAYS_SQL),
    (jobs.avg_reallocation_days_by_stay, q.AVG_REALLOCATION_DAYS_BY_STAY_SQL),
    (jobs.reallocation_percentiles, q.REALLOCATION_PERCENTILES_SQL),
    (jobs.reallocation_percentiles_by_stay, q.REALLOCATION_PERCENTILES_BY_STAY_SQL),
    (jobs.node_occupancy_as_of, q.NODE_OCCUPANCY_AS_OF_SQL),
    (jobs.customer_node_history, q.CUSTOMER_NODE_HISTORY_SQL),
    (jobs.region_activity_by_month, q.REGION_ACTIVITY_BY_MONTH_SQL),
    (jobs.node_load_by_month, q.NODE_LOAD_BY_MONTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    assert_same(job(spark, base), duck(base), sql)
