"""Building-block questions against their SQL statements."""

from __future__ import annotations

import os

import pytest

from custlens.plans import primitives as p
from custlens.plans import primitives_sql as q

from .conftest import data_root
from .oracle import assert_same, duck

CASES = [
    (p.table_scan, q.TABLE_SCAN_SQL), (p.typed_load, q.TYPED_LOAD_SQL),
    (p.append_batches, q.APPEND_BATCHES_SQL), (p.replace_table, q.REPLACE_TABLE_SQL),
    (p.temp_result, q.TEMP_RESULT_SQL), (p.project_alias, q.PROJECT_ALIAS_SQL),
    (p.filter_compare, q.FILTER_COMPARE_SQL), (p.filter_boolean, q.FILTER_BOOLEAN_SQL),
    (p.filter_in_list, q.FILTER_IN_LIST_SQL), (p.filter_between, q.FILTER_BETWEEN_SQL),
    (p.filter_null, q.FILTER_NULL_SQL), (p.case_when, q.CASE_WHEN_SQL),
    (p.cte_chain, q.CTE_CHAIN_SQL), (p.scalar_subquery, q.SCALAR_SUBQUERY_SQL),
    (p.join_inner, q.JOIN_INNER_SQL), (p.join_multiway_theta, q.JOIN_MULTIWAY_THETA_SQL),
    (p.join_left, q.JOIN_LEFT_SQL), (p.join_asof, q.JOIN_ASOF_SQL),
    (p.join_range, q.JOIN_RANGE_SQL), (p.join_existence, q.JOIN_EXISTENCE_SQL),
    (p.join_self, q.JOIN_SELF_SQL), (p.agg_group, q.AGG_GROUP_SQL),
    (p.agg_global, q.AGG_GLOBAL_SQL), (p.agg_count, q.AGG_COUNT_SQL),
    (p.agg_count_distinct, q.AGG_COUNT_DISTINCT_SQL), (p.agg_sum, q.AGG_SUM_SQL),
    (p.agg_avg, q.AGG_AVG_SQL), (p.agg_min_max, q.AGG_MIN_MAX_SQL),
    (p.agg_conditional, q.AGG_CONDITIONAL_SQL), (p.agg_two_level, q.AGG_TWO_LEVEL_SQL),
    (p.distinct_rows, q.DISTINCT_ROWS_SQL), (p.window_dense_rank, q.WINDOW_DENSE_RANK_SQL),
    (p.window_over_aggregate, q.WINDOW_OVER_AGGREGATE_SQL), (p.window_lead, q.WINDOW_LEAD_SQL),
    (p.window_running_sum, q.WINDOW_RUNNING_SUM_SQL),
    (p.window_percentile, q.WINDOW_PERCENTILE_SQL), (p.sort_rows, q.SORT_ROWS_SQL),
    (p.top_per_group_nodes, q.TOP_PER_GROUP_SQL), (p.union_all, q.UNION_ALL_SQL),
    (p.bucket_series, q.BUCKET_SERIES_SQL), (p.month_spine_regions, q.MONTH_SPINE_SQL),
    (p.date_parts, q.DATE_PARTS_SQL), (p.date_add, q.DATE_ADD_SQL),
    (p.date_diff, q.DATE_DIFF_SQL), (p.month_end, q.MONTH_END_SQL),
    (p.arithmetic, q.ARITHMETIC_SQL), (p.cast_coerce, q.CAST_COERCE_SQL),
    (p.coalesce_default, q.COALESCE_DEFAULT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    assert_same(job(spark, base), duck(base), sql)


def test_sort_rows_order(spark):
    base = os.path.join(data_root(), "sf0.01")
    names = [r["region_name"] for r in p.sort_rows(spark, base).collect()]
    assert names == sorted(names, reverse=True)
