"""custlens: customer analytics on Spark DataFrames.

Four business domains share one set of building blocks:

* retail loyalty (``custlens.plans.loyalty``): spend, visits, favourite
  products, membership as-of lookups and loyalty points;
* subscription lifecycle (``custlens.plans.subscriptions``): churn, plan
  transitions, point-in-time plan mix and time to conversion;
* node allocation (``custlens.plans.allocation``): reallocation intervals,
  stays and their percentiles;
* account ledger (``custlens.plans.ledger``): monthly activity, gap-filled
  closing balances and balance growth.

Every query is a lazy function from DataFrames to a DataFrame built only from
Spark's built-in expressions, so Catalyst can prune, push down and
distribute the whole plan.
"""

__version__ = "0.1.0"
