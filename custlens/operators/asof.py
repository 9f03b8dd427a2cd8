"""As-of pairing of events with per-key anchor dates.

Each event of a key is paired with each anchor row of the same key (a
customer's enrolment rows, say); a side test keeps pairs on or after, or
strictly before, the anchor. Per key, only pairs on the earliest or latest
qualifying event date survive, every such pair kept.

The date to keep is found on distinct (key, date) event pairs, which are
bounded by the calendar, before the raw events are joined back; so a key
holding a third of all events never meets a window or a one-task group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("on_or_after", "before")
PICKS = ("earliest", "latest")


def _side_test(event_date: Column, anchor_date: Column, side: str) -> Column:
    if side == "on_or_after":
        return event_date >= anchor_date
    if side == "before":
        return event_date < anchor_date
    raise ValueError(f"side must be one of {SIDES}")


def asof_rows(events: DataFrame, anchors: DataFrame, key: str, event_date: str,
              anchor_date: str, side: str = "on_or_after", pick: str = "earliest") -> DataFrame:
    """Event x anchor pairs on each key's earliest or latest qualifying date.

    A null anchor date never qualifies. Returns the columns of ``events``
    followed by those of ``anchors`` except ``key``.
    """
    if pick not in PICKS:
        raise ValueError(f"pick must be one of {PICKS}")
    anchors = anchors.where(F.col(anchor_date).isNotNull())
    days = events.select(key, event_date).distinct()
    chosen = (days.join(anchors.select(key, anchor_date), key)
                  .where(_side_test(F.col(event_date), F.col(anchor_date), side))
                  .groupBy(key)
                  .agg((F.min if pick == "earliest" else F.max)(event_date).alias("_chosen")))
    on_day = events.join(chosen, (events[key] == chosen[key]) &
                         (events[event_date] == chosen["_chosen"]), "left_semi")
    return (on_day.join(anchors, key)
                  .where(_side_test(F.col(event_date), F.col(anchor_date), side)))


def latest_anchor_on_or_before(events: DataFrame, anchors: DataFrame, key: str,
                               event_date: str, anchor_date: str, out: str) -> DataFrame:
    """Every event row with ``out``: the latest anchor date <= its date.

    Null when the key has no such anchor; repeated anchors add no rows.
    The lookup runs on distinct (key, date) pairs and is joined back.
    """
    days = events.select(key, event_date).distinct()
    lookup = (days.join(anchors.select(key, F.col(anchor_date).alias("_a"))
                        .where(F.col("_a").isNotNull()).distinct(), key)
                  .where(F.col("_a") <= F.col(event_date))
                  .groupBy(key, event_date).agg(F.max("_a").alias(out)))
    return events.join(lookup, [key, event_date], "left")
