"""Event-time operators, with timestamps in whole minutes.

Each operator pre-aggregates to at most one row per key and minute before sorting, so the cost of sorting a skewed key
is bounded by the length of the time range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cityledger.functions.sql import aggregate, named
from cityledger.operators.lookup import Lookup


def next_event_join(
    probes: DataFrame, events: DataFrame, key: str, tolerance: int
) -> DataFrame:
    """As-of join each probe to the first strictly later event with the same ``key``, within ``tolerance`` minutes.

    Both inputs need a ``minute`` column. ``events`` also needs a sortable ``event``; ties go to the smallest value.
    Returns the matched probes with ``next_minute`` and ``next_event`` added. ``probes`` is read twice.
    """
    combined = probes.select(key, "minute").unionByName(
        events.select(key, "minute", "event"), allowMissingColumns=True
    )
    per_minute = aggregate(
        combined, [key, "minute"], event="min(event)", probed="max(event IS NULL)"
    )
    # Bucket time into periods as long as the tolerance, and replicate each event to the preceding period.
    bucketed = per_minute.selectExpr(
        "*",
        f"floor(minute / {tolerance}) AS own_period",
        "explode(if(event IS NULL, array(0), array(0, 1))) AS back",
    )
    window_spec = f"PARTITION BY {key}, own_period - back ORDER BY minute DESC"
    over_later_rows = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    with_next = bucketed.selectExpr(
        "*",
        f"last(if(event IS NULL, NULL, struct(minute, event)), true) {over_later_rows} AS next",
    )
    matches = with_next.filter(
        f"probed AND back = 0 AND next.minute - minute <= {tolerance}"
    ).selectExpr(
        key, "minute", "next.minute AS next_minute", "next.event AS next_event"
    )
    return Lookup(matches).join(probes, [key, "minute"])


def aggregate_trailing_window(
    events: DataFrame,
    keys: Sequence[str],
    lookback: int,
    sums: Mapping[str, str],
    distinct_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """For each key and event ``minute``, aggregate that key's events from 1 to ``lookback`` minutes earlier.

    ``sums`` maps output columns to SQL expressions to sum, and ``distinct_counts`` to expressions whose distinct
    non-null values are counted. An empty window yields 0. ``events`` is read once more for each distinct count.

    Time is bucketed into periods of ``lookback`` minutes. A window is then two running sums: the previous period from
    the same offset onwards, and the current period up to that offset. Nothing is subtracted, so a large value that has
    left the window cannot cause precision loss. A distinct value is recorded at its last offset in the previous period
    and its first in the current one, with the former capped at the latter to avoid double counting.
    """
    distinct_counts = distinct_counts or {}
    bucketed = events.selectExpr(
        "*",
        f"pmod(minute, {lookback}) AS offset",
        "explode(array(false, true)) AS is_past",
    ).selectExpr("*", f"floor(minute / {lookback}) + int(is_past) AS period")
    entries = bucketed.selectExpr(
        *keys, "period", "offset", "is_past", "NOT is_past AS is_event", *named(sums)
    )
    for name, expr in distinct_counts.items():
        occurrences = aggregate(
            bucketed.filter(f"{expr} IS NOT NULL"),
            [*keys, "period", expr],
            present="min(if(is_past, NULL, offset))",
            past="max(if(is_past, offset, NULL))",
        )
        offsets = "stack(2, present, false, if(past > present, present, past), true) AS (offset, is_past)"
        distinct_entries = occurrences.selectExpr(
            *keys, "period", offsets, f"1L AS {name}"
        ).filter("offset IS NOT NULL")
        entries = entries.unionByName(distinct_entries, allowMissingColumns=True)

    window_spec = f"PARTITION BY {', '.join(keys)}, period ORDER BY offset"
    partial_sums, window_exprs = {}, {}
    for name in (*sums, *distinct_counts):
        partial_sums |= {
            f"{name}_past": f"sum(if(is_past, {name}, 0))",
            f"{name}_present": f"sum(if(is_past, 0, {name}))",
        }
        previous_sum = (
            f"sum({name}_past) OVER ({window_spec} DESC ROWS UNBOUNDED PRECEDING)"
        )
        current_sum = f"sum({name}_present) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        window_exprs[name] = f"coalesce({previous_sum}, 0) + coalesce({current_sum}, 0)"
    per_minute = aggregate(
        entries, [*keys, "period", "offset"], is_event="max(is_event)", **partial_sums
    )
    windowed = per_minute.selectExpr(
        *keys,
        f"period * {lookback} + offset AS minute",
        "is_event",
        *named(window_exprs),
    )
    return windowed.filter("is_event").drop("is_event")


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge each key's intervals (``first``, ``last``, ``size``) into sessions, split at gaps over ``max_gap`` minutes.

    An event is an interval of size 1 and a session is also an interval, so stored sessions can be merged with new events.
    """
    agg_exprs = {"first": "min(first)", "last": "max(last)", "size": "sum(size)"}
    # Pre-aggregate: intervals that start in the same bucket are at most max_gap apart, so they always share a session.
    buckets = aggregate(
        intervals, [*keys, f"floor(first / {max_gap + 1})"], **agg_exprs
    )
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY first"
    previous_end = f"max(last) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_gap_flag = buckets.selectExpr(
        "*", f"first - {previous_end} > {max_gap} AS after_pause"
    )
    with_session_id = with_gap_flag.selectExpr(
        "*", f"count_if(after_pause) OVER ({window_spec}) AS session"
    )
    return aggregate(with_session_id, [*keys, "session"], **agg_exprs).drop("session")
