"""Jobs on the transfer graph. An account ID is the string ``<bank>,<account number>``, compared exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityledger import storage
from cityledger.functions import dates, money, numbers
from cityledger.functions.sql import aggregate, unpivot_expressions, with_columns
from cityledger.jobs import job
from cityledger.operators import graph
from cityledger.operators.lookup import Lookup
from cityledger.operators.timeline import next_event_join, aggregate_trailing_window
from cityledger.sources import patterns
from cityledger.sources.datasets import DataDir, load
from cityledger.storage import materialize
from cityledger.threads import run_concurrently

PASS_THROUGH_MINUTES = 24 * 60
HISTORY_MINUTES = 24 * 60
# An account is a heavy hitter if it sends, or receives, at least this share of all transfers.
HEAVY_HITTER_SHARE = 0.001

_SKETCH_COUNTERS = 20_000
_SKETCH_GROUPS = 64


def _load_transfers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return patterns.transfers(load(spark, data_dir, "pattern_lines"))


def _load_timed_transfers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    transfers = patterns.with_timestamp(
        _load_transfers(spark, data_dir), keep_untimed=False
    )
    return with_columns(transfers, minute=dates.epoch_minutes("ts"))


def _load_transfer_links(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return _load_transfers(spark, data_dir).selectExpr(
        "sender AS source", "receiver AS target"
    )


@job
def account_flow_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count every account's transfers and distinct counterparties in each direction: its fan-out and fan-in."""
    pair_counts = aggregate(
        _load_transfers(spark, data_dir), ["sender", "receiver"], transfers="count(*)"
    )
    return aggregate(
        pair_counts.selectExpr(
            "transfers", "stack(2, sender, true, receiver, false) AS (account, sends)"
        ),
        ["account"],
        sent_count="sum(if(sends, transfers, 0))",
        received_count="sum(if(sends, 0, transfers))",
        receiver_count="count_if(sends)",
        sender_count="count_if(NOT sends)",
    )


@job
def transfer_history_features(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    minutes: int = HISTORY_MINUTES,
) -> DataFrame:
    """Store each transfer's sender and receiver activity over a trailing window (24 hours by default).

    The features are for money laundering detection, so the transfer's own minute and later are excluded to avoid
    leakage. They are each account's sent and received counts, the sender's fan-out, the receiver's fan-in, and the
    ratio of the amount to the mean positive amount that the sender sent in that currency.
    """
    parsed = with_columns(
        _load_timed_transfers(spark, data_dir), amount=numbers.parse_decimal("amount")
    )
    valid_amount = "if(amount > 0 AND currency != '', amount, NULL) AS amount"
    projected = parsed.selectExpr(
        "file_name", "line_no", "sender", "receiver", "minute", "currency", valid_amount
    )
    transfers = storage.ManagedTable(projected)
    account_events = transfers.frame.selectExpr(
        "minute",
        "stack(2, sender, receiver, NULL, receiver, NULL, sender) AS (account, payee, payer)",
    )
    count_exprs = {
        "sent": "int(payee IS NOT NULL)",
        "received": "int(payer IS NOT NULL)",
    }
    with_amount = transfers.frame.filter("amount IS NOT NULL")
    total_exprs = {"total": "amount", "amounts": "1"}
    activity, spending = run_concurrently(
        spark,
        lambda: Lookup(
            aggregate_trailing_window(
                account_events,
                ["account"],
                minutes,
                count_exprs,
                {"fan_out": "payee", "fan_in": "payer"},
            )
        ),
        lambda: Lookup(
            aggregate_trailing_window(
                with_amount, ["sender", "currency"], minutes, total_exprs
            ).filter("amounts > 0")
        ),
    )
    enriched = spending.join(transfers.frame, ["sender", "currency", "minute"], "left")
    for role, degree_col in (("sender", "fan_out"), ("receiver", "fan_in")):
        role_columns = [
            f"{name} AS {role}_{name}" for name in (*count_exprs, degree_col)
        ]
        enriched = activity.join(
            enriched,
            [role, "minute"],
            columns=[f"account AS {role}", "minute", *role_columns],
        )
    features = enriched.selectExpr(
        "file_name",
        "line_no",
        "sender_sent",
        "sender_received",
        "receiver_sent",
        "receiver_received",
        "sender_fan_out",
        "receiver_fan_in",
        "try_divide(amount, total / amounts) AS amount_ratio",
    )
    stored = storage.store(
        features, f"{storage.output_folder(spark, out_dir)}/transfer_history_features"
    )
    for table in (transfers, activity, spending):
        table.discard()
    return stored.frame


@job
def approx_heavy_accounts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the accounts that send or receive at least 0.1% of all transfers, with estimated counts.

    Each task builds a fixed-size frequent-items sketch, which avoids a shuffle by account. Counts are overestimated by
    at most about 0.01% of all transfers; a cutoff at 75% of the target share ensures no heavy hitter is missed.
    """
    account_roles = _load_transfers(spark, data_dir).selectExpr(
        f"spark_partition_id() % {_SKETCH_GROUPS} AS sketch_group",
        unpivot_expressions(
            "account_role", "account", {"sender": "sender", "receiver": "receiver"}
        ),
    )
    # Merge the sketches in two stages so that no single task has to read them all.
    partial_sketches = aggregate(
        account_roles,
        ["account_role", "sketch_group"],
        sketch=f"approx_top_k_accumulate(account, {_SKETCH_COUNTERS})",
        records="count(*)",
    )
    merged_sketches = aggregate(
        partial_sketches,
        ["account_role"],
        sketch=f"approx_top_k_combine(sketch, {_SKETCH_COUNTERS})",
        record_count="sum(records)",
    )
    top_k = int(2 / HEAVY_HITTER_SHARE)
    estimates = merged_sketches.selectExpr(
        "account_role",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (account, transfer_estimate)",
        "record_count",
    )
    return estimates.filter(
        f"transfer_estimate >= {0.75 * HEAVY_HITTER_SHARE}D * record_count"
    )


@job
def pass_through_transfers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Match each transfer to its receiver's next outgoing transfer within a day, to detect pass-through activity."""
    between_accounts = _load_timed_transfers(spark, data_dir).filter(
        "sender != receiver"
    )
    transfers = materialize(
        between_accounts.select("file_name", "line_no", "sender", "receiver", "minute")
    )
    incoming = transfers.selectExpr(
        "file_name", "line_no", "receiver AS account", "minute"
    )
    outgoing = transfers.selectExpr(
        "sender AS account", "minute", "struct(file_name, line_no) AS event"
    )
    return next_event_join(
        incoming, outgoing, "account", PASS_THROUGH_MINUTES
    ).selectExpr(
        "file_name",
        "line_no",
        "account",
        "next_event.file_name AS next_file_name",
        "next_event.line_no AS next_line_no",
        "int(next_minute - minute) AS gap_minutes",
    )


@job
def transfer_cycles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find all transfer cycles of two or three accounts, each starting from its smallest account ID."""
    cycles = graph.find_short_cycles(_load_transfer_links(spark, data_dir)).toDF(
        "account_1", "account_2", "account_3"
    )
    return with_columns(cycles, cycle_length="if(account_3 IS NULL, 2, 3)")


@job
def account_components(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the weakly connected components of the transfer graph, each labelled with its smallest account ID."""
    return graph.connected_components(
        _load_transfer_links(spark, data_dir)
    ).withColumnRenamed("node", "account")


@job
def account_pagerank(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score accounts with 20 iterations of PageRank on the transfer graph."""
    return graph.pagerank(_load_transfer_links(spark, data_dir)).withColumnRenamed(
        "node", "account"
    )


@job
def money_trace(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Trace large flagged transfers forward in time and return the earliest arrival at each reachable account."""
    is_suspicious = f"coalesce(flag = '1' AND {money.is_large('amount')}, false)"
    transfers = patterns.with_amounts(_load_timed_transfers(spark, data_dir))
    edges = materialize(
        aggregate(
            transfers,
            ["sender AS source", "receiver AS target", "minute AS time"],
            taken=f"max({is_suspicious})",
        )
    )
    direct_receivers = (
        edges.filter("taken").selectExpr("target AS node", "true AS direct").distinct()
    )
    return (
        graph.find_earliest_arrivals(edges)
        .join(direct_receivers, "node", "left")
        .selectExpr(
            "node AS account",
            f"{dates.from_epoch_minutes('time')} AS reached_at",
            "direct IS NOT NULL AS direct",
        )
    )
