"""Account-level structure: accounts linked through shared mailboxes and lifecycle state shares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.components import components
from ledgerline.operators.movement import customer_month_flags

STATES = ("new", "retained", "reactivated", "churned", "dormant")


def duplicate_account_groups(users: DataFrame) -> DataFrame:
    """(customer_id, group_id, group_size) for accounts connected through shared mailboxes.

    Mailboxes compare trimmed and lower-cased.  Links are followed
    transitively; only groups of two or more accounts are returned.
    """
    mailbox = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    edges = users.where(F.col("email").isNotNull() & F.col("customer_id").isNotNull()).select(
        "customer_id", mailbox.alias("mailbox"))
    groups = components(edges, "customer_id", "mailbox")
    sized = groups.join(
        groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")), "component")
    return sized.where(F.col("group_size") >= 2).select(
        "customer_id", F.col("component").alias("group_id"), "group_size")


def monthly_states(subscriptions: DataFrame, last_month: dt.date) -> DataFrame:
    """(customer_id, month, state) for every month from a customer's first month to `last_month`.

    new: first month; retained: active now and last month; reactivated: active
    now, not last month, seen before; churned: inactive now, active last month;
    dormant: inactive now and last month.
    """
    active = customer_month_flags(subscriptions).where(F.col("month") <= F.lit(last_month)).select(
        "customer_id", "month", F.lit(True).alias("active"))
    first = active.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    span = F.sequence("first_month", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    grid = first.select("customer_id", "first_month", F.explode(span).alias("month"))
    filled = grid.join(active, ["customer_id", "month"], "left").select(
        "customer_id", "month", "first_month", F.coalesce("active", F.lit(False)).alias("active"))
    w = Window.partitionBy("customer_id").orderBy("month")
    was = F.lag("active").over(w)
    state = (
        F.when(F.col("month") == F.col("first_month"), "new")
        .when(F.col("active") & was, "retained")
        .when(F.col("active"), "reactivated")
        .when(was, "churned")
        .otherwise("dormant")
    )
    return filled.select("customer_id", "month", state.alias("state"))


def transition_counts(states: DataFrame) -> DataFrame:
    """(from_state, to_state, moves) over consecutive months of each customer."""
    w = Window.partitionBy("customer_id").orderBy("month")
    pairs = states.select(F.lag("state").over(w).alias("from_state"), F.col("state").alias("to_state"))
    return pairs.where(F.col("from_state").isNotNull()).groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("moves"))


def steady_shares(moves: dict[tuple[str, str], int], tol: float = 1e-12, max_rounds: int = 1_000_000) -> dict[str, float]:
    """Fixed point of the monthly transition matrix by repeated application from a uniform start.

    The matrix has one row per lifecycle state (five), so the iteration runs on
    the aggregated counts alone.  A state with no recorded exits stays put.
    Each round keeps half of the shares, so states that take turns settle too.
    Raises an error if the shares have not settled after `max_rounds`.
    """
    out = {s: sum(n for (a, _), n in moves.items() if a == s) for s in STATES}
    prob = {(a, b): (moves.get((a, b), 0) / out[a] if out[a] else float(a == b)) for a in STATES for b in STATES}
    share = {s: 1.0 / len(STATES) for s in STATES}
    for _ in range(max_rounds):
        nxt = {b: (share[b] + sum(share[a] * prob[(a, b)] for a in STATES)) / 2 for b in STATES}
        delta = sum(abs(nxt[s] - share[s]) for s in STATES)
        share = nxt
        if delta < tol:
            return share
    raise RuntimeError(f"state shares still change after {max_rounds} rounds")
