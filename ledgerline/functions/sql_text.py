"""The raw-cell parsers written as SQL text.

Used to state, in plain SQL over the raw tables (``raw_customers`` and so on),
what each query returns, so results can be checked with an independent engine.
The fragments follow the same rules as ledgerline.functions.parse.
"""

from __future__ import annotations

from ledgerline.functions.parse import DATE_PATTERN, NULL_TOKENS, NUMBER_PATTERN
from ledgerline.schemas import FEED_COLUMNS


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in NULL_TOKENS)


def clean(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, {_quote(DATE_PATTERN)}) "
        f"THEN try_cast(regexp_extract({x}, {_quote(DATE_PATTERN)}, 1) AS DATE) END)"
    )


def time(x: str) -> str:
    timed = f"regexp_matches({x}, {_quote(DATE_PATTERN)}) AND regexp_extract({x}, {_quote(DATE_PATTERN)}, 2) <> ''"
    return f"(CASE WHEN {timed} THEN try_cast({x} AS TIMESTAMP) END)"


def _trimmed(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def money(x: str) -> str:
    t = _trimmed(x)
    return f"(CASE WHEN regexp_matches({t}, {_quote(NUMBER_PATTERN)}) THEN try_cast({t} AS DECIMAL(18,2)) END)"


def count(x: str) -> str:
    t = _trimmed(x)
    return (
        f"(CASE WHEN regexp_matches({t}, {_quote(NUMBER_PATTERN)}) "
        f"AND NOT isinf(try_cast({t} AS DOUBLE)) THEN try_cast({t} AS DOUBLE) END)"
    )


def flag(x: str) -> str:
    return f"(CASE lower({x}) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def bronze(feed: str) -> str:
    """SELECT of a raw table with null tokens as NULL."""
    cols = ", ".join(f"{clean(c)} AS {c}" for c in FEED_COLUMNS[feed])
    return f"SELECT {cols} FROM raw_{feed}"


def silver(feed: str) -> str:
    """SELECT of the typed silver rows of a raw table."""
    b = bronze(feed)
    if feed == "customers":
        body = (
            f"customer_id, customer_name, industry, country, {date('signup_date')} AS signup_date, plan_type, "
            f"CAST(year({date('signup_date')}) AS INTEGER) AS signup_year"
        )
    elif feed == "users":
        body = (
            f"user_id, customer_id, user_role, email, {date('created_at')} AS created_at, "
            f"{flag('is_active')} AS is_active, CAST(year({date('created_at')}) AS INTEGER) AS created_year"
        )
    elif feed == "subscriptions":
        body = (
            f"subscription_id, customer_id, plan_name, {date('start_date')} AS start_date, "
            f"{date('end_date')} AS end_date, {money('monthly_amount')} AS monthly_amount, subscription_status, "
            f"coalesce(lower(subscription_status) = 'active', false) AS is_active, "
            f"CAST(year({date('start_date')}) AS INTEGER) AS start_year"
        )
    elif feed == "payments":
        body = (
            f"payment_id, customer_id, subscription_id, {date('payment_date')} AS payment_date, "
            f"{money('amount')} AS payment_amount, payment_method, payment_status, "
            f"CAST(year({date('payment_date')}) AS INTEGER) AS payment_year"
        )
    else:
        body = (
            f"event_id, user_id, event_type, {date('event_date')} AS event_date, "
            f"{count('event_count')} AS event_count, CAST(year({date('event_date')}) AS INTEGER) AS event_year"
        )
    return f"SELECT {body} FROM ({b}) b"


def expanded_subscriptions() -> str:
    """Typed subscription rows repeated for every calendar month they cover."""
    lo = "CAST(date_trunc('month', s.start_date) AS DATE)"
    hi = "CAST(date_trunc('month', coalesce(s.end_date, s.start_date)) AS DATE)"
    return (
        f"SELECT s.*, CAST(g.m AS DATE) AS month FROM ({silver('subscriptions')}) s, "
        f"LATERAL (SELECT unnest(generate_series({lo}, {hi}, INTERVAL 1 MONTH)) AS m) g "
        f"WHERE s.start_date IS NOT NULL AND {hi} >= {lo}"
    )


def activity() -> str:
    """Typed usage rows that count as activity: positive count and a date."""
    return f"SELECT * FROM ({silver('usage_events')}) e WHERE event_count > 0 AND event_date IS NOT NULL"


def month_of(c: str) -> str:
    return f"CAST(date_trunc('month', {c}) AS DATE)"
