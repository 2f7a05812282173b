"""Column expressions: parsers for raw text cells, month arithmetic and formatting."""

from ledgerline.functions.parse import (
    NULL_TOKENS,
    clean_cell,
    parse_count,
    parse_date,
    parse_flag,
    parse_money,
    status_is,
)
from ledgerline.functions.time import month_label, month_start, next_month, prev_month
from ledgerline.functions.text import row_to_json

__all__ = [
    "NULL_TOKENS",
    "clean_cell",
    "parse_count",
    "parse_date",
    "parse_flag",
    "parse_money",
    "status_is",
    "month_label",
    "month_start",
    "next_month",
    "prev_month",
    "row_to_json",
]
