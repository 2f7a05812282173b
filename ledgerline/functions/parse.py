"""Parsers for the text cells of the raw feeds.

Every parser returns NULL instead of failing, so a single bad cell never stops
a load, and none depends on session settings such as ANSI mode: casts are
guarded by a pattern and done with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values read as missing, the default missing-value markers of common CSV
# readers.  Comparison is exact: case and surrounding white space matter.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Accepted date text: y-M-d with a four-digit year, optionally followed by a
# time of day H:mm:ss (separated by a space or 'T') with an optional fraction.
# \z ends the text itself; $ would also match before a last line break.
DATE_PATTERN = (
    r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"
    r"([ T]([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?\z"
)

# Accepted number text once surrounding white space is removed: optional sign,
# digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_EDGE_SPACE = r"^\s+|\s+$"

# Most numbers: digits with an optional fraction and nothing around them. Told first, they need no trimming, the slowest step.
_PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_cell(c: Column | str) -> Column:
    """The cell text, or NULL when it is one of NULL_TOKENS."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def parse_date(c: Column | str) -> Column:
    """Date of a y-M-d text (time of day dropped); NULL for other forms and impossible dates."""
    # The extract of a text that does not match is empty, which is no date.
    return F.regexp_extract(_col(c), DATE_PATTERN, 1).try_cast("date")


def parse_time(c: Column | str) -> Column:
    """Time of a y-M-d text with a time of day, as written and without a time zone; NULL for anything else."""
    c = _col(c)
    timed = c.rlike(DATE_PATTERN) & (F.regexp_extract(c, DATE_PATTERN, 2) != "")
    return F.when(timed, c.try_cast("timestamp_ntz"))


def _number_text(c: Column) -> Column:
    trimmed = F.regexp_replace(c, _EDGE_SPACE, "")
    return F.when(c.rlike(_PLAIN_NUMBER), c).when(trimmed.rlike(NUMBER_PATTERN), trimmed)


def parse_money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Decimal amount rounded half up to `scale` places; NULL for anything but a plain number."""
    return _number_text(_col(c)).try_cast(f"decimal({precision},{scale})")


def parse_count(c: Column | str) -> Column:
    """Double value of a plain number (fractions kept); NULL for other text, NaN and infinities."""
    value = _number_text(_col(c)).try_cast("double")
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def parse_flag(c: Column | str) -> Column:
    """True for 'true', false for 'false' in any case, NULL for everything else (white space counts)."""
    lowered = F.lower(_col(c))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def status_is(c: Column | str, value: str) -> Column:
    """Case-insensitive, untrimmed equality with `value`; never NULL."""
    return F.coalesce(F.lower(_col(c)) == F.lit(value), F.lit(False))
