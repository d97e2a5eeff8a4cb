"""Column expressions shared by the jobs: keys, money, typed text, months.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Hospital codes of the EMR databases and the provider-ID prefix each one uses.
PROVIDER_PREFIXES = {"hos-a": "H1-", "hos-b": "H2-"}

# Landing-path markers of the claim files and the hospital each names,
# tested in this order; the first that the path contains wins.
CLAIM_PATH_TAGS = [("hospital1", "hosa"), ("hospital2", "hosb")]
# The bronze claim tags above, as EMR hospital codes.
CLAIM_TAG_TO_SOURCE = {"hosa": "hos-a", "hosb": "hos-b"}

_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def source_key(id_col: str | Column, source_col: str | Column = "datasource") -> Column:
    """``<raw id>-<datasource>``; NULL when either part is NULL."""
    return F.concat(col_of(id_col), F.lit("-"), col_of(source_col))


def provider_key(id_col: str | Column, source_col: str | Column = "datasource",
                 prefixes: dict[str, str] | None = None) -> Column:
    """Prefix a bare provider ID with its hospital's master prefix.

    An unknown hospital gives NULL rather than a guessed prefix.
    """
    prefixes = prefixes or PROVIDER_PREFIXES
    src = col_of(source_col)
    expr = None
    for source, prefix in prefixes.items():
        expr = (F.when(src == source, F.lit(prefix)) if expr is None
                else expr.when(src == source, F.lit(prefix)))
    return F.concat(expr, col_of(id_col))


def money(c: str | Column) -> Column:
    """A double amount as decimal(18,2), rounded half up; NULL if it is too large."""
    return col_of(c).try_cast(MONEY)


def money_text(c: str | Column) -> Column:
    """Plain decimal text (``-12.5``) as decimal(18,2), rounded half up; anything else, or too large, NULL."""
    c = col_of(c)
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast(MONEY))


def date_text(c: str | Column) -> Column:
    """Valid ``YYYY-MM-DD`` text as a date; other formats and impossible dates NULL."""
    c = col_of(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def failed_to_type(raw: str | Column, typed: str | Column) -> Column:
    """True where a non-NULL text did not convert."""
    return col_of(raw).isNotNull() & col_of(typed).isNull()


_MICROS_PER_DAY = 86_400_000_000


def next_midnight(d: str | Column) -> Column:
    """The run time of a daily batch: midnight UTC after the given date.

    Computed from the epoch day, so it does not depend on the session time zone.
    """
    return F.timestamp_micros((F.unix_date(col_of(d)) + 1) * F.lit(_MICROS_PER_DAY))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def yyyymm(d: str | Column) -> Column:
    return F.date_format(col_of(d), "yyyyMM")


def year_range(d: str | Column, year: int) -> Column:
    """``year(d) = year`` as a half-open range, which reaches the Parquet scan."""
    c = col_of(d)
    return (c >= F.lit(date(year, 1, 1))) & (c < F.lit(date(year + 1, 1, 1)))


def as_timestamp(value) -> datetime:
    """A run time given as text, date or datetime, as an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def as_date(value) -> date:
    if isinstance(value, str):
        return date.fromisoformat(value[:10])
    if isinstance(value, datetime):
        return value.date()
    return value


def ts_lit(value) -> Column:
    return F.lit(as_timestamp(value)).cast("timestamp")
