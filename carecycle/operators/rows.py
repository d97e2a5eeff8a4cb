"""Row-level building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_clean(df: DataFrame, current_col: str | None = "is_current",
                  quarantine_col: str | None = "is_quarantined") -> DataFrame:
    """Rows that are current and not quarantined, by whichever flags the table has."""
    out = df
    if current_col and current_col in df.columns:
        out = out.where(F.col(current_col))
    if quarantine_col and quarantine_col in df.columns:
        out = out.where(~F.col(quarantine_col))
    return out


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Conform source column names to the common model in one projection."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a distributed top-k), or any ``n``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
