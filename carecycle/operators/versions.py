"""Version picking and type 2 history.

Source tables hold one row per saved version of a record. These operators pick
the current version of every key and build the slowly changing dimension
(type 2) history that the silver layer keeps. Both work on raw rows; derived
columns are computed after the pick, so the shuffled rows are no wider than
the source rows.

Scale notes
-----------
* The current version is ``max(struct(version, row...))`` per key, an aggregate
  with a map-side partial step, so repeated keys shrink before the shuffle and
  a hot key never lands whole in one task.
* History hash-partitions by key once; the per-(key, batch) pick and the
  ``lead`` over the key's batches both reuse that partitioning (and the sort
  of the pick feeds the window), so the whole history costs a single shuffle.
* Rows with a NULL key never take part in a key shuffle: they are split off and
  de-duplicated on their own, so a flood of NULL keys cannot skew a partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecycle.functions.columns import next_midnight

_PICK = "_pick"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], version: Sequence[Column | str],
                   row: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``(version..., row...)`` tuple, NULL lowest.

    ``version`` is usually the modification time; ``row`` lists the columns in
    table order, so ties go to the greatest row. Returns ``keys`` and ``row``.
    """
    fields = [_as_col(v).alias(f"_v{i}") for i, v in enumerate(version)]
    fields += [F.col(c) for c in row]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in row if c not in keys])


def history_from_batches(df: DataFrame, key: str, batch: str, version: Sequence[Column | str],
                         row: Sequence[str], insert_col: str, modify_col: str,
                         current_col: str = "is_current", keyed: bool | None = None) -> DataFrame:
    """Type 2 history from daily batches, as if each batch were merged in turn.

    ``df`` holds the source rows with their ``key`` and batch date ``batch``;
    rows with a NULL batch are never loaded. Per key and batch the greatest
    ``(version..., row...)`` tuple counts and becomes a version: inserted at
    the batch's run time (next midnight UTC), modified at the next version's
    run time (else its own), current when no later version exists. Each
    distinct row with a NULL key is one current version of its own.

    Every batch of a key makes a version: the batch date is the source
    modification date, a tracked column, so a later batch always differs
    from the current version.

    Rows with and without a key are read apart. A caller that knows that all rows
    have a key, or that none has one, says so with ``keyed`` and saves the other reading.

    Returns ``key``, ``batch``, the ``row`` columns and the three audit columns.
    """
    loaded = df.where(F.col(batch).isNotNull())
    cols = [c for c in row if c not in (key, batch)]

    with_key = loaded.where(F.col(key).isNotNull()).repartition(key)
    fields = [_as_col(v).alias(f"_v{i}") for i, v in enumerate(version)]
    fields += [F.col(c) for c in cols]
    picked = (
        with_key.groupBy(key, batch).agg(F.max(F.struct(*fields)).alias(_PICK))
        .select(key, batch, *[F.col(f"{_PICK}.{c}").alias(c) for c in cols])
        .withColumn("_run", next_midnight(batch))
    )
    nxt = F.lead("_run").over(Window.partitionBy(key).orderBy(batch))
    versions = (
        picked.withColumn("_next", nxt)
        .withColumn(insert_col, F.col("_run"))
        .withColumn(modify_col, F.coalesce(F.col("_next"), F.col("_run")))
        .withColumn(current_col, F.col("_next").isNull())
    )

    # Rows without a key: each distinct row is a current version of its own.
    nulls = (
        loaded.where(F.col(key).isNull())
        .select(key, batch, *cols).dropDuplicates()
        .withColumn(insert_col, next_midnight(batch))
        .withColumn(modify_col, F.col(insert_col))
        .withColumn(current_col, F.lit(True))
    )
    final = [key, batch, *cols, insert_col, modify_col, current_col]
    if keyed is not None:
        return (versions if keyed else nulls).select(*final)
    return versions.select(*final).unionByName(nulls.select(*final))


def current_and_unkeyed(df: DataFrame, key: str, batch: str, version: Sequence[Column | str],
                        row: Sequence[str]) -> DataFrame:
    """Current versions of a history without building it.

    The latest ``(version..., row...)`` per key plus each distinct loaded row
    whose key is NULL, exactly the rows a history marks current. Cheaper than
    the history itself: no window, and partial aggregation before the shuffle.
    """
    loaded = df.where(F.col(batch).isNotNull())
    cols = [c for c in row if c not in (key, batch)]
    keyed = latest_per_key(loaded.where(F.col(key).isNotNull()), [key], [*version, batch], cols)
    nulls = loaded.where(F.col(key).isNull()).select(key, *cols).dropDuplicates()
    return keyed.select(key, *cols).unionByName(nulls)


def merge_history(history: DataFrame, history_rows: DataFrame, new_rows: DataFrame, key: str,
                  batch: str, build: Callable[[DataFrame], DataFrame],
                  build_unkeyed: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Merge new source rows into a daily-batch history, late rows included.

    ``history_rows`` is the history turned back into the source rows its
    versions were picked from, ``new_rows`` the new source rows (both with the
    ``key`` and ``batch`` columns), and ``build`` turns source rows into
    history rows; ``build_unkeyed``, if given, does so for rows without a key.
    Only keys present in the new rows are rebuilt; since every version keeps the
    row that won its day, rebuilding from those rows plus the new ones equals
    rebuilding from every row ever seen, and merging rows already merged changes
    nothing.
    """
    arrived = new_rows.where(F.col(batch).isNotNull())
    keyed, unkeyed = arrived.where(F.col(key).isNotNull()), arrived.where(F.col(key).isNull())
    touched = keyed.select(key).distinct()
    rebuilt = build(history_rows.join(touched, key, "left_semi").unionByName(keyed))
    kept = history.where(F.col(key).isNotNull()).join(touched, key, "left_anti")
    nulls = history.where(F.col(key).isNull()).unionByName((build_unkeyed or build)(unkeyed)).dropDuplicates()
    return kept.unionByName(rebuilt).unionByName(nulls)


def add_versions(history: DataFrame, new: DataFrame, key: str, insert_col: str, modify_col: str,
                 current_col: str = "is_current",
                 starts: Callable[[DataFrame], DataFrame] | None = None,
                 unkeyed: DataFrame | None = None) -> DataFrame:
    """A history with the versions of another one added, each in its place in time.

    Both have one version per key and insertion time; where they share one, that
    of ``new`` stays, so adding the same versions again changes nothing. ``starts``
    may drop versions that do not differ from the one before them. Only keys
    present in ``new`` are renewed; rows with a NULL key are kept once each. Given
    as ``unkeyed``, they are not looked for in ``new``.
    """
    keyed = new.where(F.col(key).isNotNull()) if unkeyed is None else new
    touched = keyed.select(key).distinct()
    both = (history.join(touched, key, "left_semi").withColumn("_new", F.lit(False))
            .unionByName(keyed.withColumn("_new", F.lit(True))))
    after = F.lead(insert_col).over(Window.partitionBy(key).orderBy(insert_col, "_new"))
    versions = (both.withColumn("_replaced", F.coalesce(after == F.col(insert_col), F.lit(False)))
                .where(~F.col("_replaced")).drop("_new", "_replaced"))
    if starts is not None:
        versions = starts(versions)
    following = F.lead(insert_col).over(Window.partitionBy(key).orderBy(insert_col))
    renewed = (versions.withColumn("_next", following)
               .withColumn(modify_col, F.coalesce("_next", insert_col))
               .withColumn(current_col, F.col("_next").isNull()))
    others = history.where(F.col(key).isNotNull()).join(touched, key, "left_anti")
    nulls = (history.where(F.col(key).isNull())
             .unionByName(new.where(F.col(key).isNull()) if unkeyed is None else unkeyed).dropDuplicates())
    return (renewed.select(*history.columns).unionByName(others).unionByName(nulls)
            .select(*history.columns))
