"""Small plan helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


_SIZE_CHECKS: dict[tuple[int, int, int], bool] = {}


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows and is remembered per plan
    for the session. Above the bound the plain DataFrame is returned and the
    join shuffles (or AQE decides at run time).
    """
    key = (id(df.sparkSession.sparkContext), df.semanticHash(), max_rows)
    if key not in _SIZE_CHECKS:
        _SIZE_CHECKS[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _SIZE_CHECKS[key] else df


def distinct_rows(df: DataFrame, key: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per logical record: exported copies are identical rows that share their key.

    Only the key and ``columns`` travel through the de-duplicating shuffle. The
    rows are hashed on all of those columns (the record key among them), so a
    customer with a huge share of the rows is still spread over all tasks, and
    the de-duplication is a hash aggregate rather than a sort.
    """
    cols = list(dict.fromkeys(list(key) + list(columns if columns is not None else df.columns)))
    return df.select(*cols).distinct()


def few_values(df: DataFrame, column: str, limit: int = 256) -> list | None:
    """Sorted distinct non-null values of a column, None if there are more than ``limit``."""
    values = df.where(F.col(column).isNotNull()).select(column).distinct().limit(limit + 1).collect()
    return sorted(r[0] for r in values) if len(values) <= limit else None


def count_known(column: str, known: list) -> Column:
    """Aggregate expression: how many of the ``known`` values a column takes.

    Every value is a bit, so a group only keeps a few numbers, whereas sets of
    values or a distinct count would be sorted or shuffled once more.
    """
    place = F.array_position(F.array(*map(F.lit, known)), F.col(column)) - 1
    count = F.lit(0)
    for first in range(0, len(known), 64):
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place - first).cast("int"))
        bits = F.bit_or(F.when(place.between(first, min(first + 64, len(known)) - 1), bit))
        count = count + F.coalesce(F.bit_count(bits), F.lit(0))
    return count.cast("bigint")


def small_distinct_values(df: DataFrame, column: str, limit: int = 10_000) -> list:
    """Sorted distinct non-null values of a categorical column, refusing more than ``limit``.

    Used to name pivot columns; a column with more values than ``limit`` is
    not categorical and is rejected rather than collected.
    """
    values = few_values(df, column, limit)
    if values is None:
        raise ValueError(f"{column} has more than {limit} distinct values; it cannot become columns")
    return values
