"""Column helpers shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den`` rounded half up (away from zero) to ``places`` decimals.

    Both operands must be integral. The quotient is formed in exact decimal
    integer arithmetic, so 1.005 rounds to 1.01 and 0.125 to 0.13 without
    binary floating point error. NULL when the denominator is 0 or NULL.
    """
    num, den = _col(num), _col(den)
    scale = 10 ** places
    n = F.abs(num.cast(_DEC))
    d = F.abs(den.cast(_DEC))
    x = n * F.lit(2 * scale).cast(_DEC) + d
    y = d * F.lit(2).cast(_DEC)
    q = ((x - F.pmod(x, y)) / y).cast("long")
    sign = F.signum(num) * F.signum(den)
    return F.when(d != 0, q * sign / F.lit(float(scale)))


def round_half_up(value: Column | str, places: int = 2) -> Column:
    """Round a double half up to ``places`` decimals (NULL stays NULL)."""
    return F.round(_col(value).cast("double"), places)


def first_chars(c: Column | str, n: int) -> Column:
    """The first ``n`` characters (code points, not bytes)."""
    return F.substring(_col(c), 1, n)


def concat_skip_null(*cols: Column | str) -> Column:
    """Concatenate, skipping NULL parts; all parts NULL gives NULL."""
    cs = [_col(c) for c in cols]
    all_null = cs[0].isNull()
    for c in cs[1:]:
        all_null = all_null & c.isNull()
    return F.when(~all_null, F.concat_ws("", *cs))


def hour_start(ts: Column | str) -> Column:
    """Clock hour holding a timestamp without time zone.

    Built from the value's own date and hour fields, so the result does not
    depend on the session time zone (no round trip through a zoned type).
    """
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def dedup(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row of each group of copies.

    ``key`` identifies a row: rows equal on it are exact copies, so removing
    repeated whole rows is the same as keeping one row per key. The whole-row
    ``distinct()`` is used because it plans as a hash aggregate with
    map-side partial de-duplication; ``dropDuplicates(key)`` would carry the
    other columns through ``first()`` buffers, which for strings forces a
    sort-based aggregate with a sort on both sides of the shuffle. Callers
    filter and project first so the shuffle carries only what they need.
    """
    missing = set(key) - set(df.columns)
    if missing:
        raise ValueError(f"row key columns missing from projection: {sorted(missing)}")
    return df.distinct()


def rank_within(partition: Sequence[str], order: Sequence[Column]) -> Column:
    """``row_number()`` over a window; used only where groups are bounded."""
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order))


def current_copies(
    df: DataFrame, key: Sequence[str], version: str, where: Column | None = None
) -> DataFrame:
    """Rows of ``df`` that are the newest copy (highest ``version``) of their
    ``key`` and satisfy ``where``; one row per key.

    The newest version per key is found from the two narrow columns only;
    the filtered rows are then semi-joined to it, so a selective ``where``
    still reaches the scan and only matching rows are shuffled. Copies that
    share a key and version must be identical. There are as many keys as rows
    of history, so they are sorted and merged, never broadcast.
    """
    key = list(key)
    newest = df.groupBy(*key).agg(F.max(version).alias(version))
    rows = df if where is None else df.filter(where)
    return rows.join(newest.hint("merge"), [*key, version], "left_semi").distinct()


def with_totals(
    df: DataFrame, base: Sequence[str], keys: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    """Detail rows per ``base + keys`` plus one total row per ``base``,
    flagged ``is_total``, in one grouping-sets aggregate.

    ``base`` stays in every grouping set, so empty input gives no rows and
    each total belongs to exactly one capture.
    """
    base, keys = list(base), list(keys)
    aggs = [m.alias(name) for name, m in measures.items()]
    if keys:
        g = df.groupingSets([[*base, *keys], base], *base, *keys).agg(*aggs, F.grouping_id().alias("_gid"))
    else:
        g = df.groupBy(*base).agg(*aggs, F.lit(1).alias("_gid"))
    return g.withColumn("is_total", F.col("_gid") != 0).drop("_gid")
