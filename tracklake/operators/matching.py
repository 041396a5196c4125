"""Substring matching of many queries against many values without trying every pair.

A query is tried against every value of its user when the user has few
values. For users with many values (a hot key may hold a large share of
a table) the values are indexed by three-character pieces: a value can
contain a query only if it contains every piece of the query, so for each
query without wildcards and at least three characters long, the piece that
the fewest of the user's values contain is picked, and only values holding
that piece are checked, through an equi-join on (user, piece). The result
is exact either way. Short queries and queries with wildcards are checked
against all of the user's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.exprs import contains_like, fold, trigrams


def _plain(q: Column, strip_percent: bool) -> Column:
    return F.replace(q, F.lit("%"), F.lit("")) if strip_percent else q


def _has_wildcard(q: Column, strip_percent: bool) -> Column:
    plain = _plain(q, strip_percent)
    return plain.contains("_") if strip_percent else (plain.contains("_") | plain.contains("%"))


# Users with more values than this are matched through the piece index.
INDEX_ABOVE = 10_000


def contains_join(queries: DataFrame, values: DataFrame, by: list[str], query: str,
                  fields: list[str], strip_percent: bool = True,
                  index_above: int = INDEX_ABOVE) -> DataFrame:
    """Pairs of a query row and a value row of the same `by` keys where any of `fields` contains the query.

    Matching ignores ASCII case; '_' matches any one character (and '%'
    any run when strip_percent is off, else it is removed from the query).
    `queries` holds distinct (by, query) rows. The result has the query
    columns followed by the value columns.
    """
    q = F.col(query)
    qs = queries.select(*by, query).filter(q.isNotNull()).distinct()
    folded = fold(_plain(q, strip_percent))
    big = values.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") > index_above).select(*by)
    hit = None
    for f in fields:
        m = contains_like(f, F.col(query), strip_percent)
        hit = m if hit is None else (hit | m)
    # One small job decides whether any user needs the index; without one the
    # plan stays a single per-user join.
    if big.limit(1).count() == 0:
        return qs.join(values, by).filter(hit)
    indexed = qs.filter(~_has_wildcard(q, strip_percent) & (F.length(folded) >= 3)).join(
        big, by, "left_semi")
    rest = qs.join(indexed, [*by, query], "left_anti")

    value_cols = [c for c in values.columns if c not in by]
    pieces = values.join(big, by, "left_semi").select(
        *by, *value_cols, F.explode(F.array_distinct(F.flatten(F.array(
        *[F.coalesce(trigrams(fold(F.col(f))), F.array().cast("array<string>")) for f in fields]
    )))).alias("_piece"))
    freq = pieces.groupBy(*by, "_piece").agg(F.count(F.lit(1)).alias("_freq"))
    chosen = (
        indexed.select(*by, query, F.explode(trigrams(folded)).alias("_piece"))
        .join(freq, [*by, "_piece"])
        .groupBy(*by, query).agg(F.min_by("_piece", F.struct("_freq", "_piece")).alias("_piece"))
    )
    via_index = chosen.join(pieces, [*by, "_piece"]).drop("_piece")
    via_scan = rest.join(values, by)
    cands = via_index.unionByName(via_scan.select(*via_index.columns))
    return cands.filter(hit)
