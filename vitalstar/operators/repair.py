"""Repairs delivered rows from the stored members, so that a spelling doesn't block a delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstar import model as M
from vitalstar.sources.tables import Star


def _plain(value: Column) -> Column:
    """A text without outer spaces and in lower case."""
    return F.lower(F.trim(value))


def _only_holder(values: DataFrame, name: str, dim: DataFrame, into: str) -> DataFrame:
    """``values`` with ``into``, the one row of ``dim`` that holds the value of column ``name``.

    If no row holds it as it is, spelling is looked past.  Null where several rows hold it, or none.
    """
    def holders(key: Column, prefix: str) -> DataFrame:
        return dim.filter(key.isNotNull()).groupBy(key.alias(f"{prefix}_key")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_n"), F.min(F.struct(*dim.columns)).alias(f"{prefix}_row"))

    found = values.join(holders(F.col(name), "same"), F.col(name) == F.col("same_key"), "left")
    row = F.when(F.col("same_n") == 1, F.col("same_row"))
    if dict(dim.dtypes)[name] == "string":
        found = found.join(holders(_plain(F.col(name)), "like"), _plain(F.col(name)) == F.col("like_key"), "left")
        row = row.when(F.col("same_n").isNull() & (F.col("like_n") == 1), F.col("like_row"))
    return found.select(*values.columns, row.alias(into))


def repaired_members(feed: DataFrame, dim: DataFrame, code: str, name: str) -> DataFrame:
    """Each delivered pair of ``code`` and ``name`` with ``new``, the pair it should be, and ``conflict``.

    Both look for their stored row.  If they find different ones, the pair stays
    and is in conflict; if neither finds one, it stays.
    """
    dim = dim.select(code, name)
    pairs = _only_holder(feed.select(code, name).distinct(), code, dim, "by_code")
    pairs = _only_holder(pairs, name, dim, "by_name")
    # Each finds a row only if no other holds its value, so rows with equal values are the same row.
    conflict = F.coalesce(F.col("by_code") != F.col("by_name"), F.lit(False))
    own = F.struct(code, name)
    return pairs.select(code, name, F.when(conflict, own).otherwise(F.coalesce("by_code", "by_name", own)).alias("new"),
                        conflict.alias("conflict"))


def repair_feed(feed: DataFrame, star: Star) -> DataFrame:
    """The delivered rows with areas, education levels and genders as they are stored.

    ``repaired`` lists the columns whose value changed, and ``conflict`` tells
    that code and name of an area or education level belong to different stored
    rows.  Unknown members pass unchanged, and a second repair changes nothing.
    Members are looked up once per distinct pair, not per row.
    """
    rows = feed.select("batch_id", "arrived_at", *M.WIDE_COLUMNS)
    new, conflict = {}, F.lit(False)
    for dim, code, name, alias in ((star.state, "state_abbreviation", "state", "area"),
                                   (star.education, "education_level_code", "mother_education_level", "level")):
        pairs = repaired_members(feed, dim, code, name).select(
            F.col(code).alias(f"{alias}_code"), F.col(name).alias(f"{alias}_name"),
            F.col("new").alias(f"{alias}_new"), F.col("conflict").alias(f"{alias}_conflict"))
        rows = rows.join(pairs, F.col(code).eqNullSafe(F.col(f"{alias}_code")) & F.col(name).eqNullSafe(F.col(f"{alias}_name")))
        new |= {c: F.col(f"{alias}_new")[c] for c in (code, name)}
        conflict = conflict | F.col(f"{alias}_conflict")
    gender = F.upper(F.trim("gender"))
    new["gender"] = F.when(gender.isin(*M.GENDER_CODES), gender).otherwise(F.col("gender"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(new[c]), F.lit(c)) for c in sorted(new)]))
    return rows.select("batch_id", "arrived_at", *[new.get(c, F.col(c)).alias(c) for c in M.WIDE_COLUMNS],
                       changed.alias("repaired"), conflict.alias("conflict"))
