"""Data-quality checks of delivered wide rows against the stored star.

Parquet tables cannot enforce keys, domains or NOT NULL, so every rule is a
query that returns the rows breaking it.  The load rules, per delivery (a
batch id, or a landed file), are:

* ``not_null``  a null in any wide column, except a null name (or label) whose
  code is already stored or gets a non-null name from another row of the batch;
* ``domain``    a gender that is not exactly ``M`` or ``F``;
* ``length``    a name over 50, a code over 2 or a label over 255 characters,
  after trailing spaces are removed;
* ``primary_key``  a complete fact key that recurs in the batch or is stored;
* ``state_name`` / ``education_label``  a name (label) differing from the
  code's stored one, or several distinct names for a code that is new;
* ``unique``    a name or label that a different code holds, stored or in the batch.

How it scales: rows are first reduced to distinct (batch, code, name) and
(batch, code, label) pairs and to per-(batch, fact key) counts with map-side
partial aggregation; the rules are evaluated on those small tables, joined
with the dimensions, and count the rows behind each pair or key.  Nothing is
joined back to the rows, and no step collects a batch or a key into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstar import model as M
from vitalstar.functions.columns import over_length

RULES = ["not_null", "domain", "length", "primary_key", "state_name", "education_label", "unique"]

# Wide columns whose null always offends; names and labels are handled separately.
HARD_NOT_NULL = ["year", "gender", "education_level_code", "births", "mother_average_age",
                 "average_birth_weight", "state_abbreviation"]


def _ns_eq(left: str, right: str, cols: list[str]) -> Column:
    """Null-safe equality of the named columns of two aliased sides."""
    return _and([F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _stored_by_code(dim: DataFrame, code: str, name: str) -> DataFrame:
    """Per stored code: its name when it has exactly one, and how many names it has."""
    return dim.groupBy(code).agg(
        F.min(name).alias("_stored_name"),
        F.countDistinct(name).alias("_stored_names"),
    )


def _stored_by_name(dim: DataFrame, code: str, name: str) -> DataFrame:
    """Per stored name: one holder code and how many codes hold it."""
    return dim.groupBy(F.col(name).alias("_n")).agg(
        F.min(code).alias("_holder"),
        F.countDistinct(code).alias("_holders"),
    )


def member_pair_flags(rows: DataFrame, batch: list[str], code: str, name: str,
                      dim: DataFrame, name_rule: str) -> DataFrame:
    """Rule flags for each distinct (batch, code, name) pair of the delivered rows.

    Returns the batch columns, ``code``, ``name`` and boolean columns
    ``nn_<name>`` (a null name that is not excused), ``<name_rule>`` (the name
    differs from the stored one, or a new code has several names in the batch),
    ``uniq_<name>`` (another code holds the name, stored or in the batch) and
    ``known_<code>`` (the code is stored).
    """
    pairs = rows.groupBy(*batch, code, name).agg(F.count(F.lit(1)).alias("_pair_rows"))
    by_code = Window.partitionBy(*batch, code)
    by_name = Window.partitionBy(*batch, name)
    # Pairs are distinct, so counting non-null names per code (and codes per
    # name) counts distinct values without holding them.
    pairs = (
        pairs
        .withColumn("_names_in_batch", F.count(name).over(by_code))
        .withColumn("_codes_in_batch", F.count(code).over(by_name))
    )
    stored = _stored_by_code(dim, code, name).withColumnRenamed(code, "_sc")
    held = _stored_by_name(dim, code, name)
    j = (
        pairs.join(stored, pairs[code] == stored["_sc"], "left")
        .join(held, pairs[name] == held["_n"], "left")
    )
    known = F.col("_sc").isNotNull()
    c, n = F.col(code), F.col(name)
    nn = n.isNull() & (c.isNull() | (~known & (F.col("_names_in_batch") == 0)))
    differs = c.isNotNull() & n.isNotNull() & (
        (known & ((F.col("_stored_names") > 1) | (n != F.col("_stored_name"))))
        | (~known & (F.col("_names_in_batch") > 1))
    )
    uniq = c.isNotNull() & n.isNotNull() & (
        (F.col("_codes_in_batch") > 1)
        | (F.col("_holders") > 1)
        | (F.col("_holder").isNotNull() & (F.col("_holder") != c))
    )
    return j.select(
        *batch, code, name, "_pair_rows",
        F.coalesce(nn, F.lit(False)).alias(f"nn_{name}"),
        F.coalesce(differs, F.lit(False)).alias(name_rule),
        F.coalesce(uniq, F.lit(False)).alias(f"uniq_{name}"),
        known.alias(f"known_{code}"),
    )


def fact_key_flags(rows: DataFrame, batch: list[str], facts: DataFrame) -> DataFrame:
    """Per (batch, complete fact key): occurrences in the batch and whether it is stored."""
    keys = (
        rows.filter(_and([F.col(k).isNotNull() for k in M.FACT_KEY]))
        .groupBy(*batch, *M.FACT_KEY).agg(F.count(F.lit(1)).alias("rows"))
    )
    # Only stored facts whose key is delivered matter: the semi-join lets a
    # small delivery probe a large fact table without shuffling all of it.
    stored = (
        facts.select(*M.FACT_KEY).join(keys.select(*M.FACT_KEY), M.FACT_KEY, "left_semi")
        .distinct().withColumn("stored", F.lit(True))
    )
    return (
        keys.join(stored, M.FACT_KEY, "left")
        .withColumn("stored", F.coalesce(F.col("stored"), F.lit(False)))
    )


def _delivered_keys(rows: DataFrame, batch: list[str], facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (batch, complete fact key): its ``rows``; and those of these keys that are stored.

    The second table repeats a key as often as it is stored.  Whichever side of
    the join is small is sent to the other, so a small star costs no shuffle of
    the rows, and a small delivery none of the facts.
    """
    keys = rows.filter(~_any_null(M.FACT_KEY)).groupBy(*batch, *M.FACT_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return keys, keys.join(facts.select(*M.FACT_KEY), M.FACT_KEY)


def _any_null(columns: list[str]) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | F.col(c).isNull()
    return out


def _too_long() -> Column:
    """Whether a name, code or label exceeds its length."""
    out = F.lit(False)
    for c in ("state", "state_abbreviation", "mother_education_level"):
        out = out | F.coalesce(over_length(F.col(c), M.TEXT_LIMITS[c]), F.lit(False))
    return out


def _wrong_gender() -> Column:
    return F.col("gender").isNotNull() & ~F.col("gender").isin(*M.GENDER_CODES)


def batch_violations(rows: DataFrame, batch: list[str], state_dim: DataFrame,
                     education_dim: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per batch and broken rule: the batch columns, rule, violations (rows).

    Each batch is judged alone against the stored star.  Most rules depend on a
    row's area and education level only, so they are decided once per distinct
    combination in a batch and count its rows; no flag goes back to the rows.
    """
    state, education = ["state_abbreviation", "state"], ["education_level_code", "mother_education_level"]
    members = rows.groupBy(*batch, *state, *education).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(_any_null(HARD_NOT_NULL)).alias("_nulls"),
        F.count_if(_wrong_gender()).alias("_genders"),
    )
    s = member_pair_flags(rows, batch, *state, state_dim, "state_name")
    e = member_pair_flags(rows, batch, *education, education_dim, "education_label")
    judged = members.alias("r").join(s.alias("s"), _ns_eq("r", "s", batch + state)).join(
        e.alias("e"), _ns_eq("r", "e", batch + education)).select(
        "r.*", "nn_state", "nn_mother_education_level", "state_name", "education_label", "uniq_state", "uniq_mother_education_level")

    def all_rows(broken: Column) -> Column:
        return F.when(broken, F.col("_rows")).otherwise(0)

    counts = {
        "not_null": F.when(F.col("nn_state") | F.col("nn_mother_education_level"), F.col("_rows")).otherwise(F.col("_nulls")),
        "domain": F.col("_genders"),
        "length": all_rows(_too_long()),
        "state_name": all_rows(F.col("state_name")),
        "education_label": all_rows(F.col("education_label")),
        "unique": all_rows(F.col("uniq_state") | F.col("uniq_mother_education_level")),
    }
    per_batch = judged.groupBy(*batch).agg(*[F.sum(c).alias(rule) for rule, c in counts.items()])
    keys, stored = _delivered_keys(rows, batch, facts)
    # Repeated keys count anyway, so of the others only the stored ones are added.
    offending = keys.filter("rows > 1").select(*batch, "rows").unionByName(
        stored.filter("rows = 1").select(*batch, *M.FACT_KEY, "rows").distinct().select(*batch, "rows"))
    keys = offending.groupBy(*batch).agg(F.sum("rows").alias("violations")).select(*batch, F.lit("primary_key").alias("rule"), "violations")
    return per_batch.unpivot(batch, list(counts), "rule", "violations").filter(F.col("violations") > 0).unionByName(keys)


def batch_rules_broken(rows: DataFrame, batch: list[str], state_dim: DataFrame,
                       education_dim: DataFrame, facts: DataFrame,
                       defer_new_code_names: bool = False) -> DataFrame:
    """Per batch: the sorted list of load rules it breaks (empty when clean).

    Only which rules are broken is needed here, not how many rows break
    them, so nothing is joined back to the rows: row-level rules (nulls,
    gender domain, lengths) are one aggregate over the rows, and the name,
    label, uniqueness and key rules are aggregates over the small pair and
    key tables.  With ``defer_new_code_names`` a null name or label whose
    code is new and unnamed in the batch is not counted (an in-order load
    decides it later against the deliveries accepted before).
    """
    per_row = rows.groupBy(*batch).agg(
        F.max(_any_null(HARD_NOT_NULL).cast("int")).alias("not_null"),
        F.max(_wrong_gender().cast("int")).alias("domain"),
        F.max(_too_long().cast("int")).alias("length"),
    )
    s = member_pair_flags(rows, batch, "state_abbreviation", "state", state_dim, "state_name")
    e = member_pair_flags(rows, batch, "education_level_code", "mother_education_level",
                          education_dim, "education_label")
    nn_s, nn_e = F.col("nn_state"), F.col("nn_mother_education_level")
    if defer_new_code_names:
        # Keep only nulls that can never be excused: those of a null code.
        nn_s = nn_s & F.col("state_abbreviation").isNull()
        nn_e = nn_e & F.col("education_level_code").isNull()
    per_state = s.groupBy(*batch).agg(
        F.max(nn_s.cast("int")).alias("nn_s"),
        F.max(F.col("state_name").cast("int")).alias("state_name"),
        F.max(F.col("uniq_state").cast("int")).alias("uniq_s"),
    )
    per_edu = e.groupBy(*batch).agg(
        F.max(nn_e.cast("int")).alias("nn_e"),
        F.max(F.col("education_label").cast("int")).alias("education_label"),
        F.max(F.col("uniq_mother_education_level").cast("int")).alias("uniq_e"),
    )
    keyed = rows.filter(~_any_null(M.FACT_KEY)).select(*batch, *M.FACT_KEY)
    repeated = keyed.groupBy(*batch, *M.FACT_KEY).agg(F.count(F.lit(1)).alias("rows")).groupBy(*batch).agg(
        F.max((F.col("rows") > 1).cast("int")).alias("repeated"))
    # Rows meet the stored keys as they are: counting them by key first would cost more than the join.
    held = keyed.join(facts.select(*M.FACT_KEY), M.FACT_KEY).select(*batch).distinct().withColumn("held", F.lit(1))
    j = per_row.join(per_state, batch, "left").join(per_edu, batch, "left").join(repeated, batch, "left").join(held, batch, "left")

    def on(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)) == 1

    present = {
        "not_null": on(F.col("not_null")) | on(F.col("nn_s")) | on(F.col("nn_e")),
        "domain": on(F.col("domain")),
        "length": on(F.col("length")),
        "primary_key": on(F.col("repeated")) | on(F.col("held")),
        "state_name": on(F.col("state_name")),
        "education_label": on(F.col("education_label")),
        "unique": on(F.col("uniq_s")) | on(F.col("uniq_e")),
    }
    return j.select(*batch, F.array_sort(F.array_compact(F.array(
        *[F.when(present[r], F.lit(r)) for r in RULES]))).alias("rules"))


# --------------------------------------------------------------------------- single-rule reports

def not_null_counts(rows: DataFrame, batch: list[str], state_dim: DataFrame,
                    education_dim: DataFrame) -> DataFrame:
    """Per batch and wide column: rows whose null in that column offends."""
    s = member_pair_flags(rows, batch, "state_abbreviation", "state", state_dim, "state_name")
    e = member_pair_flags(rows, batch, "education_level_code", "mother_education_level",
                          education_dim, "education_label")
    # Offending null names per batch come from the pair table; other columns from the rows.
    name_counts = (
        s.filter("nn_state").groupBy(*batch).agg(F.sum("_pair_rows").alias("state"))
        .join(e.filter("nn_mother_education_level").groupBy(*batch)
              .agg(F.sum("_pair_rows").alias("mother_education_level")), batch, "full")
    )
    col_counts = rows.groupBy(*batch).agg(
        *[F.sum(F.col(c).isNull().cast("bigint")).alias(c) for c in HARD_NOT_NULL]
    )
    allc = col_counts.join(name_counts, batch, "full")
    cols = [c for c in M.WIDE_COLUMNS]
    stack = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in cols)
    return (
        allc.select(*batch, F.expr(f"stack({len(cols)}, {stack}) AS (column_name, rows)"))
        .filter(F.col("rows") > 0)
    )


def domain_violations(rows: DataFrame, batch: list[str]) -> DataFrame:
    """Per batch and non-null gender outside the allowed codes: rows carrying it."""
    return (
        rows.filter(F.col("gender").isNotNull() & ~F.col("gender").isin(*M.GENDER_CODES))
        .groupBy(*batch, "gender").agg(F.count(F.lit(1)).alias("rows"))
    )


def primary_key_violations(rows: DataFrame, batch: list[str], facts: DataFrame) -> DataFrame:
    """Per batch and complete fact key that recurs in the batch or is already stored."""
    return fact_key_flags(rows, batch, facts).filter((F.col("rows") > 1) | F.col("stored"))


def name_conflicts(rows: DataFrame, dim: DataFrame, code: str, name: str,
                   previous: str) -> DataFrame:
    """Codes arriving with a name other than the stored one, or several names when new.

    All rows count as one batch; rows with a null code or name are ignored.
    One row per (code, incoming name) with the stored name (null for new
    codes) and the rows carrying the pair.
    """
    pairs = (
        rows.filter(F.col(code).isNotNull() & F.col(name).isNotNull())
        .groupBy(code, name).agg(F.count(F.lit(1)).alias("rows"))
    )
    n_names = pairs.groupBy(code).agg(F.count(F.lit(1)).alias("_names"))
    stored = dim.select(F.col(code).alias("_sc"), F.col(name).alias(previous))
    j = pairs.join(n_names, code).join(stored, pairs[code] == stored["_sc"], "left")
    bad = (F.col("_sc").isNotNull() & (F.col(name) != F.col(previous))) | (
        F.col("_sc").isNull() & (F.col("_names") > 1))
    return j.filter(bad).select(code, name, previous, "rows")


def unique_conflicts(rows: DataFrame, state_dim: DataFrame, education_dim: DataFrame) -> DataFrame:
    """Names and labels held by two or more distinct codes, stored or delivered.

    Codes are listed as text in binary order.  The number of codes per name is
    bounded by the code domain, so collecting them per name is safe.
    """
    def one(dim_name, dim, code, name):
        members = (
            dim.select(F.col(code).cast("string").alias("code"), F.col(name).alias("label"))
            .unionByName(rows.filter(F.col(code).isNotNull() & F.col(name).isNotNull())
                         .select(F.col(code).cast("string").alias("code"), F.col(name).alias("label")))
            .distinct()
        )
        return (
            members.groupBy("label").agg(F.array_sort(F.collect_set("code")).alias("keys"))
            .withColumn("n_keys", F.size("keys").cast("int"))
            .filter(F.col("n_keys") >= 2)
            .select(F.lit(dim_name).alias("dimension"), "label", "n_keys", "keys")
        )

    return one(M.STATE_DIM, state_dim, "state_abbreviation", "state").unionByName(
        one(M.EDUCATION_DIM, education_dim, "education_level_code", "mother_education_level"))


def foreign_key_violations(facts: DataFrame, state_dim: DataFrame, year_dim: DataFrame,
                           education_dim: DataFrame) -> DataFrame:
    """One row per stored fact and dimension it fails to match."""
    def missing(dim_name, dim, key):
        return (
            facts.join(dim.select(key).distinct(), key, "left_anti")
            .select(*M.FACT_KEY, F.lit(dim_name).alias("dimension"))
        )

    return (
        missing(M.STATE_DIM, state_dim, "state_abbreviation")
        .unionByName(missing(M.YEAR_DIM, year_dim, "year"))
        .unionByName(missing(M.EDUCATION_DIM, education_dim, "education_level_code"))
    )


def audit_star(state_dim: DataFrame, year_dim: DataFrame, education_dim: DataFrame,
               facts: DataFrame) -> DataFrame:
    """Integrity audit of the stored star: (rule, table_name, violations) with violations > 0."""
    def count_rows(df: DataFrame, cond: Column, rule: str, table: str) -> DataFrame:
        return df.agg(F.sum(cond.cast("bigint")).alias("violations")).select(
            F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
            F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))

    def any_null(df: DataFrame) -> Column:
        out = F.lit(False)
        for c in df.columns:
            out = out | F.col(c).isNull()
        return out

    def dup_rows(df: DataFrame, key: list[str], rule: str, table: str) -> DataFrame:
        # Rows whose key occurs more than once; every copy counts.
        return (
            df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
            .agg(F.sum("n").alias("violations"))
            .select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
        )

    parts = [
        count_rows(state_dim, any_null(state_dim), "not_null", M.STATE_TABLE),
        count_rows(year_dim, any_null(year_dim), "not_null", M.YEAR_TABLE),
        count_rows(education_dim, any_null(education_dim), "not_null", M.EDUCATION_TABLE),
        count_rows(facts, any_null(facts), "not_null", M.FACT_TABLE),
        dup_rows(state_dim, ["state_abbreviation"], "primary_key", M.STATE_TABLE),
        dup_rows(year_dim, ["year"], "primary_key", M.YEAR_TABLE),
        dup_rows(education_dim, ["education_level_code"], "primary_key", M.EDUCATION_TABLE),
        dup_rows(facts, M.FACT_KEY, "primary_key", M.FACT_TABLE),
        dup_rows(state_dim, ["state"], "unique", M.STATE_TABLE),
        dup_rows(education_dim, ["mother_education_level"], "unique", M.EDUCATION_TABLE),
        count_rows(facts, F.col("gender").isNotNull() & ~F.col("gender").isin(*M.GENDER_CODES),
                   "domain", M.FACT_TABLE),
    ]
    marked = facts
    for key, dim in (("state_abbreviation", state_dim), ("year", year_dim),
                     ("education_level_code", education_dim)):
        marked = marked.join(dim.select(key).distinct().withColumn(f"_has_{key}", F.lit(True)), key, "left")
    orphan = (F.col("_has_state_abbreviation").isNull() | F.col("_has_year").isNull()
              | F.col("_has_education_level_code").isNull())
    parts.append(count_rows(marked, orphan, "foreign_key", M.FACT_TABLE))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0)
