"""Cleaning of stored release lines: de-duplication, breakdown totals,
exclusions and value patches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpanel.functions.numbers import sum_nulls_as_zero
from adpanel.functions.text import key_upper
from adpanel.schema import DESCRIPTIVE, LEVELS, MEASURES, STATUS, THREAT
from adpanel.session import stored_once

LINEAGE = ["source_file", "row_idx"]
# Most hashes of repeated rows that are broadcast, 8 bytes each.
MAX_REPEATED = 2_000_000
# Every stored column that describes the observation itself, i.e. all but
# lineage and load time.
CONTENT = ["pull_date"] + DESCRIPTIVE + MEASURES

FAMILIES = {"levels": LEVELS, "status": STATUS, "threat": THREAT}


def split_repeated(rows: DataFrame, content: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``content`` surely occurs once, and the others.

    Only a hash of each row is shuffled to tell them apart, so rows without a copy never
    move.  Rows that merely share a hash land in the second part, where the caller compares
    them in full.  With more repeated hashes than can be broadcast, all rows are there."""
    hashed = rows.withColumn("__row", F.xxhash64(*content))
    repeated = stored_once(hashed.groupBy("__row").count().where("count > 1").select("__row"), "repeated-rows")
    if repeated.count() > MAX_REPEATED:
        return rows.where(F.lit(False)), rows
    return tuple(hashed.join(F.broadcast(repeated), "__row", how).select(*rows.columns) for how in ("left_anti", "left_semi"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per stored line.  Copies of a line share (source_file, row_idx)
    and all values.  Only lines that have copies are shuffled, and these are combined
    map-side first, so a line repeated many times costs no more than one copy
    downstream."""
    once, repeated = split_repeated(lines, lines.columns)
    return once.unionByName(repeated.distinct())


def distinct_content(rows: DataFrame, lineage: list[str]) -> DataFrame:
    """One row of those that are equal in all columns but ``lineage``, at their least lineage."""
    content = [c for c in rows.columns if c not in lineage]
    once, repeated = split_repeated(rows, content)
    kept = repeated.groupBy(*content).agg(F.min(F.struct(*lineage)).alias("__first"))
    return once.select(*lineage, *content).unionByName(kept.select(*[F.col(f"__first.{c}").alias(c) for c in lineage], *content))


def distinct_observations(lines: DataFrame) -> DataFrame:
    """Lines equal in every column but lineage and load time count as one.

    Keeps the least (source_file, row_idx) of each group with its loaded_at,
    and ``copies``, the group size."""
    first = F.min(F.struct(*LINEAGE, "loaded_at")).alias("__first")
    grouped = lines.groupBy(*CONTENT).agg(first, F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        *[F.col(f"__first.{c}").alias(c) for c in LINEAGE + ["loaded_at"]],
        *CONTENT,
        "copies",
    )


def with_category_totals(df: DataFrame) -> DataFrame:
    """Add the three breakdown totals and both consensus averages.

    ``adp_sec``, ``adp_gen`` and ``adp_threat`` sum security levels,
    sex-by-criminality cells and threat levels with nulls as 0.  ``adp_any``
    is their mean.  ``adp_total`` is the same, but null when the mean is 0 and
    ``male_crim`` is null, i.e. the line carried no breakdown at all."""
    sec = sum_nulls_as_zero(LEVELS)
    gen = sum_nulls_as_zero(STATUS)
    threat = sum_nulls_as_zero(THREAT)
    out = df.withColumns({"adp_sec": sec, "adp_gen": gen, "adp_threat": threat})
    out = out.withColumn(
        "adp_any", (F.col("adp_sec") + F.col("adp_gen") + F.col("adp_threat")) / 3
    )
    return out.withColumn(
        "adp_total",
        F.when(
            (F.col("adp_any") == 0) & F.col("male_crim").isNull(), F.lit(None).cast("double")
        ).otherwise(F.col("adp_any")),
    )


def family_blank(family: str) -> F.Column:
    """True when every measure of a breakdown family is null."""
    cols = FAMILIES[family]
    test = None
    for c in cols:
        t = F.col(c).isNull()
        test = t if test is None else test & t
    return test


def exclusion_matches(lines: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Lines that an exclude rule names, with the matching rule (least id).

    ``lines`` must carry ``adp_total``.  A line matches when its trimmed
    name equals the rule's ignoring case and the dates agree; with a
    threshold, only when ``adp_total`` is below it (a null never is)."""
    keyed = lines.withColumn("__key", key_upper("name"))
    matched = keyed.join(
        exclusions,
        (keyed["__key"] == exclusions["rule_key"]) & (keyed["pull_date"] == exclusions["pull_date"]),
        "inner",
    ).where(F.col("adp_below").isNull() | (F.col("adp_total") < F.col("adp_below")))
    return matched.groupBy(*LINEAGE, keyed["pull_date"].alias("pull_date"), "name", "adp_total").agg(
        F.min("rule_id").alias("rule_id")
    )


def drop_excluded(lines: DataFrame, exclusion_tests: DataFrame) -> DataFrame:
    """Remove lines matched by an exclude rule (``lines`` carries ``adp_total``).

    The folded rule table is broadcast, so this is a map-side filter."""
    keyed = lines.withColumn("__key", key_upper("name"))
    joined = keyed.join(
        exclusion_tests,
        (keyed["__key"] == exclusion_tests["rule_key"])
        & (keyed["pull_date"] == exclusion_tests["pull_date"]),
        "left",
    )
    excluded = F.col("rule_key").isNotNull() & (
        F.col("exclude_always") | F.coalesce(F.col("adp_total") < F.col("exclude_below"), F.lit(False))
    )
    return joined.where(~excluded).select(*[keyed[c] for c in lines.columns])


def apply_patches(lines: DataFrame, patch_columns: DataFrame) -> DataFrame:
    """Overwrite patched measures before any derived value is computed."""
    keyed = lines.withColumn("__key", key_upper("name"))
    joined = keyed.join(
        patch_columns,
        (keyed["__key"] == patch_columns["rule_key"])
        & (keyed["pull_date"] == patch_columns["pull_date"]),
        "left",
    )
    cols = []
    for c in lines.columns:
        if c in MEASURES:
            cols.append(F.coalesce(F.col(f"patch_{c}"), keyed[c]).alias(c))
        else:
            cols.append(keyed[c])
    return joined.select(*cols)


def patch_report(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """One row per (patched line, rule) with the stored and the new value."""
    keyed = lines.withColumn("__key", key_upper("name"))
    by_measure = F.create_map(*[x for m in MEASURES for x in (F.lit(m), F.col(m))])
    joined = keyed.join(
        patches,
        (keyed["__key"] == patches["rule_key"]) & (keyed["pull_date"] == patches["pull_date"]),
        "inner",
    )
    return joined.select(
        *LINEAGE,
        keyed["pull_date"].alias("pull_date"),
        "name",
        "measure",
        F.element_at(by_measure, F.col("measure")).alias("old_value"),
        F.col("value").alias("new_value"),
        "rule_id",
    )
