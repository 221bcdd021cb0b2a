"""Resolution of changing facility names to stable facility codes.

Reported lines carry no code.  An *identity* is the cleaned
(name, address, city, state) of a line.  Identities are matched to the code
registry on address, city and state, corrected by override rules and
filtered by deny rules; the result is the *crosswalk*.  Lines then take the
codes of their identity.

All identity work runs on distinct identities, which are far fewer than
lines: cleaning (title case) is applied once per distinct raw identity, and
lines are joined to a raw-identity map in a single join, which the adaptive
planner broadcasts whenever the map turns out small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpanel.functions.text import clean_title, key_upper
from adpanel.operators.joins import join_null_safe
from adpanel.operators.rules import OVERRIDE_FIELDS
from adpanel.session import stored_once

IDENTITY = ["name", "address", "city", "state"]
RAW_IDENTITY = [f"raw_{c}" for c in IDENTITY]
# Most rows of the code map that are broadcast, about 60 bytes each.
MAX_CODES = 5_000_000


def identity_map(lines: DataFrame) -> DataFrame:
    """Distinct raw identities with their cleaned form.

    Columns: raw_name, raw_address, raw_city, raw_state (as stored) and
    name, address, city (blanks trimmed, title case), state (as stored)."""
    return with_clean_identity(lines.select(*[F.col(c).alias(f"raw_{c}") for c in IDENTITY]).distinct())


def with_clean_identity(df: DataFrame) -> DataFrame:
    """Add what lacks of the cleaned identity to rows that carry the stored one."""
    cleaned = {c: clean_title(f"raw_{c}") for c in ("name", "address", "city")} | {"state": F.col("raw_state")}
    return df.withColumns({c: value for c, value in cleaned.items() if c not in df.columns})


def identities(id_map: DataFrame) -> DataFrame:
    """Distinct cleaned identities."""
    return id_map.select(*IDENTITY).distinct()


def registry_matches(ids: DataFrame, registry: DataFrame) -> DataFrame:
    """Every registry code whose address, city and state equal the identity's,
    ignoring case and surrounding blanks; identities with no match keep one
    row with a null code.  ``registry_name`` is the registry's cleaned name."""
    reg = registry.select(
        "detloc",
        clean_title("name").alias("registry_name"),
        key_upper("address").alias("__ka"),
        key_upper("city").alias("__kc"),
        key_upper("state").alias("__ks"),
    )
    keyed = ids.select(
        *IDENTITY,
        key_upper("address").alias("__ia"),
        key_upper("city").alias("__ic"),
        key_upper("state").alias("__is"),
    )
    joined = keyed.join(
        reg,
        (keyed["__ia"] == reg["__ka"]) & (keyed["__ic"] == reg["__kc"]) & (keyed["__is"] == reg["__ks"]),
        "left",
    )
    return joined.select(*IDENTITY, "detloc", "registry_name")


def override_candidates(ids: DataFrame, overrides: DataFrame) -> DataFrame:
    """Every (identity, override rule) pair where the rule applies.

    A rule applies when each of its non-null fields equals the identity's,
    ignoring case.  Each identity is expanded into the 16 field subsets it
    could be matched on (its key with unselected fields nulled), so the rule
    lookup is an equi-join on (subset, key) against the broadcast rule table
    rather than a comparison of every identity with every rule."""
    keys = [key_upper(c) for c in OVERRIDE_FIELDS]
    subsets = [
        F.struct(
            F.lit(mask).alias("mask"),
            *[
                (keys[i] if mask & (1 << i) else F.lit(None).cast("string")).alias(f"m_{f}")
                for i, f in enumerate(OVERRIDE_FIELDS)
            ],
        )
        for mask in range(1 << len(OVERRIDE_FIELDS))
    ]
    expanded = ids.select(*IDENTITY, F.inline(F.array(*subsets)))
    cond = expanded["mask"] == overrides["mask"]
    for f in OVERRIDE_FIELDS:
        cond = cond & expanded[f"m_{f}"].eqNullSafe(overrides[f"k_{f}"])
    return expanded.join(overrides, cond, "inner").select(
        *[expanded[c] for c in IDENTITY], "rule_id", "code", "stage", "priority"
    )


def override_winners(ids: DataFrame, overrides: DataFrame) -> DataFrame:
    """The winning override rule per identity: highest stage, then lowest
    priority, then lowest rule_id.  Identities no rule touches are absent."""
    cands = override_candidates(ids, overrides)
    best = F.min(
        F.struct(
            (-F.col("stage")).alias("neg_stage"),
            F.col("priority").alias("priority"),
            F.col("rule_id").alias("rule_id"),
            F.col("code").alias("code"),
            F.col("stage").alias("stage"),
        )
    ).alias("__best")
    won = cands.groupBy(*IDENTITY).agg(best)
    return won.select(
        *IDENTITY,
        F.col("__best.rule_id").alias("rule_id"),
        F.col("__best.code").alias("code"),
        F.col("__best.stage").alias("stage"),
        F.col("__best.priority").alias("priority"),
    )


def crosswalk_before_deny(ids: DataFrame, registry: DataFrame, overrides: DataFrame) -> DataFrame:
    """Registry matches with override codes applied.

    Columns: identity, detloc, registry_name, overridden."""
    matches = registry_matches(ids, registry)
    winners = override_winners(ids, overrides).select(*IDENTITY, F.col("code").alias("__code"))
    joined = join_null_safe(matches, winners, IDENTITY, "left")
    return joined.select(
        *IDENTITY,
        F.coalesce("__code", "detloc").alias("detloc"),
        "registry_name",
        F.col("__code").isNotNull().alias("overridden"),
    )


def deny_matches(pre: DataFrame, denials: DataFrame) -> DataFrame:
    """Crosswalk rows (before the deny step) that a deny rule removes, one row
    per (row, rule).  Each row offers four (field, value) pairs, so the rule
    lookup is one equi-join against the broadcast deny table."""
    pairs = F.array(
        *[
            F.struct(F.lit(field).alias("field"), key_upper(col).alias("value"))
            for field, col in (
                ("detloc", "detloc"),
                ("address", "address"),
                ("city", "city"),
                ("registry_name", "registry_name"),
            )
        ]
    )
    expanded = pre.select(*pre.columns, F.inline(pairs))
    return expanded.join(
        denials,
        (expanded["field"] == denials["field"]) & (expanded["value"] == denials["deny_value"]),
        "inner",
    ).select(*[expanded[c] for c in pre.columns], "rule_id", expanded["field"].alias("field"))


def build_crosswalk(pre: DataFrame, denials: DataFrame) -> DataFrame:
    """Apply deny rules and reduce to one row per (identity, code).

    Columns: name, address, city, state, detloc, registry_name, overridden."""
    denied = deny_matches(pre, denials).select(*pre.columns).distinct()
    kept = join_null_safe(pre, denied, pre.columns, "left_anti")
    return kept.groupBy(*IDENTITY, "detloc").agg(
        F.min("registry_name").alias("registry_name"),
        F.bool_or("overridden").alias("overridden"),
    )


def code_map(id_map: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Raw identity -> cleaned identity, code and number of codes.

    Every raw identity keeps at least one row; one without any code after
    the deny step has ``detloc`` null and ``codes_for_row`` 0."""
    joined = join_null_safe(id_map, crosswalk.select(*IDENTITY, "detloc"), IDENTITY, "left")
    by_identity = Window.partitionBy(*RAW_IDENTITY)
    return joined.withColumn(
        "codes_for_row", F.count("detloc").over(by_identity).cast("int")
    )


def _identity_hash() -> Column:
    """A number for a raw identity; null and text in another column give another one."""
    return F.xxhash64(*RAW_IDENTITY, *[F.isnull(c) for c in RAW_IDENTITY])


def attach_codes(lines: DataFrame, codes: DataFrame, max_codes: int = MAX_CODES) -> DataFrame:
    """Give each line one row per code of its identity (null when none), with the stored
    identity as ``raw_*``.  ``codes`` must know the identity of every line.

    Only a hash of each identity is broadcast with its codes, so millions of identities
    fit and lines stay where they are.  When there are more, or when two identities share
    a hash, lines are joined on the identity itself."""
    keyed = lines.select(
        *[F.col(c) for c in lines.columns if c not in IDENTITY],
        *[F.col(c).alias(f"raw_{c}") for c in IDENTITY],
    )
    hashed = stored_once(codes.select(_identity_hash().alias("__identity"), "detloc", "codes_for_row"), "code-hashes")
    # An identity has one row per code, and one when it has none.
    per_hash = hashed.groupBy("__identity").agg(F.count(F.lit(1)).alias("n"), F.max(F.greatest("codes_for_row", F.lit(1))).alias("own"))
    size, shared = per_hash.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") != F.col("own"))).first()
    if size > max_codes or shared:
        return join_null_safe(keyed, codes.select(*RAW_IDENTITY, "detloc", "codes_for_row"), RAW_IDENTITY, "left")
    return keyed.withColumn("__identity", _identity_hash()).join(F.broadcast(hashed), "__identity", "left").drop("__identity")
