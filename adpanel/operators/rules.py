"""Hand-correction rule tables.

Corrections are data, not code: one table holds every rule, and ``kind``
tells its use.

* ``override``: set the facility code of identities whose name, address,
  city and state equal each non-null field of the rule (case-insensitive).
  The highest ``stage`` wins, then the lowest ``priority``, then ``rule_id``.
* ``exclude``: drop the observation of ``name`` on ``pull_date``; with
  ``adp_below`` set, only when the reported average is below it.
* ``patch``: replace ``measure`` with ``value`` for ``name`` on ``pull_date``.
* ``deny``: drop crosswalk rows whose ``field`` (detloc, address, city or
  registry_name) equals the rule's value (taken from code, address, city or
  name respectively).

The rule table is small and does not grow with the data, so each derived
table is broadcast after a size check.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpanel.functions.text import key_upper
from adpanel.operators.joins import MAX_BROADCAST_ROWS
from adpanel.schema import MEASURES

OVERRIDE_FIELDS = ["name", "address", "city", "state"]

# Which rule column holds the value that a deny rule compares, per field.
DENY_VALUE_COLUMN = {
    "detloc": "code",
    "address": "address",
    "city": "city",
    "registry_name": "name",
}


class Rules:
    """Typed views of a correction rule table, split by kind."""

    def __init__(self, rules: DataFrame, max_rows: int = MAX_BROADCAST_ROWS):
        self.rules = rules
        self.max_rows = max_rows

    @cached_property
    def _small(self) -> bool:
        """Whether the rule table is small enough to broadcast.  Every table
        derived here has at most as many rows as the rule table, so one
        check covers them all."""
        return self.rules.limit(self.max_rows + 1).count() <= self.max_rows

    def _share(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self._small else df

    def _kind(self, kind: str) -> DataFrame:
        return self.rules.where(F.col("kind") == kind)

    @cached_property
    def overrides(self) -> DataFrame:
        """Override rules with upper-cased match keys and a bit mask of the
        fields they constrain (1 name, 2 address, 4 city, 8 state)."""
        r = self._kind("override")
        mask = sum(
            F.when(F.col(f).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
            for i, f in enumerate(OVERRIDE_FIELDS)
        )
        return self._share(
            r.select(
                "rule_id",
                "stage",
                "priority",
                "code",
                mask.alias("mask"),
                *[key_upper(f).alias(f"k_{f}") for f in OVERRIDE_FIELDS],
            )
        )

    @cached_property
    def exclusions(self) -> DataFrame:
        """One row per exclude rule: upper-cased name key, date, threshold."""
        r = self._kind("exclude")
        return self._share(
            r.select(
                "rule_id",
                key_upper("name").alias("rule_key"),
                "pull_date",
                "adp_below",
            )
        )

    @cached_property
    def exclusion_tests(self) -> DataFrame:
        """Exclude rules folded to one row per (name key, date): ``always``
        when some rule has no threshold, else the largest threshold."""
        r = self._kind("exclude").select(
            key_upper("name").alias("rule_key"), "pull_date", "adp_below"
        )
        agg = r.groupBy("rule_key", "pull_date").agg(
            F.bool_or(F.col("adp_below").isNull()).alias("exclude_always"),
            F.max("adp_below").alias("exclude_below"),
        )
        return self._share(agg)

    @cached_property
    def patches(self) -> DataFrame:
        """One row per patch rule: upper-cased name key, date, measure, value."""
        r = self._kind("patch").where(F.col("measure").isin(*MEASURES))
        return self._share(
            r.select(
                "rule_id",
                key_upper("name").alias("rule_key"),
                "pull_date",
                "measure",
                "value",
            )
        )

    @cached_property
    def patch_columns(self) -> DataFrame:
        """Patches spread to one row per (name key, date) with one nullable
        ``patch_<measure>`` column per measure; of several rules for the same
        measure the lowest rule_id wins."""
        per_measure = (
            self._kind("patch")
            .where(F.col("measure").isin(*MEASURES))
            .select(key_upper("name").alias("rule_key"), "pull_date", "measure", "value", "rule_id")
            .groupBy("rule_key", "pull_date", "measure")
            .agg(F.min_by("value", "rule_id").alias("value"))
        )
        spread = per_measure.groupBy("rule_key", "pull_date").agg(
            *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(f"patch_{m}") for m in MEASURES]
        )
        return self._share(spread)

    @cached_property
    def denials(self) -> DataFrame:
        """Deny rules as (field, upper-cased value, rule_id)."""
        r = self._kind("deny").where(F.col("field").isin(*DENY_VALUE_COLUMN))
        value = F.coalesce(
            *[
                F.when(F.col("field") == field, F.col(col))
                for field, col in DENY_VALUE_COLUMN.items()
            ]
        )
        return self._share(
            r.select("rule_id", "field", key_upper(value).alias("deny_value")).where(
                F.col("deny_value").isNotNull()
            )
        )
