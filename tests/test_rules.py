"""Correction rules: override precedence, deny rules, exclusions and patches."""

import datetime as dt

from pyspark.sql import functions as F

from adpanel.operators import cleaning, resolve
from adpanel.operators.rules import Rules
from adpanel.schema import SCHEMAS

RULE_DDL = SCHEMAS["correction_rules"]
D = dt.date(2024, 2, 5)


def _rule(rule_id, kind, stage=None, priority=None, name=None, address=None, city=None, state=None, code=None,
          pull_date=None, adp_below=None, measure=None, value=None, field=None):
    return (rule_id, kind, stage, priority, name, address, city, state, code, pull_date, adp_below, measure, value, field)


def _ids(spark, rows):
    return spark.createDataFrame(rows, "name string, address string, city string, state string")


def test_override_precedence_and_wildcards(spark):
    rules = Rules(spark.createDataFrame([
        _rule(1, "override", 1, 1, city="Zelmont", code="CITY1"),
        _rule(2, "override", 1, 2, city="zelmont", state="ID", code="CITY2"),
        _rule(3, "override", 2, 2, name="Ashwood Jail", code="NAME2"),
        _rule(4, "override", 2, 1, address="1 Main St", code="ADDR1"),
        _rule(5, "override", 1, 3, city="Lorbrook", state="ID", code="NOPE"),
    ], RULE_DDL))
    ids = _ids(spark, [
        ("Ashwood Jail", "1 Main St", "Zelmont", "ID"),
        ("Other", "2 Oak St", "Zelmont", "ID"),
        ("Other", None, "Lorbrook", "WA"),
    ])
    won = {r.address: (r.rule_id, r.code) for r in resolve.override_winners(ids, rules.overrides).collect()}
    # stage 2 beats stage 1; within stage 2 the lower priority (address rule) wins
    assert won == {"1 Main St": (4, "ADDR1"), "2 Oak St": (1, "CITY1")}


def test_deny_rules_match_each_field(spark):
    rules = Rules(spark.createDataFrame([
        _rule(1, "deny", code="OLD", field="detloc"),
        _rule(2, "deny", city="Marvale", field="city"),
        _rule(3, "deny", name="Glenview Jail", field="registry_name"),
    ], RULE_DDL))
    pre = spark.createDataFrame([
        ("A", "1 St", "X", "ID", "OLD", "Reg", False),
        ("B", "2 St", "MARVALE ", "ID", "NEW", "Reg", False),
        ("C", "3 St", "Y", "ID", "C1", "glenview jail", False),
        ("D", None, "Y", "ID", None, None, False),
    ], "name string, address string, city string, state string, detloc string, registry_name string, overridden boolean")
    denied = {(r.name, r.rule_id) for r in resolve.deny_matches(pre, rules.denials).collect()}
    assert denied == {("A", 1), ("B", 2), ("C", 3)}
    kept = [r.name for r in resolve.build_crosswalk(pre, rules.denials).collect()]
    assert kept == ["D"]


def test_exclusion_threshold_and_nulls(spark):
    rules = Rules(spark.createDataFrame([
        _rule(1, "exclude", name="Dunton County Jail", pull_date=D, adp_below=10.0),
        _rule(2, "exclude", name="Other Jail", pull_date=D),
    ], RULE_DDL))
    lines = spark.createDataFrame([
        ("f", 1, D, "DUNTON COUNTY JAIL ", 5.0),
        ("f", 2, D, "DUNTON COUNTY JAIL", 50.0),
        ("f", 3, D, "DUNTON COUNTY JAIL", None),
        ("f", 4, D, "OTHER JAIL\t", 500.0),
        ("f", 5, dt.date(2024, 2, 19), "OTHER JAIL", 1.0),
    ], "source_file string, row_idx int, pull_date date, name string, adp_total double")
    matched = {r.row_idx for r in cleaning.exclusion_matches(lines, rules.exclusions).collect()}
    assert matched == {1, 4}
    kept = {r.row_idx for r in cleaning.drop_excluded(lines, rules.exclusion_tests).collect()}
    assert kept == {2, 3, 5}


def test_patches_replace_before_totals(spark):
    rules = Rules(spark.createDataFrame([_rule(1, "patch", name="Yarfield Center", pull_date=D, measure="male_crim", value=49.0)], RULE_DDL))
    from adpanel.schema import MEASURES

    cols = ", ".join(f"{m} double" for m in MEASURES)
    row = ["f", 1, D, "YARFIELD CENTER "] + [1.0] * len(MEASURES)
    lines = spark.createDataFrame([tuple(row)], f"source_file string, row_idx int, pull_date date, name string, {cols}")
    patched = cleaning.apply_patches(lines, rules.patch_columns).collect()[0]
    assert patched.male_crim == 49.0 and patched.level_a == 1.0
    report = cleaning.patch_report(lines, rules.patches).collect()[0]
    assert (report.measure, report.old_value, report.new_value) == ("male_crim", 1.0, 49.0)


def test_category_totals_examples(spark):
    from adpanel.schema import MEASURES

    def line(levels, status, threat, male_crim_blank=False):
        vals = dict.fromkeys(MEASURES)
        for cols, v in ((["level_a"], levels), (["male_non_crim"], status), (["threat_1"], threat)):
            vals[cols[0]] = v
        if not male_crim_blank:
            vals["male_crim"] = 0.0
        return tuple(vals[m] for m in MEASURES)

    cols = ", ".join(f"{m} double" for m in MEASURES)
    df = spark.createDataFrame([line(30.0, 30.0, 33.0), line(30.0, 30.0, None), line(None, None, None, True)], cols)
    out = cleaning.with_category_totals(df).select("adp_any", "adp_total").collect()
    assert [tuple(r) for r in out] == [(31.0, 31.0), (20.0, 20.0), (0.0, None)]
