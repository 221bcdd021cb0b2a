"""Codes of stored lines, on small made-up rows."""

from adpanel.operators import resolve

IDENTITIES = [("JAIL", "1 OAK ST", "Ash", "IA"), ("JAIL", None, "Ash", "IA"), (None, "JAIL", "Ash", "IA"), ("CAMP", "2 OAK ST", "Elm", "IA")]
CODES = [(*IDENTITIES[0], "A", 2), (*IDENTITIES[0], "B", 2), (*IDENTITIES[1], "C", 1), (*IDENTITIES[2], None, 0), (*IDENTITIES[3], "D", 1)]


def _coded(spark, codes, **limit):
    lines = spark.createDataFrame([(i, *who) for i, who in enumerate(IDENTITIES * 2)], "row_idx int, name string, address string, city string, state string")
    codes = spark.createDataFrame(codes, ", ".join(f"{c} string" for c in [*resolve.RAW_IDENTITY, "detloc"]) + ", codes_for_row int")
    return resolve.attach_codes(lines, codes, **limit)


def test_codes_reach_lines_without_moving_them(spark):
    want = sorted((i + n, code or "", count) for i in (0, 4) for n, code, count in ((0, "A", 2), (0, "B", 2), (1, "C", 1), (2, None, 0), (3, "D", 1)))
    for limit in (100, 2):
        coded = _coded(spark, CODES, max_codes=limit)
        assert sorted((r.row_idx, r.detloc or "", r.codes_for_row) for r in coded.collect()) == want
    plan = _coded(spark, CODES)._jdf.queryExecution().optimizedPlan().toString()
    assert "__identity" in plan and "raw_city" not in plan.split("Join", 1)[1].split("\n", 1)[0]
