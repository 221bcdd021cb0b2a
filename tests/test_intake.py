"""Real files: workbooks dropped into a folder, CSV lookups, and the index from run to run."""

import os

from test_workbooks import CELLS, DAY, STRINGS, workbook

from adpanel.plans.index_chain import chain_index_runs, read_index
from adpanel.sources.lookups import read_csv
from adpanel.streaming.intake import read_lines, take_in_folder


def test_files_of_a_folder_are_taken_in_once(spark, scratch):
    folder, out = os.path.join(scratch, "drop"), os.path.join(scratch, "out")
    os.makedirs(os.path.join(folder, "2025"))

    def drop(name, content):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)

    good = workbook(CELLS, STRINGS)
    drop("2025/a b+5%.xlsx", good)
    drop("cut.xlsx", good[:-40])
    drop("notes.txt", b"no workbook")
    assert take_in_folder(spark, folder, out, 1).count() == 2
    drop("empty.xlsx", b"")
    drop("bare.xlsx", workbook(CELLS[: CELLS.rindex("<row>")], STRINGS))
    found = {r.file_name: tuple(r)[1:] for r in take_in_folder(spark, folder, out).collect()}
    assert found == {"a b+5%.xlsx": ("stored", None, DAY, 1), "cut.xlsx": ("quarantined", "unreadable", None, 0),
                     "empty.xlsx": ("quarantined", "unreadable", None, 0), "bare.xlsx": ("quarantined", "no_data_rows", None, 0)}
    assert [(r.file_name, r.pull_date, r.name) for r in read_lines(spark, out).collect()] == [("a b+5%.xlsx", DAY, "Oak Jail!")]


def test_csv_keeps_texts_and_sets_bad_records_aside(spark, scratch):
    path = os.path.join(scratch, "places.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:  # made-up places
        f.write('Zip,Geocodio Latitude,Geocodio.Longitude,Name,Address,City,State,Note\n'
                '00123,1.5,-2,"Oak, ""Old"" Jail"," 1 A ST\nREAR ",Xton,CA,x\n00124,,,Elm,,Yton,NV,\n1,north,2,Bad,,Z,CA,\n2,3,4,Short\n')
    good, bad = read_csv(spark, path, "locations")
    assert sorted(map(tuple, good.collect())) == [
        ("Elm", None, "Yton", "NV", "00124", None, None), ('Oak, "Old" Jail', " 1 A ST\nREAR ", "Xton", "CA", "00123", 1.5, -2.0)]
    assert sorted(r.record for r in bad.collect()) == ["1,north,2,Bad,,Z,CA,", "2,3,4,Short"]


def test_each_index_builds_on_the_one_before(spark, data_root, scratch):
    rows = chain_index_runs(spark, f"{data_root}/sf0.001", scratch).collect()
    runs = {}
    for r in rows:
        runs.setdefault(r.as_of, {})[r.detloc] = r
    assert len(runs) > 1
    before = None
    for _, run in sorted(runs.items()):
        assert sorted(r.position for r in run.values()) == list(range(len(run)))
        if before:
            assert before.keys() <= run.keys()
            assert {c for c, r in run.items() if r.added} == run.keys() - before.keys()
        before = run
    assert {r.detloc for r in read_index(spark, scratch).collect()} == before.keys()
    assert chain_index_runs(spark, f"{data_root}/sf0.001", scratch).count() == 0  # nothing newer than the last run
