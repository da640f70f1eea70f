"""Reading users' own files. All files are made up for the tests."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from neurospan.sources import files


def _save(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, newline="")
    return str(path)


def test_number_files(spark, tmp_path):
    path = _save(tmp_path / "TR 1+2%.csv", "# a comment, with commas\n1,0.5,-1e-3,7\n\n 2 , ,NaN,inf\n#3,1,1,1\n4,x,-Infinity\n")
    rows = {r["number"]: r for r in files.read_number_files(spark, path, 2, 1).collect()}
    assert set(rows) == {1, 2, 4} and {r["source"] for r in rows.values()} == {"TR 1+2%.csv"}
    assert (rows[1]["features"], rows[1]["target"]) == ([0.5, -0.001], [7.0])
    assert rows[2]["features"][0] is None and math.isnan(rows[2]["features"][1]) and rows[2]["target"] == [math.inf]
    assert rows[4]["features"] == [None, -math.inf] and rows[4]["target"] == [None]
    blind = files.read_number_files(spark, _save(tmp_path / "TS.csv", "1,2.0\n"), 1).first()
    assert blind["features"] == [2.0] and blind["target"] is None


def test_sources_named_by_folders_stay_as_given(spark, tmp_path):
    names = ["007", "a/b=c%20", " ü ", "", "1e3", "A", "a"]
    rows = spark.createDataFrame([(n, f"{i},{i}.5") for i, n in enumerate(names)], "source string, line string")
    rows.write.partitionBy("source").text(str(tmp_path / "labelled"))
    found = files.read_number_files(spark, str(tmp_path / "labelled"), 1).collect()
    assert sorted((r["number"], r["source"]) for r in found) == list(enumerate(names))


def test_classification_files(spark, tmp_path):
    folder = tmp_path / "all" / "concept"
    _save(folder / "one.train", "# made up\n 1 1 2 1 3 4 2 data_5\r\n\n 0\t3 3  2 3 4 1 data_12 \n 1 9 1 1 1 1 1 data_6\n")
    found = files.read_data_files(spark, str(tmp_path / "all")).orderBy("number").collect()
    assert [tuple(r) for r in found] == [
        ("concept", "one.train", 5, [1.0, 2.0, 1.0, 3.0, 4.0, 2.0], [1.0]),
        ("concept", "one.train", 12, [3.0, 3.0, 2.0, 3.0, 4.0, 1.0], [0.0]),
    ]
    assert files.read_data_files(spark, str(tmp_path)).count() == 0


def test_lines_keep_their_numbers_in_files_read_in_pieces(spark, tmp_path):
    texts = {f"{name}.txt": [f"{name} {i}" if i % 9 else "" for i in range(1, n)] for name, n in (("a", 900), ("b", 3), ("c", 400))}
    for name, lines in texts.items():
        _save(tmp_path / name, "\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = files.read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["log_file"], r["line_no"], r["text"]) for r in found) == sorted(
        (name, i, text) for name, lines in texts.items() for i, text in enumerate(lines, 1))


def test_log_files(spark, tmp_path):
    _save(tmp_path / "trial" / "t.txt", "\nseed: 4\ttraining_error: 0.5\tvalidation_error: nan\ttest_error: 0.7\n"
          "network: [5, 3]\tactivation_function: ['Tanh', 'Id']\tparams: [0.1, 0.0, 0.5]\n\n\nseed: 5\ttraining_error: 1\tvalidation_error: 2\ttest_error: 3")
    _save(tmp_path / "search" / "search_000_20.txt", "comb | ...\n|\t3\t|\t[0.1, 0.0, 0.5]\t|\t0.8\t|\t6\t|\t[5, 3]\t|\t['Tanh', 'Id']\t|\n")
    found = files.read_log_files(spark, str(tmp_path)).orderBy(F.desc("kind"), "line").collect()
    net = ([5, 3], ["Tanh", "Id"], 0.1, 0.0, 0.5)
    assert [tuple(r) for r in found] == [
        ("trial", "t.txt", 2, 4, None, None, *net, 0.5, None, 0.7),
        ("trial", "t.txt", 6, 5, None, None, None, None, None, None, None, 1.0, 2.0, 3.0),
        ("search", "search_000_20.txt", 2, 6, "20", 3, *net, None, 0.8, None),
    ]
