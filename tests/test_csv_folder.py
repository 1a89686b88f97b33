"""Ingest of a growing folder of CSV files. The files are made up for the tests."""

from __future__ import annotations

import os

from pointscope.streaming.csv_folder import ingest_csv_folder

NAMES = ["inbox%2Fa.csv", "inbox%2Fb.csv", "inbox%2Flarge.csv"]


def _land(folder, time, name, lines):
    path = os.path.join(folder, f"received_at=2026-03-{time} 00%3A00%3A00", f"file_name={name}")
    os.makedirs(path)
    with open(os.path.join(path, "lines.txt"), "w", newline="", encoding="utf-8") as f:
        f.writelines(f"{line}\n" for line in lines)


def test_files_are_read_once_with_their_line_numbers(spark, scratch):
    large = ["" if i % 7 == 0 else f"{i},{i / 4}" for i in range(1, 20_001)]
    results = []
    for number, split in enumerate(("6k", "1g")):  # the smaller one cuts the large file dozens of times
        folder, home = f"{scratch}/in{number}", f"{scratch}/home{number}"
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            _land(folder, "01", NAMES[0], ["1,2", "", "x,5\r", "1,2", "3"])
            _land(folder, "02", NAMES[2], large)
            assert ingest_csv_folder(spark, folder, home).where("file_name = 'inbox/a.csv'").count() == 4
            _land(folder, "03", NAMES[0], ["7,7"])  # a second delivery adds nothing
            _land(folder, "04", NAMES[1], ["", "8,9"])
            points = ingest_csv_folder(spark, folder, home)
            assert ingest_csv_folder(spark, folder, home).count() == points.count()
            results.append(sorted(map(tuple, points.collect()), key=str))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
    assert results[0] == results[1]
    rows = {(name, number): (x, y) for name, number, _, x, y in results[0]}
    assert len(rows) == len(results[0])
    assert {k: v for k, v in rows.items() if "large" not in k[0]} == {
        ("inbox/a.csv", 1): (1.0, 2.0), ("inbox/a.csv", 3): (None, None), ("inbox/a.csv", 4): (1.0, 2.0), ("inbox/a.csv", 5): (3.0, None), ("inbox/b.csv", 2): (8.0, 9.0),
    }
    assert {k[1]: v for k, v in rows.items() if "large" in k[0]} == {i: (float(i), i / 4) for i in range(1, 20_001) if i % 7}
