"""The command line answers the three requests and loads a dump folder."""

import os

from ringback.__main__ import main
from ringback.operators import changedir
from ringback.sources import tables


def test_count_request(spark, data_dir, capsys):
    base = os.path.join(data_dir, "sf0.001")
    assert main(["report", "count", "1800", "--tables", base]) == 0
    want = changedir.changedir_count(tables.call_records(spark, base)).first()["flagged"]
    assert capsys.readouterr().out.strip().splitlines()[-1] == str(want)


def test_rejects_non_whole_threshold(capsys):
    assert main(["report", "count", "1.5", "--tables", "/nowhere"]) == 2
    assert "whole number" in capsys.readouterr().err


def test_export_and_load(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "changedir")
    assert main(["report", "changedir", "1800", "--tables", base, "--out", out]) == 0
    lines = spark.read.text(out).count()
    assert lines == changedir.changedir_count(tables.call_records(spark, base)).first()["flagged"]

    dumps_dir = tmp_path / "dumps"
    dumps_dir.mkdir()
    # A made-up dump file with one good line.
    (dumps_dir / "a.txt").write_text("1700000000.000000000,79160000001,79260000002,2,2,17\n")
    store = str(tmp_path / "store")
    assert main(["load", "--dumps", str(dumps_dir), "--store", store]) == 0
    assert main(["report", "count", "60", "--store", store]) == 0
