"""The command-line job prints the report it wrote."""

from __future__ import annotations

import json
import os

from conftest import data_dir
from loglens.__main__ import main
from loglens.sources import report_json


def test_cli_runs_the_job(spark, scratch, capsys):
    run = os.path.join(scratch, "run")
    main(["lines", "--input", f"{data_dir()}/sf0.001/log_lines.parquet", "--run", run])
    printed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    written = report_json.read_report_json(spark, f"{run}/report").first()
    assert printed["distinct_clients"] == written.distinct_clients
    assert printed["top_clients"][0]["client_ip"] == written.top_clients[0].client_ip
    assert os.path.isdir(f"{run}/staged")


def test_cli_stages_by_date(spark, scratch, capsys):
    run = os.path.join(scratch, "run")
    main(["fields", "--input", f"{data_dir()}/sf0.001/log_fields.parquet", "--run", run, "--partition-by", "request_date"])
    capsys.readouterr()
    assert any(name.startswith("request_date=") for name in os.listdir(f"{run}/staged"))
