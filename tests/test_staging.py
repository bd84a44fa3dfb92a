"""Staging refuses to overwrite its input; malformed lines and the rest add up."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from loglens.operators import delivery
from loglens.plans import jobs
from loglens.sources import staging


def test_own_input_is_refused_however_it_is_written(spark, scratch, monkeypatch):
    folder = f"{scratch}/my tables"
    spark.range(5).write.parquet(f"{folder}/input")
    df = spark.read.parquet(f"{folder}/input")
    monkeypatch.chdir(folder)
    relative = os.path.relpath(f"{folder}/input", spark._jvm.java.lang.System.getProperty("user.dir"))
    for path in (f"{folder}/input", f"{folder}/other/../input", f"file://{folder}/input/", relative, folder):
        with pytest.raises(ValueError, match="also an input"):
            staging.stage_overwrite(df, path)
    assert df.count() == 5
    staging.stage_overwrite(df, f"{folder}/input2")
    assert spark.read.parquet(f"{folder}/input2").count() == 5


def test_quarantined_and_staged_lines_add_up(spark, scratch):
    lines = spark.read.parquet(f"{data_dir()}/sf0.01/log_lines.parquet")
    staged, quarantined = jobs.stage_well_formed(spark, lines, scratch)
    keys = lambda df: {tuple(r) for r in df.select(*delivery.LINE_KEY).collect()}
    assert keys(staged) | keys(quarantined) == keys(lines)
    assert staged.count() + quarantined.count() == len(keys(lines))
