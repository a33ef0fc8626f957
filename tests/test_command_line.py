"""Test running jobs by name from the command line."""

import pytest

from tillguard import __main__ as command_line


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    listed_jobs = {
        line.split()[0]
        for line in capsys.readouterr().out.split("jobs:")[1].strip().splitlines()
    }
    assert listed_jobs == set(command_line.jobs())


def test_job_writes_tables_and_result(spark, sample_dir, store, capsys, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["ingest_training_csv", sample_dir, "--output-dir", store.folder])
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert result_df.count() == store.log("accepted").count() > 0
