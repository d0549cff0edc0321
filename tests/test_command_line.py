import pytest

from playledger.__main__ import main
from playledger.jobs import JOBS


def test_list_shows_all_jobs_and_describe_shows_options(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(["describe", "top_tracks_load"])
    assert "reentry=drop" in capsys.readouterr().out


def test_run_applies_options_and_writes_output(spark, small_sample, tmp_path):
    output = str(tmp_path / "page")
    options = ["time_range=short_term", "limit=2", "--output", output]
    main(["run", "top_list_page", small_sample, *options])
    output_df = spark.read.parquet(output).select("time_range", "rank").distinct()
    assert sorted(output_df.collect()) == [("short_term", 1), ("short_term", 2)]


def test_run_rejects_unknown_option(small_sample, capsys):
    with pytest.raises(SystemExit):
        main(["run", "top_50_report", small_sample, "colour=red"])
    assert "no option colour" in capsys.readouterr().err
