"""Test the command-line interface."""

from datetime import date

import pandas as pd
import pytest

from riskloom import cli


def test_lists_all_jobs_when_no_job_is_given(capsys):
    cli.main([])
    listing = capsys.readouterr().out
    assert "loan_features(workdir, as_of, max_window, prefix)" in listing
    assert "stream_top_300(" in listing and "read_" not in listing


def test_rejects_unknown_option(supplied, capsys):
    with pytest.raises(SystemExit):
        cli.main(["bill_preview", supplied, "rows=3"])
    assert "no option 'rows'" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_writes_job_result_to_output_path(supplied, tmp_path):
    cli.main(["bill_preview", supplied, "n=3", "--output", str(tmp_path / "out")])
    assert list(pd.read_parquet(tmp_path / "out").row_no) == [1, 2, 3]
