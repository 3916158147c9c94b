"""Tests for the command-line interface."""

import pytest

from innledger.__main__ import main
from innledger.jobs import discover_jobs
from tests.support import read_table


@pytest.mark.usefixtures("spark")
def test_passes_cli_options_as_job_parameters(small, tmp_path):
    main(["top_customers", small, "--n", "5", "--save", str(tmp_path / "top.parquet")])
    assert len(read_table(tmp_path, "top")) == 5


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
