"""Command line entry: the job list names every job."""

from __future__ import annotations

from dbpulse import jobs
from dbpulse.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(jobs.__all__)
