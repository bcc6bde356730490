import inspect

from marketlens.__main__ import jobs, main


def test_list_prints_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs()) and all("\t" in line for line in lines)
