"""Round trips: tables written in the crawl's file formats read back to the same rows."""

import json
import os
import pathlib
import tempfile

import pytest

from marketlens.plans.dynamics import import_snapshots
from marketlens.sources.store import read_version, write_version


def test_versions_are_immutable(spark):
    root = tempfile.mkdtemp(prefix="versions-") + "/master"
    v1 = write_version(spark.createDataFrame([(1,)], "id int"), root)
    v2 = write_version(spark.createDataFrame([(1,), (2,)], "id int"), root)
    assert (v1, v2) == (1, 2)
    assert read_version(spark, root).count() == 2 and read_version(spark, root, 1).count() == 1


def test_saved_snapshot_files_become_daily_counts(spark):
    folder = tempfile.mkdtemp(prefix="monitor-")
    os.makedirs(f"{folder}/113")
    # Made-up monitor files; the last one has a name that the monitor never gives.
    saved = {
        "vacancy_spec_2022-08-01T09_00_00.csv": "date;id;specialization;vacancy_counts\n2022-08-01 09:00:00;1.110;a;5\n"
                                                "2022-08-01 18:00:00;1.110;a;7\n2022-08-01 18:00:00;1.110;a;\n2022-08-01 09:00:00;1.11;a;3\n",
        "resume_text_2022-08-01T09_00_00.csv": "date;resume_text;is_it;resume_counts\n2022-08-01 09:00:00;(a) OR (b);False;4\n"
                                               "2022-08-01 09:00:00;(a) OR (b);True;4\n",
        "vacancy_spec_copy.csv": "something else\n1\n",
    }
    for name, text in saved.items():
        with open(f"{folder}/113/{name}", "w") as fh:
            fh.write(text)
    got = sorted((r.kind, r.search, r.area_id, r.term, str(r.date), r.is_it, r.counts) for r in import_snapshots(spark, folder).collect())
    assert got == [
        ("resume", "text", 113, "(a) OR (b)", "2022-08-01", True, 4),
        ("vacancy", "specialization", 113, "1.11", "2022-08-01", None, 3),
        ("vacancy", "specialization", 113, "1.110", "2022-08-01", None, 7),
    ]
