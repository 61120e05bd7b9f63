"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

from dbatlas.__main__ import job_names, main


def test_every_job_is_offered():
    names = job_names()
    assert "table_summary" in names and "full_documentation_run" in names and "_cat" not in names


def test_job_result_written_as_parquet(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "synonyms")
    main(["synonym_list", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 28
