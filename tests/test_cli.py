"""The command line builds the named outputs."""

from __future__ import annotations

import os
import tempfile

from patentlake.__main__ import main
from tests.conftest import data_dir


def test_build_command_writes_the_named_output(spark, capsys):
    out = tempfile.mkdtemp(prefix="cli-") + "/out"
    main(["build", "--sources", data_dir("sf0.001"), "--out", out, "--outputs", "patent_utility"])
    printed = capsys.readouterr().out.strip().split("\t")
    assert printed[0] == "patent_utility" and int(printed[1]) > 0
    assert os.path.exists(os.path.join(out, "patent_utility", "_SUCCESS"))


def test_query_command_writes_parquet(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/out"
    main(["query", "first_inventor_country_counts", "--sources", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
