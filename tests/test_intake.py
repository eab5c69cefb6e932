"""The audit of raw lines against its SQL statement and a hand-made set of lines."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same, duck
from weft.plans.intake import LINE_INTAKE_AUDIT_SQL, line_intake_audit_job
from weft.sources.tables import SCHEMAS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(line_intake_audit_job(spark, data_dir), duck(data_dir), LINE_INTAKE_AUDIT_SQL)


def test_small_lines(spark, scratch):
    # Deliberately malformed lines, made up for this test.
    rows = {
        "edge_lines": [(1, "e", "# note"), (2, "e", "1\t2"), (3, "e", "1"), (4, "e", "1 9223372036854775808"), (5, "e", "")],
        "pair_lines": [(1, "int", "p", "1"), (2, "int", "p", "1 x"), (3, "text", "p", "1"), (4, "text", "p", "1 x"), (5, "int", "p", " ")],
        "keyed_lines": [(1, "numbers", "k", "12\r\tv"), (2, "numbers", "k", "+5\tv"), (3, "numbers", "k", "v"), (4, "left", "k", "")],
    }
    for name, lines in rows.items():
        spark.createDataFrame(lines, SCHEMAS[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    out = os.path.join(scratch, "rejected")
    counts = {r.source: r[2:] for r in line_intake_audit_job(spark, scratch, out).collect()}
    assert counts == {"edge_lines": (5, 2, 1, 2), "pair_lines": (5, 1, 2, 2), "keyed_lines": (4, 0, 3, 1)}
    rejected = {(r.source, r.line_id) for r in spark.read.parquet(out).collect()}
    assert rejected == {("edge_lines", 3), ("edge_lines", 4), ("pair_lines", 2), ("pair_lines", 3), ("keyed_lines", 1)}
