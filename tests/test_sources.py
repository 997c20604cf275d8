"""Source readers: preview and peek, delimited files with ragged rows, file registration, flattening,
log filters, schema enforcement and stored filter documents."""

import datetime as dt
import os
import tempfile

import pytest
from tollgate.sources.extract import flatten, peek, preview, read_delimited, register_files


def test_peek_renders_text(spark):
    df = spark.createDataFrame([(1, True, None, dt.date(2025, 1, 2))], "a int, b boolean, c string, d date")
    assert preview(df, 5).count() == 1
    assert tuple(peek(df, 5).first()) == ("1", "true", "", "2025-01-02")


def test_read_delimited_ragged_and_quoted(spark):
    d = tempfile.mkdtemp(prefix="tollgate-files-")
    with open(os.path.join(d, "f.csv"), "w") as fh:
        fh.write('a,b,c\n1,"x, y",3\n4,5\n6,7,8,9\n,,\n')
    rows = read_delimited(spark, os.path.join(d, "f.csv"), ["a", "b", "c"]).collect()
    got = [(r.a, r.b, r.c) for r in rows]
    assert got[:3] == [("1", "x, y", "3"), ("4", "5", None), ("6", "7", "8")]
    assert rows[1]._corrupt is not None and rows[2]._corrupt is not None
    files = register_files(spark, os.path.join(d, "*.csv")).collect()
    assert [(f.file_id, f.file_format, f.processing_status) for f in files] == [("f", "CSV", "PENDING")]


def test_flatten_nested(spark):
    df = spark.createDataFrame(
        [(1, ("r1", ("b1",)), ["t1", "t2"]), (2, None, [])],
        "id int, account struct<ref: string, branch: struct<code: string>>, tags array<string>",
    )
    out = flatten(df)
    assert out.columns == ["id", "account_ref", "account_branch_code", "tags"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "r1", "b1", "t1"), (1, "r1", "b1", "t2"), (2, None, None, None)]
