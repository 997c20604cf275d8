"""Delimited-file parsing: quote-aware fields, delimiter choice, header check, drift, numbering."""

import csv
import io

from pyspark.sql import functions as F

from tollgate.plans import files
from tollgate.sources import landed

LINES = [
    'a,b,c',
    '1,"x, y",3',
    '"he said ""hi""",2,',
    ',,',
    '"",a,"b"',
    'one field',
    'a,b"c,d',
    'a"b,"c"d"e,f"',
    '"open, to the end',
    '"twice"",",x',
]


def test_split_fields_matches_csv_module(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    got = [list(r.f) for r in df.select(landed.split_fields(F.col("line"), F.lit(",")).alias("f")).collect()]
    want = [next(csv.reader(io.StringIO(line))) for line in LINES]
    assert got == want


def test_line_of_many_quoted_fields(spark):
    df = spark.range(1).select(F.array_join(F.array_repeat(F.lit('"a,b"'), 20_000), ",").alias("line"))
    fields = df.select(landed.split_fields(F.col("line"), F.lit(",")).alias("f")).first().f
    assert fields == ["a,b"] * 20_000


def test_split_fields_pipe_and_tab(spark):
    df = spark.createDataFrame([("a|b||c", "|"), ("a\tb", "\t"), ('x;"y;z"', ";")], "line string, d string")
    got = [list(r.f) for r in df.select(landed.split_fields(F.col("line"), F.col("d")).alias("f")).collect()]
    assert got == [["a", "b", "", "c"], ["a", "b"], ["x", "y;z"]]


def _files(spark, files):
    lf = spark.createDataFrame(
        [(fid, 1, "t", fmt) for fid, fmt, _ in files], "file_id string, source_id bigint, table_name string, file_format string"
    )
    fl = spark.createDataFrame(
        [(fid, i + 1, line) for fid, _, lines in files for i, line in enumerate(lines)], "file_id string, line_no bigint, line string"
    )
    return lf, fl


def test_delimiter_detection(spark):
    files = [
        ("comma", "CSV", ["a,b,c", "1,2,3", "4,5,6"]),
        ("semi", "TXT", ["a;b", "1;2", "3;4"]),
        ("pipe_over_comma", "TXT", ["a|b,c", "1|2,3", "1|2", "4|5"]),  # comma fails the 90 % agreement
        ("none", "TXT", ["abc", "def"]),
        ("quoted", "CSV", ['a;b', '"1;x";2', "3;4"]),
        ("json", "JSON", ['{"a": 1}']),
        ("long_line", "TXT", ["a;" * 40_000, "1;2"]),
    ]
    # a header may have one column more or less than its rows
    kinds = {"h_comma": ",", "h_tab": "\t", "h_semi": ";", "h_pipe": "|"}
    files += [(name + more, "TXT", [head.replace(",", d), *["1,2".replace(",", d)] * 19]) for name, d in kinds.items() for more, head in (("+", "a,b,c"), ("-", "a"))]
    lf, fl = _files(spark, files)
    got = {r.file_id: r.delimiter for r in landed.detect_delimiters(lf, fl).collect()}
    assert got == {"comma": ",", "semi": ";", "pipe_over_comma": "|", "none": ",", "quoted": ";", "long_line": ",", **{name + more: d for name, d in kinds.items() for more in "+-"}}


def test_header_check_messages_and_drift(spark):
    files = [
        ("ok", "CSV", [" a , b ,c", "1,2,3"]),
        ("count", "CSV", ["a,b", "1,2"]),
        ("names", "CSV", ["a,B,x", "1,2,3"]),
        ("empty", "CSV", []),
    ]
    lf, fl = _files(spark, files)
    reg = spark.createDataFrame(
        [(1, "t", n, i + 1, None) for i, n in enumerate(["a", "b", "c"])],
        "source_id bigint, table_name string, column_name string, column_order int, effective_to date",
    )
    checked = landed.check_headers(lf, fl, reg)
    got = {r.file_id: (r.header_ok, r.message) for r in checked.collect()}
    assert got == {
        "ok": (True, None),
        "count": (False, "check_1: column count mismatch: file has 2, registry expects 3"),
        "names": (False, "check_1: column name mismatch: [('B', 'b'), ('x', 'c')]"),
        "empty": (False, "empty file"),
    }
    drift = {(r.file_id, r.change_type, r.ordinal, r.expected, r.actual) for r in landed.schema_drift(checked).collect()}
    assert ("names", "RENAMED_COLUMN", 2, "b", "B") in drift
    assert ("names", "RENAMED_COLUMN", 3, "c", "x") in drift
    assert ("count", "REMOVED_COLUMN", 3, "c", None) in drift
    assert not any(d[0] == "ok" for d in drift)


def test_ragged_rows(spark):
    lf, fl = _files(spark, [("f", "CSV", ["a,b,c", "1,2", "1,2,3", "", "1,2,3,4", '"1,2",3,4'])])
    got = {(r.line_no, r.n_fields, r.kind) for r in landed.ragged(lf, fl).collect()}
    assert got == {(2, 2, "short"), (5, 4, "long")}


def test_number_within_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(landed, "NUMBER_BLOCK", 3)
    df = spark.createDataFrame([("a", i) for i in range(1, 11)] + [("b", i * 7) for i in range(1, 6)], "f string, n bigint")
    got = sorted((r.f, r.n, r.pos) for r in landed.number_within(df, "f", ["n"], "pos", "n").collect())
    want = sorted([("a", i, i) for i in range(1, 11)] + [("b", i * 7, i) for i in range(1, 6)])
    assert got == want


def test_json_and_xml_flatten(spark):
    lf = spark.createDataFrame(
        [("j", 1, "ledger_entries", "JSON"), ("x", 1, "ledger_entries", "XML")],
        "file_id string, source_id bigint, table_name string, file_format string",
    )
    fl = spark.createDataFrame(
        [
            ("j", 1, '{"entry_id": 7, "account": {"ref": "AC-1", "branch": "B2"}, "amount": "1.50", "tags": ["a", "b"]}'),
            ("j", 2, '{"entry_id": 8, "tags": []}'),
            ("j", 3, "not json"),
            ("j", 4, ""),
            ("x", 1, "<records>"),
            ("x", 2, "<entry><entry_id>9</entry_id><account><ref> AC-2 </ref></account><tag>t</tag><tag>u</tag></entry>"),
            ("x", 3, "<entry><entry_id>10</entry_id></entry>"),
            ("x", 4, "</records>"),
        ],
        "file_id string, line_no bigint, line string",
    )
    j = sorted((r.line_no, r.entry_id, r.account_ref, r.account_branch, r.amount, r.tag, r.parse_error) for r in landed.json_flatten(lf, fl).collect())
    assert j == [
        (1, "7", "AC-1", "B2", "1.50", "a", False),
        (1, "7", "AC-1", "B2", "1.50", "b", False),
        (2, "8", None, None, None, None, False),
        (3, None, None, None, None, None, True),
    ]
    x = sorted((r.record_no, r.entry_id, r.account_ref, r.tag) for r in landed.xml_flatten(lf, fl).collect())
    assert x == [(1, "9", " AC-2 ", "t"), (1, "9", " AC-2 ", "u"), (2, "10", None, None)]


def test_xml_records_over_several_lines(spark, monkeypatch):
    monkeypatch.setattr(landed, "NUMBER_BLOCK", 3)
    lf, fl = _files(
        spark,
        [
            (
                "x",
                "XML",
                [
                    "<records>",
                    "<entry><entry_id>1</entry_id></entry><entry>",
                    "  <entry_id>2</entry_id>",
                    "  <status>two",
                    "lines</status>",
                    "  <tag>t</tag>",
                    "</entry><entry><entry_id>3</entry_id></entry> <entry",
                    ' kind="k"><entry_id>4</entry_id></entry>',
                    "<entry><entry_id>5</entry_id></entry>",
                    "<entry><entry_id>never closed</entry_id>",
                    "</records>",
                ],
            ),
            ("y", "XML", ["<records><entry>", "<entry_id>6</entry_id></entry></records>"]),
        ],
    )
    got = sorted((r.file_id, r.record_no, r.entry_id, r.status, r.tag) for r in landed.xml_flatten(lf, fl).collect())
    assert got == [
        ("x", 1, "1", None, None),
        ("x", 2, "2", "two\nlines", "t"),
        ("x", 3, "3", None, None),
        ("x", 4, "4", None, None),
        ("x", 5, "5", None, None),
        ("y", 1, "6", None, None),
    ]


def test_drift_reads_the_headers_once(spark, sf0001):
    def windows(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Window [")

    assert windows(files.schema_drift(spark, sf0001)) == windows(files.checked_headers(spark, sf0001)) > 0
