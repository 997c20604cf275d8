"""First-match reject reasons and the typed production projection."""

from pyspark.sql import functions as F

from tollgate.operators.validate import classify, production_projection
from tollgate.spec import ColumnSpec, TableSpec

SPEC = TableSpec(
    "t",
    (
        ColumnSpec("code", "text", False, 1),
        ColumnSpec("qty", "nonneg_int", False, 2),
        ColumnSpec("day", "date", True, 3),
        ColumnSpec("note", "text", True, 4),
    ),
)


def rows(spark, data):
    return spark.createDataFrame(data, "id int, code string, qty string, day string, note string")


def test_first_match_order(spark):
    data = [
        (1, "a", "1", "2025-01-01", "ok"),
        (2, "", "x", "bad", "n" * 257),  # over_length wins over everything
        (3, " ", "", "bad", None),  # empty code before empty qty and before cast
        (4, "a", "", "bad", None),  # empty qty before cast of day
        (5, "a", "-1", "bad", None),  # cast of qty before cast of day (column order)
        (6, "a", "3", "2025-02-30", None),
        (7, "a", "3", " ", " "),  # blank nullable typed → good; blank text stays
        (8, "b" * 256, "0", None, None),  # exactly at the cap is fine
    ]
    got = {r.id: r.reason for r in classify(rows(spark, data), SPEC).collect()}
    assert got == {
        1: None,
        2: "over_length(>256)",
        3: "empty_required:code",
        4: "empty_required:qty",
        5: "cast:qty",
        6: "cast:day",
        7: None,
        8: None,
    }


def test_projection_types_and_metadata(spark):
    df = rows(spark, [(7, "a", " 3 ", " ", " ")]).withColumn("batch_id", F.lit("b1"))
    out = production_projection(df, SPEC)
    assert out.columns == ["code", "qty", "day", "note", "batch_id", "load_date", "load_timestamp", "source_system", "restated"]
    r = out.first()
    assert r.qty == 3 and r.day is None and r.note == " " and r.restated is False
