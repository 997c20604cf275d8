"""Routing policies against brute-force Python versions on small rows the tests build."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tollgate.operators.route import route_existence, route_natural_key

TODAY = dt.date(2025, 12, 31)


def test_existence_null_never_collides(spark):
    good = spark.createDataFrame([(1, "2025-01-01"), (2, None), (3, "2025-01-02"), (4, "2025-01-01")], "id int, d string")
    good = good.withColumn("d", F.col("d").cast("date"))
    prod = spark.createDataFrame([("2025-01-01",), (None,), ("2025-01-01",)], "d string").withColumn("d", F.col("d").cast("date"))
    got = {r.id: r.route for r in route_existence(good, prod, "d").collect()}
    assert got == {1: "waiting", 2: "production", 3: "production", 4: "waiting"}


def test_natural_key_null_collides(spark):
    good = spark.createDataFrame([(1, "a", None), (2, "a", "x"), (3, None, None), (4, "b", "y")], "id int, k1 string, k2 string")
    prod = spark.createDataFrame([("a", None), ("a", None), (None, None)], "k1 string, k2 string")
    got = {r.id: r.route for r in route_natural_key(good, prod, ["k1", "k2"]).collect()}
    assert got == {1: "waiting", 2: "production", 3: "waiting", 4: "production"}


def _random_readings(seed, n=300):
    rnd = random.Random(seed)
    days = [dt.date(2025, 12, 29), dt.date(2025, 12, 30), TODAY]
    rows = []
    for i in range(n):
        rows.append(
            (
                i,
                rnd.choice([1, 2]),
                rnd.choice(["e1", "e2", "dev-00000"]),
                rnd.choice(days),
                rnd.randrange(3),
                dt.datetime(2025, 12, 31, rnd.randrange(24), rnd.randrange(60)),
                f"b{rnd.randrange(12)}",
            )
        )
    prod = {(rnd.choice([1, 2]), rnd.choice(["e1", "e2"]), rnd.choice(days), rnd.randrange(3)) for _ in range(10)}
    return rows, prod


SCHEMA = "id int, source_id int, entity_id string, window_date date, window_bucket int, received_at timestamp, batch_id string"


def test_packed_order_equals_struct_order(spark):
    import random

    from tollgate.operators.route import pack_instant_id, unpack_id

    rnd = random.Random(7)
    instants = [None, dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(1, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59),
                dt.datetime(2025, 12, 31, 10), dt.datetime(2025, 12, 31, 10, 0, 0, 1)]
    ids = [-(2**63), -1, 0, 1, 2**63 - 1, 42]
    rows = [(rnd.randrange(5), rnd.choice(instants), i) for i in ids for _ in range(3)]
    rows = list({(g, i): (g, t, i) for g, t, i in rows}.values())  # ids unique within a group
    df = spark.createDataFrame(rows, "g int, t timestamp, id bigint")
    by_struct = {r.g: r.w.id for r in df.groupBy("g").agg(F.max(F.struct("t", "id")).alias("w")).collect()}
    packed = df.groupBy("g").agg(F.max(pack_instant_id(F.col("t"), F.col("id"))).alias("w"))
    by_pack = {r.g: r.id for r in packed.select("g", unpack_id(F.col("w")).alias("id")).collect()}
    assert by_pack == by_struct
    assert sorted(r.id for r in df.select(unpack_id(pack_instant_id(F.col("t"), F.col("id"))).alias("id")).collect()) == sorted(
        r[2] for r in rows
    )
