"""Session helpers: the size-checked broadcast of small fact tables and the spread of few-split scans."""

import pandas as pd
import pytest

from tollgate import session
from tollgate.session import broadcast_bounded, spread

AUTO = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.fixture
def no_auto_broadcast(spark):
    """Only an explicit mark may broadcast a side while a test runs."""
    old = {k: spark.conf.get(k, None) for k in AUTO}
    for k in AUTO:
        spark.conf.set(k, "-1")
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _sides(spark):
    facts = spark.createDataFrame([("f1", ","), ("f2", "|")], "file_id string, delimiter string")
    bound = spark.createDataFrame([("f1",), ("f2",), ("f3",)], "file_id string")
    lines = spark.range(1000).selectExpr("concat('f', cast(id % 3 as string)) as file_id")
    return facts, bound, lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_bounded_marks_small_facts(no_auto_broadcast):
    facts, bound, lines = _sides(no_auto_broadcast)
    joined = lines.join(broadcast_bounded(facts, bound), "file_id")
    assert joined.count() == 666
    assert "BroadcastHashJoin" in _plan(joined)


def test_broadcast_bounded_leaves_large_facts_to_a_shuffle(no_auto_broadcast, monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_MAX_ROWS", 2)
    facts, bound, lines = _sides(no_auto_broadcast)
    joined = lines.join(broadcast_bounded(facts, bound), "file_id")
    assert joined.count() == 666
    assert "BroadcastHashJoin" not in _plan(joined)


def test_spread_keeps_many_splits_and_spreads_few(spark):
    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(many) is many
    few = spark.range(0, 1000, numPartitions=1)
    assert spread(few, "id").rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread(few, "id").collect()) == list(range(1000))


def test_workers_get_long_texts_in_bounded_batches(spark):
    def measured(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [int(batch["text"].str.len().sum())]})

    old = spark.conf.get(session.BATCH_LIMIT, None)
    try:
        spark.conf.unset(session.BATCH_LIMIT)
        session.bound_batches(spark)
        texts = spark.range(0, 1500, 1, 1).selectExpr("repeat('x', 10000) as text")
        sizes = [r.n for r in texts.mapInPandas(measured, "n long").collect()]
        assert sum(sizes) == 15_000_000 and max(sizes) <= session.BATCH_BYTES + 10_000
        spark.conf.set(session.BATCH_LIMIT, "1m")
        session.bound_batches(spark)
        assert spark.conf.get(session.BATCH_LIMIT) == "1m"
    finally:
        if old is None:
            spark.conf.unset(session.BATCH_LIMIT)
        else:
            spark.conf.set(session.BATCH_LIMIT, old)
