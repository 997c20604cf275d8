"""Operators over a table-relationship graph given as an edge DataFrame.

Nodes are (group, name) pairs — for a database catalog, (schema, table) — and edges are
(group, child, parent) rows. Degree counts every edge touching a node; connected components are
found by iterative minimum-label propagation, each round one join and one grouped minimum, until
no label changes (rounds ≈ the graph's diameter). Every round writes its labels to the shared work
folder, so plans stay the same size however many rounds it takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.session import stored

# A table is a hub when its degree reaches max(HUB_FLOOR, HUB_SHARE × largest degree) and exceeds 1.
HUB_FLOOR = 6
HUB_SHARE = 0.6


def degrees(nodes: DataFrame, edges: DataFrame, group: str = "schema_name") -> DataFrame:
    """Per node: degree, sorted distinct out- and in-neighbours, and the hub flag."""
    ends = edges.select(group, F.col("child").alias("node")).unionAll(edges.select(group, F.col("parent").alias("node")))
    deg = ends.groupBy(group, "node").agg(F.count(F.lit(1)).alias("degree"))
    outs = edges.groupBy(group, F.col("child").alias("node")).agg(F.array_sort(F.collect_set("parent")).alias("out_tables"))
    ins = edges.groupBy(group, F.col("parent").alias("node")).agg(F.array_sort(F.collect_set("child")).alias("in_tables"))
    empty = F.array().cast("array<string>")
    j = (
        nodes.select(group, F.col("table_name").alias("node"))
        .join(deg, [group, "node"], "left")
        .join(outs, [group, "node"], "left")
        .join(ins, [group, "node"], "left")
        .select(
            group,
            F.col("node").alias("table_name"),
            F.coalesce("degree", F.lit(0)).cast("int").alias("degree"),
            F.coalesce("out_tables", empty).alias("out_tables"),
            F.coalesce("in_tables", empty).alias("in_tables"),
        )
    )
    top = j.groupBy(group).agg(F.max("degree").alias("_top"))
    cut = F.greatest(F.lit(HUB_FLOOR), F.round(F.lit(HUB_SHARE) * F.col("_top")).cast("int"))
    return j.join(top, group, "left").withColumn(
        "hub", (F.col("degree") >= cut) & (F.col("degree") > 1)
    ).drop("_top")


def components(nodes: DataFrame, edges: DataFrame, group: str = "schema_name") -> DataFrame:
    """Per node, the component id (smallest member name reachable over undirected edges)."""
    und = stored(
        edges.select(group, F.col("child").alias("a"), F.col("parent").alias("b"))
        .unionAll(edges.select(group, F.col("parent").alias("a"), F.col("child").alias("b")))
        .distinct()
    )
    start = nodes.select(group, F.col("table_name").alias("a"), F.col("table_name").alias("comp"))
    labels = stored(start.withColumn("old", F.lit(None).cast("string")))
    while not labels.where(~F.col("comp").eqNullSafe(F.col("old"))).isEmpty():
        now = labels.select(group, "a", "comp", F.col("comp").alias("old"))
        pushed = und.join(now, [group, "a"]).select(group, F.col("b").alias("a"), "comp", F.lit(None).cast("string").alias("old"))
        labels = stored(now.unionAll(pushed).groupBy(group, "a").agg(F.min("comp").alias("comp"), F.max("old").alias("old")))
    return labels.select(group, F.col("a").alias("table_name"), "comp")


def component_labels(nodes: DataFrame, edges: DataFrame, group: str = "schema_name") -> DataFrame:
    """Per node: component size and label (highest-degree member + ' +' + others; 'unlinked' alone)."""
    comp = components(nodes, edges, group)
    deg = degrees(nodes, edges, group).select(group, "table_name", "degree")
    j = comp.join(deg, [group, "table_name"])
    per = j.groupBy(group, "comp").agg(
        F.count(F.lit(1)).alias("component_size"),
        F.min_by("table_name", F.struct((-F.col("degree")).alias("d"), F.col("table_name").alias("n"))).alias("lead"),
    )
    out = j.join(per, [group, "comp"])
    return out.select(
        group,
        "table_name",
        F.col("component_size").cast("bigint").alias("component_size"),
        F.when(F.col("component_size") > 1, F.concat(F.col("lead"), F.lit(" +"), (F.col("component_size") - 1).cast("string")))
        .otherwise(F.lit("unlinked"))
        .alias("label"),
    )
