"""Foreign-key graph operators against a breadth-first search over small random graphs."""

import random

from tollgate.operators.graph import component_labels, degrees


def bfs_components(nodes, edges):
    adj = {n: set() for n in nodes}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp, seen = {}, set()
    for n in sorted(nodes):
        if n in seen:
            continue
        stack, members = [n], []
        seen.add(n)
        while stack:
            x = stack.pop()
            members.append(x)
            for y in adj[x] - seen:
                seen.add(y)
                stack.append(y)
        for m in members:
            comp[m] = frozenset(members)
    return comp


def test_components_and_labels(spark):
    rnd = random.Random(5)
    nodes = [f"t{i:02d}" for i in range(30)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(18)]
    edges = [(a, b) for a, b in edges if a != b]
    n_df = spark.createDataFrame([("s", n) for n in nodes], "schema_name string, table_name string")
    e_df = spark.createDataFrame([("s", a, b) for a, b in edges], "schema_name string, child string, parent string")
    got = {r.table_name: (r.component_size, r.label) for r in component_labels(n_df, e_df).collect()}
    comp = bfs_components(nodes, edges)
    degree = {n: 0 for n in nodes}
    for a, b in edges:
        degree[a] += 1
        degree[b] += 1
    for n in nodes:
        members = comp[n]
        if len(members) == 1:
            assert got[n] == (1, "unlinked")
        else:
            lead = min(members, key=lambda m: (-degree[m], m))
            assert got[n] == (len(members), f"{lead} +{len(members) - 1}")


def test_degree_and_hubs(spark):
    edges = [("c", f"p{i}") for i in range(7)] + [("p0", "x")]
    nodes = sorted({x for e in edges for x in e} | {"alone"})
    n_df = spark.createDataFrame([("s", n) for n in nodes], "schema_name string, table_name string")
    e_df = spark.createDataFrame([("s", a, b) for a, b in edges], "schema_name string, child string, parent string")
    got = {r.table_name: r for r in degrees(n_df, e_df).collect()}
    assert got["c"].degree == 7 and got["c"].hub is True
    assert got["p0"].degree == 2 and got["p0"].hub is False
    assert list(got["c"].out_tables) == [f"p{i}" for i in range(7)]
    assert list(got["x"].in_tables) == ["p0"]
    assert got["alone"].degree == 0 and list(got["alone"].out_tables) == []
