"""Connected components against a search from every node, and of a star around one node."""

from __future__ import annotations

import random

import pytest

from partwise.operators import components


def roots(links):
    around = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            around.setdefault(a, set()).add(b)
            around.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(around):
        reached = [node] if node not in found else []
        for at in reached:
            if at not in found:
                found[at] = node
                reached += around[at]
    return found


@pytest.mark.parametrize("nodes, count", [(30, 25), (200, 150), (5, 0)])
def test_components_match_a_search(spark, nodes, count):
    random.seed(nodes)
    links = [(random.randrange(nodes), random.randrange(nodes)) for _ in range(count)] + [(1, None), (None, None), (2, 2)]
    got = components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r["node"]: r["root"] for r in got} == roots(links) and len(got) == len(roots(links))


def test_a_star_of_text_nodes_is_split_over_tasks(spark):
    """The plan leaves adaptive execution free to split the links of the node in the middle."""
    links = spark.range(5_000).selectExpr("concat('n', id) AS a", "'hub' AS b")
    got = components.connected_components(links)
    assert {tuple(r) for r in got.groupBy("root").count().collect()} == {("hub", 5_001)}
    plan = components._large_star(links)._jdf.queryExecution().executedPlan().toString()
    join = next(line for line in plan.splitlines() if "Join" in line)
    assert "_hash" in join and join.count("_node") == 2 and "[_hash" in join
