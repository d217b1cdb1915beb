import random

from ringback.operators.components import connected_components


def components(edges):
    label = {}
    for a, b in edges:
        label.setdefault(a, a), label.setdefault(b, b)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_long_chain_in_the_worst_order(spark):
    order = [x for i in range(100) for x in (i, 199 - i)]
    got = connected_components(spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")).collect()
    assert len(got) == 200 and {r.label for r in got} == {0}


def test_random_graphs_stars_and_odd_edges(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)] + [(999, i) for i in range(400, 500)] + [(7, 7), (600, 600)]
    table = spark.createDataFrame(edges + edges[:9] + [(None, 1), (5, None)], "a long, b long")
    assert {r.node: r.label for r in connected_components(table).collect()} == components(edges)
    assert connected_components(table.limit(0)).count() == 0
