import random

from rsvpflow.operators.components import connected_components


def test_chain_cycle_and_star(spark):
    names = list(range(1000, 1400))
    random.Random(1).shuffle(names)
    links = list(zip(names, names[1:], strict=False)) + [(1, 2), (2, 3), (3, 1), (7, 7), (None, 5)]
    links += [(50, i) for i in range(51, 90)] + [(2, 1)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {n: 1000 for n in names} | {1: 1, 2: 1, 3: 1} | {i: 50 for i in range(50, 90)}
    assert got == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
