"""Connected components on shapes that are hard for label spreading."""

import random
from roundtable.operators.components import connected_components


def test_shuffled_chain_and_odd_edges(spark):
    order = list(range(500))
    random.Random(1).shuffle(order)
    edges = [*zip(order, order[1:]), (900, 901), (901, 900), (902, 902), (None, 903)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in order}, 900: 900, 901: 900}
