"""Connected components on chains, stars and odd links."""

from pitchframe.operators.components import connected_components


def components(spark, links, schema="a long, b long"):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(links, schema)).collect()}


def test_long_chain_and_star(spark):
    chain = [(i * 37 % 1009, (i + 1) * 37 % 1009) for i in range(1, 1000)]
    star = [(5000, i) for i in range(4000, 4400)]
    found = components(spark, chain + star)
    assert {found[i] for link in chain for i in link} == {min(min(c) for c in chain)}
    assert {found[i] for link in star for i in link} == {4000}


def test_odd_links(spark):
    assert components(spark, [("b", "a"), ("a", "b"), ("c", "c"), (None, "d"), ("x", "y")],
                      "a string, b string") == {"a": "a", "b": "a", "x": "x", "y": "x"}
    assert components(spark, []) == {}
