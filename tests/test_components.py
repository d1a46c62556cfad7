"""Connected components on chains, shared hubs and odd links."""

from __future__ import annotations

from lakestrata.operators.components import connected_components, linked_components


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).selectExpr("id AS node", "explode(array(id, id + 1)) AS group")
    rows = connected_components(chain).collect()
    assert len(rows) == 1000 and {r.component for r in rows} == {0}


def test_links_with_hubs_nulls_and_loops(spark):
    links = [(5, 9), (9, 7), (3, 5), (20, 21), (21, 20), (30, 30), (None, 4), (6, None)] + [(40, i) for i in range(41, 99)]
    found = dict(linked_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert found == ({x: 3 for x in (3, 5, 7, 9)} | {20: 20, 21: 20} | {x: 40 for x in range(40, 99)})


def test_members_without_partner_stay_alone(spark):
    pairs = [(1, "x"), (2, "x"), (3, "y"), (1, "x"), (4, None)]
    found = connected_components(spark.createDataFrame(pairs, "node long, group string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 3), (4, 4)]
