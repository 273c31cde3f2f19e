"""Tests for connected components, with and without graph contraction."""

import random

import pytest

from lendprint.operators.components import connected_components
from lendprint.session import MAX_GROUP_ROWS
from tests.support import collect_by_key, make_df, settings

EDGE_SCHEMA = {"node": "bigint", "other": "bigint"}


def get_component_roots(spark, edges):
    labels = collect_by_key(
        connected_components(make_df(spark, edges, EDGE_SCHEMA)), "node"
    )
    return {node: row["root"] for node, row in labels.items()}


@pytest.mark.parametrize("limit", [250_000, 12])
def test_labels_nodes_with_min_component_id_and_drops_intermediate_tables(
    spark, new_scratch_tables, limit
):
    chain = random.Random(5).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(450, 490)),
        (900, 901),
        (901, 900),
    ]
    random.Random(6).shuffle(edges)
    with settings(
        spark,
        {MAX_GROUP_ROWS: limit, "spark.sql.execution.arrow.maxRecordsPerBatch": 16},
    ):
        roots = get_component_roots(spark, edges)
    assert roots == {
        **dict.fromkeys(chain, -40),
        **dict.fromkeys([500, *range(450, 490)], 450),
        900: 900,
        901: 900,
    }
    assert new_scratch_tables() == ["components"]


def test_ignores_self_loops_and_null_endpoints(spark):
    assert get_component_roots(spark, [(1, 1), (2, None), (None, None)]) == {}
