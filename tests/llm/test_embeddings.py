"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendprint.llm import queries, queries_sql
from lendprint.llm.cliques import assign_clique, find_centers
from lendprint.llm.embeddings import _choose_block_dims, find_near_duplicate_vectors
from lendprint.llm.kernels.subspaces import NO_CLIQUE, Subspaces, iter_join_sides
from lendprint.session import MAX_GROUP_ROWS
from tests.llm.support import brute_force_components
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
    settings,
)


def make_clustered_vectors(seed, n_vectors, n_dims, noise):
    """Generate clustered vectors of varying norm, with many cosine similarities on either side of the threshold."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(8, n_dims))[rng.integers(0, 8, n_vectors)]
    deviations = (
        noise
        * rng.uniform(0.5, 1.5, (n_vectors, 1))
        * rng.normal(size=(n_vectors, n_dims))
    )
    return (centers + deviations) * rng.uniform(0.1, 9, (n_vectors, 1))


def similarity_adjacency_matrix(vectors, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(vectors), dtype=bool
    )


def make_embeddings_df(spark, ids, vectors, **extra_columns):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


@pytest.mark.parametrize(
    ("n_dims", "threshold", "block_dims", "depth", "noise"),
    [
        (64, 0.95, 8, 0, 0.23),
        (64, 0.95, 8, 4, 0.23),
        (20, 0.99, 4, 7, 0.1),
        (3, 0.9, 8, 9, 0.5),
        (1, 0.5, 2, 3, 1.0),
    ],
)
def test_every_link_belongs_to_exactly_one_cell(
    n_dims, threshold, block_dims, depth, noise
):
    vectors = make_clustered_vectors(depth, 400, n_dims, noise)
    subspaces = Subspaces(n_dims, threshold, block_dims, depth)
    n_links = np.zeros(len(vectors), np.int64)
    for block, points in enumerate(subspaces.blocks(vectors)):
        row_indices, cells = subspaces.cells_near(block, points)
        for cell in np.unique(cells).tolist():
            members = row_indices[cells == cell]
            join_sides = iter_join_sides(np.full(len(members), NO_CLIQUE), None)
            n_links[members] += subspaces.link_tile(
                cell, vectors[members], np.ones(len(members), np.int64), join_sides
            )[0]
    assert (
        n_links.any()
        and (
            n_links == similarity_adjacency_matrix(vectors, threshold).sum(axis=1)
        ).all()
    )


@pytest.mark.parametrize("part_rows", [40, 1000], ids=["split_cells", "whole_cells"])
def test_groups_match_brute_force_with_many_duplicates_and_large_clique(
    spark, part_rows
):
    vectors = make_clustered_vectors(7, 360, 16, 0.3)
    rng = np.random.default_rng(8)
    vectors[:30] = vectors[0]
    vectors[30:150] = vectors[0] * (
        1 + rng.normal(size=(120, 16)) * rng.uniform(0, 0.3, (120, 1))
    )
    vectors[150:200] = vectors[-1] * rng.normal(1, 0.01, (50, 16))
    df = make_embeddings_df(spark, range(len(vectors)), list(vectors))
    adjacency = similarity_adjacency_matrix(vectors, 0.95)
    clique_col = assign_clique(
        df["embedding"], find_centers(df.selectExpr("embedding AS vector")), 0.95
    )
    assert 120 < df.filter(clique_col != NO_CLIQUE).count() < 190

    groups = brute_force_components(range(len(vectors)), lambda a, b: adjacency[a, b])
    with settings(
        spark,
        {MAX_GROUP_ROWS: 25, "spark.sql.execution.arrow.maxRecordsPerBatch": part_rows},
    ):
        rows = collect_by_key(
            find_near_duplicate_vectors(df, part_rows=part_rows), "vec_id"
        )
    group_ids = list(groups.values())
    assert {vec_id: tuple(row.values())[1:] for vec_id, row in rows.items()} == {
        vec_id: (
            adjacency[vec_id].sum(),
            group_id,
            vec_id == group_id,
            group_ids.count(group_id),
        )
        for vec_id, group_id in groups.items()
    }


def test_handles_edge_case_vectors_null_or_duplicate_ids_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    expected_by_row = {
        (20, (1e200, 2e200)): (3, 20, True, 4),
        (21, (1e-200, 2e-200)): (3, 20, False, 4),
        (None, (1.0, 2.0)): (3, 20, False, 4),
        (22, (1.0, 2.0, 0.0)): (0, 22, True, 1),
        (22, (-1.0, -2.0)): (0, 22, True, 1),
        (None, (5.0,)): (0, None, True, 1),
    }
    input_rows = [*enumerate(invalid_vectors), *expected_by_row, (None, (1.0, 2.0))]
    df = make_embeddings_df(
        spark,
        *zip(*input_rows),
        n_links=["x"] * len(input_rows),
        vector=[1] * len(input_rows)
    )
    expected = [(n, 0, n, True, 1) for n in range(len(invalid_vectors))] + [
        (row[0], *expected_by_row[row]) for row in input_rows[12:]
    ]
    actual = [
        tuple(row.values()) for row in collect_rows(find_near_duplicate_vectors(df))
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_accepts_empty_input_and_rejects_invalid_block_dims(spark):
    assert (
        collect_rows(find_near_duplicate_vectors(make_embeddings_df(spark, [], [])))
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        find_near_duplicate_vectors(make_embeddings_df(spark, [], []), block_dims=6)


def test_embedding_groups_query_matches_reference_sql(spark, tmp_path):
    vectors = pa.array(
        [
            *make_clustered_vectors(9, 120, 64, 0.25).astype(np.float32),
            None,
            [0.0] * 64,
        ],
        pa.list_(pa.float32()),
    )
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors}),
        tmp_path / "embeddings.parquet",
    )
    expected = run_sql(tmp_path, queries_sql.EMBEDDING_GROUPS)
    assert 10 < sum(row["kept"] for row in expected) < 100
    assert_same_rows(
        collect_rows(queries.embedding_groups(spark, str(tmp_path))), expected
    )


def test_high_dimensional_vectors_use_larger_blocks_and_keep_links_near_threshold(
    spark,
):
    assert [_choose_block_dims(n_dims) for n_dims in (1, 64, 256, 768, 4096)] == [
        8,
        8,
        32,
        128,
        512,
    ]
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(60, 768)), 5, axis=0) + rng.normal(
        scale=0.23, size=(300, 768)
    )
    df = make_embeddings_df(spark, range(300), vectors.tolist())
    expected = similarity_adjacency_matrix(vectors, 0.95).sum(axis=1)
    rows = collect_by_key(find_near_duplicate_vectors(df, part_rows=200), "vec_id")
    assert [
        rows[n]["n_links"] for n in range(300)
    ] == expected.tolist() and 1 < expected.mean() < 3
