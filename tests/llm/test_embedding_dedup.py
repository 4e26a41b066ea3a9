import numpy as np

from joinwave.llm import queries, queries_sql
from joinwave.llm.embedding_dedup import (
    CollisionTest,
    count_collisions,
    embedding_components,
)
from tests.helpers import table
from tests.llm.corpus import assert_matches_sql, assert_rows, label_components


def test_job_matches_sql(spark, data_root):
    data_dir = data_root / "sf0.1"
    assert_matches_sql(
        queries.embedding_duplicates(spark, str(data_dir)),
        queries_sql.EMBEDDING_COMPONENTS,
        data_dir,
    )


def test_partitioned_similarity_join_matches_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=16)
    arc = [
        [np.cos(step * 0.15), np.sin(step * 0.15), *[0.0] * 14] for step in range(20)
    ]
    vectors = [
        *(centre + rng.normal(size=(70, 16)) * 0.13),
        *rng.normal(size=(70, 16)),
        *arc,
        *[centre] * 20,
    ]
    rows = [(500 - i, list(vector), 1) for i, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows += [(600 + i, vector, 2) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, list(centre), 2),
        (2, list(centre), None),
        (3, list(centre), None),
        (None, list(centre), 1),
        rows[5],
    ]
    rows += [
        (10, [1e200, 1e200], 2),
        (11, [1e-200, 1e-200], 2),
        (12, [1.0, 1.0, 0.0], 2),
        (10, [-1.0, 1.0], 2),
    ]

    def normalize(vector):
        values = np.array(vector or [0], float)
        if not np.isfinite(values).all() or not values.any():
            return None
        values /= np.abs(values).max()
        return values / np.linalg.norm(values)

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]
    labels = [row[2] for row in rows]

    def is_similar(i, j):
        comparable = (
            unit_vectors[i] is not None
            and unit_vectors[j] is not None
            and len(unit_vectors[i]) == len(unit_vectors[j])
        )
        return (
            comparable
            and labels[i] is not None
            and labels[i] == labels[j]
            and unit_vectors[i] @ unit_vectors[j] >= 0.98
        )

    expected = [
        (
            ids[i],
            sum(bool(is_similar(i, j)) for j in range(len(rows)) if j != i),
            component,
            component == ids[i],
        )
        for i, component in enumerate(label_components(ids, is_similar))
    ]
    embeddings = table(spark, "vec_id long, embedding array<double>, label int", rows)
    result = embedding_components(
        embeddings.selectExpr("*", "'extra' AS kept", "0 AS node", "0 AS x"),
        cell_rows=16,
    )
    assert_rows(result.select("vec_id", "n_links", "component_id", "kept"), expected)


def test_count_collisions_matches_brute_force():
    query_projections, point_projections = (
        np.random.default_rng(1).normal(size=(2, 9, 256)).round(1)
    )
    expected = (
        np.abs(query_projections[:, :, None] - point_projections[:, None, :]) <= 0.35
    ).sum(axis=0)
    assert (
        count_collisions(query_projections, point_projections, 0.35) == expected
    ).all()


def test_calibration_picks_highest_collision_threshold_meeting_target_recall():
    collision_test = CollisionTest.calibrated(
        threshold=0.98, recall=0.95, projections=32
    )
    collisions = (
        np.abs(np.random.default_rng(2).normal(0, 0.2, (50_000, 32)))
        <= collision_test.window
    ).sum(axis=1)
    assert (
        (collisions > collision_test.needed).mean()
        < 0.95
        <= (collisions >= collision_test.needed).mean()
    )
