"""Tests for nearest-neighbour search (checked against brute force) and SMOTE oversampling."""

import numpy as np
import pyarrow as pa
import pytest

from ordersentry import Settings
from ordersentry.columns import QUANTITATIVE_FEATURES, TARGET
from ordersentry.kernels.distances import Cells, with_candidate_cells, assign_cells
from ordersentry.modeling import queries, smote
from ordersentry.modeling.inputs import ModelInputs
from ordersentry.operators import neighbours
from ordersentry.operators.sampling import count_classes
from ordersentry.sources.storage import create_local_dataframe, materialize
from tests.support import assert_same_rows, get_sample_dir


def compute_pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(600, 6)) * rng.lognormal(size=(600, 1))
    return np.vstack(
        [points, np.tile(points[0], (300, 1)), points[1:3], np.full((1, 6), 1e4)]
    )


def search(spark, vectors: np.ndarray, missed: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's distances to its five retrieved and five true nearest neighbours."""
    points_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    rows = sorted(
        neighbours.find_nearest_neighbours(materialize(points_df), 5, missed).collect()
    )
    assert all(len(set(row.neighbours)) == 5 for row in rows)
    distances = compute_pairwise_distances(vectors)
    actual = np.take_along_axis(
        distances, np.array([row.neighbours for row in rows]), axis=1
    )
    return actual, np.sort(distances)[:, :5]


@pytest.fixture
def many_cells(monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 40)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)


def test_single_cell_search_is_exact(spark, vectors):
    np.testing.assert_allclose(*search(spark, vectors, missed=0.5), atol=1e-9)


def test_multi_cell_search_is_exact_with_zero_miss_rate(spark, vectors, many_cells):
    np.testing.assert_allclose(*search(spark, vectors, missed=0.0), atol=1e-9)


def test_query_subset_is_searched_against_all_points(spark, vectors, many_cells):
    points_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    query_ids_df = spark.range(3, len(vectors), 50)
    rows = sorted(
        neighbours.find_nearest_neighbours(
            materialize(points_df), 5, asking=query_ids_df
        ).collect()
    )
    assert [row.id for row in rows] == list(range(3, len(vectors), 50))
    distances = compute_pairwise_distances(vectors)[3::50]
    actual = np.take_along_axis(
        distances, np.array([row.neighbours for row in rows]), axis=1
    )
    np.testing.assert_allclose(actual, np.sort(distances)[:, :5], atol=1e-9)


def test_candidate_cells_are_limited_to_search_radius():
    cells = Cells.around(np.c_[[0.0, 10, 100]], np.c_[[-2.0, 2, 8, 12]])
    points = pa.record_batch({"vector": [[4.0]] * 4, "radius": [0, 0.5, 2, np.inf]})
    (batch,) = with_candidate_cells(assign_cells([points], cells), cells, reach=1.0)
    assert batch["cell"].to_pylist() == [1] * 4
    assert batch["cells"].to_pylist() == [[], [], [2], [0, 2, 3, 4]]


def test_approx_search_has_bounded_miss_rate_and_distance_error(
    spark, vectors, many_cells
):
    actual, exact = search(spark, vectors, smote.NEIGHBOUR_MISS_RATE)
    assert (actual > exact[:, -1:] + 1e-9).mean() < 0.05
    assert (actual <= 2 * exact[:, -1:] + 1e-9).all()


@pytest.mark.parametrize(
    ("normal", "problems", "wanted"),
    [(1000, 50, 100), (1006, 6, 144), (1000, 5, 0), (100, 15, 0)],
)
def test_synthetic_row_count(normal, problems, wanted):
    assert smote.get_synthetic_count({0: normal, 1: problems}) == wanted


def test_synthetic_samples_are_independent_of_row_order(spark, vectors):
    rows = [(f"o{n}", vector) for n, vector in enumerate(vectors[:20].tolist())]
    synthetic_dfs = [
        smote.generate_synthetic_samples(
            create_local_dataframe(
                spark, ordered_rows, "order_id string, vector array<double>"
            ),
            counts={0: 400, 1: 20},
            seed=42,
        )
        for ordered_rows in (rows, rows[::-1])
    ]
    assert_same_rows(*synthetic_dfs)


def test_synthetic_samples_interpolate_between_minority_neighbours(spark, workspace):
    synthetic_pdf = queries.smote_oversample(
        spark, get_sample_dir("sf0.01"), workspace.root
    ).toPandas()
    oversampled_pdf = workspace.table("oversampled_train").toPandas()
    original_pdf = oversampled_pdf[oversampled_pdf.synthetic_id.isna()].set_index(
        "order_id"
    )
    minority_pdf = original_pdf[original_pdf[TARGET] == 1][list(QUANTITATIVE_FEATURES)]
    expected_count = (len(original_pdf) - len(minority_pdf)) * 15 // 100 - len(
        minority_pdf
    )
    assert sorted(synthetic_pdf.synthetic_id) == list(range(1, expected_count + 1))

    base_idx = [minority_pdf.index.get_loc(key) for key in synthetic_pdf.base_order_id]
    neighbour_idx = [
        minority_pdf.index.get_loc(key) for key in synthetic_pdf.neighbour_order_id
    ]
    points = minority_pdf.to_numpy()
    gaps = synthetic_pdf.gap.to_numpy()[:, None]
    interpolated = points[base_idx] + gaps * (points[neighbour_idx] - points[base_idx])
    np.testing.assert_allclose(
        synthetic_pdf[list(QUANTITATIVE_FEATURES)], interpolated, atol=1e-9
    )
    distances = compute_pairwise_distances(points)
    assert (
        distances[base_idx, neighbour_idx] <= np.sort(distances)[base_idx, 4] + 1e-9
    ).all()
    assert 0 <= gaps.min() and gaps.max() < 1 and abs(gaps.mean() - 0.5) < 0.05


def test_model_inputs_can_be_oversampled(inputs):
    oversampled = ModelInputs(
        inputs.rows, inputs.split, inputs.preprocessing, Settings(resampling="smote")
    )
    counts = count_classes(oversampled.train, TARGET)
    assert counts == oversampled.train_counts
    assert counts[1] == counts[0] * 15 // 100
