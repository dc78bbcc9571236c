import numpy as np
import pytest

from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import column, parametrize_query
from txrisk.llm import queries
from txrisk.llm.feast import (
    InertiaCounter,
    contour_projection,
    compute_eigenpairs,
    find_top_intervals,
)
from txrisk.llm.whitening import Whitener, WhiteningSettings

VECTORS_SCHEMA = "vec_id long, vector array<double>"
SPECTRA = {
    "even": np.linspace(60, 50, 40),
    "steep": 10.0 ** np.linspace(6, -3, 40),
    "tied": np.repeat([9.0, 4.0, 4.0 - 1e-9, 1.0], [3, 12, 20, 5]),
    "identity": np.ones(40),
    "singular": np.r_[5.0, 2.0, 2.0, np.zeros(37)],
}


def make_matrix_with_spectrum(eigenvalues):
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(eigenvalues), len(eigenvalues)))
    ).Q
    return basis * eigenvalues @ basis.T, basis


@parametrize_query(queries.whitened_embeddings)
def test_query_matches_dense_eigensolver(result, data_dir):
    embeddings = run_corpus_sql(
        "SELECT embedding FROM embeddings ORDER BY vec_id", data_dir
    )[0].to_pylist()
    quantized = np.floor(64 * np.array(embeddings)).astype(np.int64) + 1_000_000
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(quantized.T, bias=True))
    expected = (quantized - quantized.mean(axis=0)) @ (
        eigenvectors / np.sqrt(eigenvalues)
    )[:, :-33:-1]

    table = result.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(len(quantized), 32)
        for name in table.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(quantized)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert actual["whitened"] * np.sign(
        (actual["whitened"] * expected).sum(axis=0)
    ) == pytest.approx(expected, abs=1e-8)
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-33:-1] / eigenvalues.sum(), rel=1e-10
    )
    assert actual["identity_error"].max() < 1e-10


@pytest.mark.parametrize("kind", SPECTRA)
def test_intervals_yield_all_nonzero_eigenpairs(kind):
    matrix, _ = make_matrix_with_spectrum(expected := SPECTRA[kind])
    intervals = find_top_intervals(matrix, len(matrix), per_interval=6)
    eigenvalues, eigenvectors = map(
        np.concatenate,
        zip(*[compute_eigenpairs(matrix, interval) for interval in intervals]),
    )
    assert eigenvalues == pytest.approx(expected[expected > 0], abs=1e-13 * expected[0])
    whitened = (
        eigenvectors
        @ matrix
        @ eigenvectors.T
        / np.sqrt(np.outer(eigenvalues, eigenvalues))
    )
    assert whitened == pytest.approx(np.eye(len(eigenvalues)), abs=1e-4)


def test_inertia_counts_eigenvalues_and_handles_zero_pivot():
    matrix, _ = make_matrix_with_spectrum(eigenvalues := SPECTRA["even"])
    shifts = np.linspace(49, 61, 50)
    assert list(InertiaCounter(matrix).above(shifts)) == [
        (eigenvalues > shift).sum() for shift in shifts
    ]
    assert list(
        InertiaCounter(np.array([[2.0, 1.0], [1.0, 2.0]])).above(
            np.array([0.0, 2.0, 4.0])
        )
    ) == [2, 1, 0]


@pytest.mark.parametrize("size", [48, 49, 200])
def test_inertia_counts_are_correct_across_panel_boundaries(size):
    eigenvalues = np.r_[np.linspace(9, 1, size - 20), np.full(10, 0.5), np.zeros(10)]
    shifts = np.r_[eigenvalues - 1e-9, eigenvalues + 1e-9]
    for matrix in (make_matrix_with_spectrum(eigenvalues)[0], np.diag(eigenvalues)):
        assert list(InertiaCounter(matrix).above(shifts)) == [
            (eigenvalues > shift).sum() for shift in shifts
        ]


@pytest.mark.parametrize("count", [0, 30])
def test_whitener_save_load_round_trip(spark, tmp_path, count):
    df = spark.createDataFrame(
        list(enumerate(np.random.default_rng(2).random((40, 5)).tolist())),
        VECTORS_SCHEMA,
    )
    model = Whitener.fit(df.where(f"vec_id < {count}"))
    path = str(tmp_path / "model")
    model.save(spark, path)
    loaded = Whitener.load(spark, path)
    actual, expected = (
        np.array(column(whitener.transform(df), "whitened", "vec_id"))
        for whitener in (loaded, model)
    )
    assert np.array_equal(actual, expected) and np.array_equal(
        loaded.explained, model.explained
    )
    with pytest.raises(FileExistsError):
        model.save(spark, path)


def test_contour_projection_keeps_only_eigenvectors_inside_interval():
    matrix, basis = make_matrix_with_spectrum(np.array([10.0, 5.2, 4.9, 1.0]))
    assert contour_projection(matrix, 4, 6, basis, nodes=8) == pytest.approx(
        basis * [0, 1, 1, 0], abs=1e-4
    )


def test_compute_eigenpairs_raises_on_missing_eigenvalue():
    matrix, _ = make_matrix_with_spectrum(SPECTRA["even"])
    interval = find_top_intervals(matrix, 4, per_interval=4)[0]
    with pytest.raises(ArithmeticError, match="Found"):
        compute_eigenpairs(matrix, interval._replace(size=interval.size + 1))


def test_fit_pads_short_vectors_and_skips_invalid_ones_while_transform_keeps_all_rows(
    spark,
):
    offset_vectors = 1e9 + np.random.default_rng(1).standard_normal((50, 3)) * [3, 2, 1]
    valid_vectors = [
        *offset_vectors.tolist(),
        offset_vectors[0].tolist(),
        [1e9 + 1],
        [],
    ]
    vectors = [
        *valid_vectors,
        None,
        [1.0, None, 2.0],
        [float("nan")] * 3,
        [0.0, float("inf"), 0.0],
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(vectors)), VECTORS_SCHEMA).repartition(3)
    )
    model = Whitener.fit(df, settings=WhiteningSettings(components=5, padding=1e9))
    padded = np.array([vector + [1e9] * (3 - len(vector)) for vector in valid_vectors])
    assert model.count == 53
    assert model.eigenvalues == pytest.approx(
        np.linalg.eigvalsh(np.cov(padded.T, bias=True))[::-1]
    )

    whitened_df = model.transform(df)
    coordinates = column(whitened_df, "whitened", "vec_id")
    assert (
        whitened_df.columns == [*df.columns, "whitened"]
        and coordinates[53:] == [None] * 4
    )
    assert np.cov(np.array(coordinates[:53]).T, bias=True) == pytest.approx(
        np.eye(3), abs=1e-9
    )
    assert (
        model.identity_error(df) < 1e-9 < model.identity_error(df.where("vec_id < 9"))
    )
    with pytest.raises(ValueError, match="dimensions"):
        Whitener.fit(df, settings=WhiteningSettings(max_dimensions=2))


@pytest.mark.parametrize(
    "points, components",
    [([], 0), ([[0.5, 1.0]] * 3, 0), ([[0.0, 0.0], [1.0, 1.0]], 1)],
)
def test_drops_zero_variance_components(spark, tmp_path, points, components):
    df = spark.createDataFrame(
        list(enumerate(points)), "vec_id long, embedding array<float>"
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert column(
        queries.whitened_embeddings(spark, str(tmp_path)), "whitened"
    ) == pytest.approx([-1, 1] * components)
