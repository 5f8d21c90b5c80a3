"""Test the bit-sliced scatter matrix against plain integer arithmetic and whitening against an SVD reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.texts import with_conflicting_columns
from tests.support import get_data_folder, collect_sorted
from wardcast.errors import MissingTableError, SizeLimitExceededError
from wardcast.llm.queries import whitened_embeddings
from wardcast.llm.whitening import (
    WhiteningModel,
    compute_exact_scatter,
    fit_whitening,
    scatter,
    whiten,
    with_deviation,
)

RNG = np.random.default_rng(31)
SAMPLE_VECTORS = (RNG.normal(size=(300, 5)) @ RNG.normal(size=(5, 5)) * 40).astype(int)


def make_embeddings_df(spark, vectors, partitions=3):
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id bigint, vector array<bigint>"
    )
    return with_conflicting_columns(df.repartition(partitions)).selectExpr(
        "*", "'extra' AS whitened"
    )


def reference_scatter_matrix(vectors):
    augmented = np.column_stack([vectors, np.ones(len(vectors), int)]).astype(object)
    return augmented.T @ augmented


def reference_whitening(vectors, n_components):
    distinct = np.unique(vectors, axis=0)
    _, singular_values, axes = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    axes *= np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
    )
    scores = (
        (vectors - distinct.mean(axis=0))
        @ axes.T
        / singular_values
        * np.sqrt(len(distinct))
    )
    return (
        scores[:, :n_components],
        (singular_values**2 / np.sum(singular_values**2))[:n_components],
    )


def collect_whitened_components(df, model):
    return np.array(
        [
            components
            for _, components in collect_sorted(whiten(df, model), "vec_id", "whitened")
        ]
    )


@settings(max_examples=40, deadline=None, database=None)
@given(
    arrays(
        np.int64, st.tuples(st.sampled_from([1, 2, 63, 64, 65, 130]), st.integers(0, 4))
    )
)
def test_popcount_scatter_is_exact_for_any_int64(vectors):
    assert np.array_equal(scatter(vectors), reference_scatter_matrix(vectors))


def test_sums_beyond_128_bits_stay_exact_across_partitions(spark):
    vectors = RNG.integers(-(2**63), 2**63 - 1, (200, 3))
    assert np.array_equal(
        compute_exact_scatter(make_embeddings_df(spark, vectors.tolist(), 5), 3),
        reference_scatter_matrix(vectors),
    )


def test_whitening_is_invariant_to_duplicates_partitioning_and_large_offset(spark):
    baseline_df = make_embeddings_df(spark, SAMPLE_VECTORS.tolist(), 1)
    model, (expected, explained) = fit_whitening(baseline_df, 3), reference_whitening(
        SAMPLE_VECTORS, 3
    )
    assert np.allclose(
        collect_whitened_components(baseline_df, model), expected, rtol=0, atol=1e-10
    )
    assert np.allclose(model.explained, explained) and model.identity_error < 1e-12

    shifted_df = make_embeddings_df(
        spark,
        (SAMPLE_VECTORS - 2**61).tolist()
        + [(SAMPLE_VECTORS[0] - 2**61).tolist()] * 500,
        4,
    )
    shifted_model = fit_whitening(shifted_df, 3)
    assert shifted_model.n == 300 and np.array_equal(shifted_model.axes, model.axes)
    assert np.array_equal(
        collect_whitened_components(shifted_df, shifted_model)[:300],
        collect_whitened_components(baseline_df, model),
    )
    expected_deviations = (
        ((300 * SAMPLE_VECTORS - SAMPLE_VECTORS.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert [
        deviation
        for _, deviation in collect_sorted(
            with_deviation(shifted_df, shifted_model), "vec_id", "exact_deviation"
        )
    ][:300] == expected_deviations
    assert with_deviation(baseline_df, shifted_model).first().exact_deviation is None


@pytest.mark.parametrize("n", [1, 2, 12_345_678, 10**12 + 39, 10**15 + 37])
def test_deviations_stay_exact_for_large_training_sets(spark, n):
    sums = [n * numerator // 7 for numerator in (-20, -1, 0, 3, 500)]
    model = WhiteningModel(n, sums, np.empty((5, 0)), np.empty(0), 0.0)
    expected = [
        sum((n * value - total) ** 2 for value, total in zip(vector, sums))
        for vector in SAMPLE_VECTORS.tolist()
    ]
    result_df = with_deviation(
        make_embeddings_df(spark, [*SAMPLE_VECTORS.tolist(), None, [1, None]]), model
    )
    assert collect_sorted(result_df, "vec_id", "exact_deviation") == list(
        enumerate(expected)
    )


def test_report_preserves_exact_deviation_on_int64_overflow(spark, tmp_path):
    embeddings = pa.array([[-(2.0**22)], [0.0], [2.0**22]], pa.list_(pa.float32()))
    pq.write_table(
        pa.table({"vec_id": range(3), "embedding": embeddings}),
        tmp_path / "embeddings.parquet",
    )
    actual = collect_sorted(
        whitened_embeddings(spark, str(tmp_path)),
        "vec_id",
        "deviation",
        "exact_deviation",
    )
    assert actual == [(0, None, 9 * 2**60), (1, 0, 0), (2, None, 9 * 2**60)]


def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path):
    with pytest.raises(MissingTableError):
        WhiteningModel.load(spark, str(tmp_path))
    shifted_vectors = (SAMPLE_VECTORS + 2**61).tolist()
    for train_vectors in ([], shifted_vectors[:200]):
        model = fit_whitening(make_embeddings_df(spark, train_vectors), 3)
        new_df = make_embeddings_df(spark, shifted_vectors[200:])
        model.save(spark, str(tmp_path))
        loaded_model = WhiteningModel.load(spark, str(tmp_path))
        assert loaded_model.sums == model.sums and np.array_equal(
            collect_whitened_components(new_df, loaded_model),
            collect_whitened_components(new_df, model),
        )


def test_drops_vectors_with_nulls_and_zero_pads_short_vectors(spark):
    df = make_embeddings_df(spark, [[2, 0], [2], [], None, [1, None]])
    model = fit_whitening(df, 4)
    assert (model.n, model.sums, model.explained.tolist()) == (2, [2, 0], [1.0])
    assert collect_sorted(whiten(df, model), "vec_id", "whitened", "score") == [
        (0, [1.0], "extra"),
        (1, [1.0], "extra"),
        (2, [-1.0], "extra"),
    ]


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[3, 4], [3, 4]]])
def test_zero_variance_yields_no_components(spark, vectors):
    df = make_embeddings_df(spark, vectors)
    assert collect_sorted(whiten(df, fit_whitening(df, 2)), "whitened") == [
        ([],) for vector in vectors if vector is not None
    ]


def test_whitens_equal_variances_and_rejects_too_many_dimensions(spark):
    isotropic_df = make_embeddings_df(spark, [[1, 1], [1, -1], [-1, 1], [-1, -1]])
    assert np.allclose(
        np.cov(
            collect_whitened_components(isotropic_df, fit_whitening(isotropic_df, 2)).T,
            ddof=0,
        ),
        np.eye(2),
    )
    with pytest.raises(SizeLimitExceededError):
        fit_whitening(make_embeddings_df(spark, [[0] * 5_000]), 1)


def test_report_matches_reference_on_finite_embeddings(spark, tmp_path):
    source_embeddings = pq.read_table(
        f"{get_data_folder('sf0.01')}/embeddings.parquet"
    )["embedding"].to_pylist()
    finite = [*source_embeddings, source_embeddings[0], [-0.0] * 64]
    invalid = [
        None,
        *([value] + [0.0] * 63 for value in (None, float("nan"), float("-inf"))),
    ]
    embeddings = pa.array(finite + invalid, pa.list_(pa.float32()))
    table = pa.table({"vec_id": range(len(embeddings)), "embedding": embeddings})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    report = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toPandas()
    )

    vectors = np.floor(256 * np.array(finite)).astype(int)
    distinct, (expected, explained) = np.unique(vectors, axis=0), reference_whitening(
        vectors, 4
    )
    assert report.component.tolist() == [1, 2, 3, 4] * len(finite) and set(
        report.n
    ) == {len(distinct)}
    assert (
        report.deviation[::4].tolist()
        == ((len(distinct) * vectors - distinct.sum(axis=0)) ** 2).sum(1).tolist()
    )
    assert np.allclose(report.whitened, expected.ravel(), rtol=0, atol=1e-9)
    assert (
        np.allclose(report.explained[:4], explained)
        and 0 < report.identity_error.max() < 1e-12
    )
