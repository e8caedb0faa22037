import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.llm.whitening import (
    characteristic_polynomial,
    exact_products,
    fit_whitening,
    identity_error,
    largest_roots,
    null_vectors,
    roots_above,
    usable_vectors,
    whiten,
    whitened_embeddings,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def product_of(roots):
    """Coefficients of the polynomial with these roots, the constant term first."""
    out = [1]
    for r in roots:
        out = [a - r * b for a, b in zip([0, *out], [*out, 0])]
    return out


def test_polynomial_of_matrices_with_known_roots(spark):
    for roots in ([5], [3, 3], [10**14, 7, 7, 7, 0, 0], [0, 0, 0, 4, 9, 10**9, 10**9 + 1]):
        assert characteristic_polynomial(spark, np.diag(np.array(roots, dtype=object))) == product_of(roots)
    # zero pivots: two blocks of ones, whose roots are their sizes
    blocks = np.kron(np.eye(2, dtype=int), np.ones((4, 4), int)).astype(object)
    assert characteristic_polynomial(spark, blocks) == product_of([4, 4, 0, 0, 0, 0, 0, 0])
    dense = np.random.default_rng(1).integers(-10**6, 10**6, (9, 6)).astype(object)
    dense = dense.T @ dense
    polynomial = characteristic_polynomial(spark, dense)
    assert polynomial[-2] == -np.trace(dense)
    assert largest_roots(polynomial, 6) == pytest.approx(np.linalg.eigvalsh(dense.astype(float))[::-1], rel=1e-9)


def test_roots_are_counted_and_found_with_repeats():
    roots = [10**14, 10**14 - 1, 700, 700, 700, 3, 0]
    polynomial = product_of(roots)
    for at in (-1, 0, 2, 3, 699, 700, 10**14 - 1, 10**14):
        assert roots_above(polynomial, at) == sum(r > at for r in roots)
    assert largest_roots(polynomial, 10) == pytest.approx(roots[:-1], rel=1e-15)


def test_vectors_of_equal_roots_are_at_right_angles():
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(5, 5)))[0]
    roots = np.array([8.0, 8.0, 8.0, 1.0, 0.5])
    found = null_vectors(turn @ np.diag(roots) @ turn.T, roots)
    assert np.allclose(found.T @ found, np.eye(5), atol=1e-13)
    assert np.allclose(turn @ np.diag(roots) @ turn.T @ found, found * roots, atol=1e-12)


def test_products_of_large_numbers_are_exact():
    values = np.array([[2**40 + 1, 3], [-(2**41), 5], [7, -1]])
    assert (exact_products(values) == values.astype(object).T @ values.astype(object)).all()


def test_whitening_equals_a_plain_version_and_leaves_odd_rows_out(spark, tmp_path):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(300, 5)) * [3, 1, 1, 0.5, 0.2]).astype(np.float32)
    good = np.column_stack([good, good[:, 0], np.ones(300)])  # two directions without a spread of their own
    odd = [None, [], [1.0] * 6, [None] + [1.0] * 6, [float("nan")] * 7, [float("inf")] + [0.0] * 6]
    rows = table(spark, [*good, *good[:50], *odd])
    rows.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitened_embeddings(spark, str(tmp_path)).toPandas()
    steps = np.floor(np.vstack([good, good[:50]]).astype(np.float64) * 64)
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    want = (steps - steps.mean(axis=0)) @ vectors / np.sqrt(values)
    table_of = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert table_of.shape == (350, 5)
    assert np.allclose(np.abs(table_of), np.abs(want), atol=1e-9)
    assert (got["n"] == 350).all() and got["identity_error"].max() < 1e-9
    assert got.groupby("component")["explained"].first().to_numpy() == pytest.approx(values / np.trace(np.cov(steps.T, bias=True)))
    whole = steps.astype(np.int64) * 350 - steps.astype(np.int64).sum(axis=0)
    assert got.groupby("vec_id")["deviation"].first().to_list() == (whole * whole).sum(axis=1).tolist()


def test_other_columns_stay_and_the_covariance_is_the_identity(spark):
    rows = usable_vectors(table(spark, np.random.default_rng(5).normal(size=(200, 4)))).withColumn("whitened", F.lit("old"))
    fitted = fit_whitening(rows, components=2)
    got = whiten(rows, fitted)
    assert got.columns == ["vec_id", "label", "whitened", "deviation"]
    assert identity_error(got, fitted) < 1e-12


def test_tables_without_a_spread(spark, tmp_path):
    for name, vectors in (("none", []), ("one", [[1.0, 2.0]]), ("equal", [[1.0, 2.0]] * 9), ("null", [None, []])):
        table(spark, vectors).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert whitened_embeddings(spark, str(tmp_path / name)).count() == 0
