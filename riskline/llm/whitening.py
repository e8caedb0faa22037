"""Whitening of embeddings, from the exact characteristic polynomial of their scatter.

Entries are counted in steps of 1/64, so the scatter of all vectors is a matrix of whole numbers
and is summed without rounding. Its characteristic polynomial is found modulo many primes, by
reduction to Hessenberg form, and put together by Chinese remainders. The polynomial's roots, all
real, are closed in by halving; each component then follows from inverse iteration in the null
space at its root. Work on the polynomial grows steeply with the width of the vectors: it suits
widths up to a few hundred.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.texts import read_table

STEPS = 64
COMPONENTS = 32
#: Primes below this keep products of two remainders within 64 bits.
_PRIME_LIMIT = 1 << 31
_PRIMES_PER_TASK = 16
#: Roots are known to this many bits beyond their first one.
_ROOT_BITS = 80
#: Whole numbers up to here are exact as doubles.
_EXACT = 1 << 53


@dataclass
class Whitening:
    """Number of fitted vectors and the sums of their entries, in whole steps; then, for each component,
    its unit vector (a column), its variance and its share of all variance."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` whose vector has no null, infinite or NaN entry and the commonest width (the larger of equals)."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(F.col(vector).isNotNull() & whole & (F.size(vector) > 0))
    widths = rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size(vector) == (widths["width"] if widths else 0))


def _steps(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow batch in whole steps, one a row."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * STEPS).astype(np.int64).reshape(len(column), -1)


def exact_products(a: np.ndarray) -> np.ndarray:
    """``a.T @ a`` for whole numbers, as Python integers."""
    largest = max(int(a.max(initial=0)), -int(a.min(initial=0)))
    if largest * largest * len(a) < _EXACT:
        exact = a.astype(np.float64)
        return (exact.T @ exact).astype(np.int64).astype(object)
    if len(a) > 1:
        return exact_products(a[: len(a) // 2]) + exact_products(a[len(a) // 2:])
    return np.outer(a[0].astype(object), a[0].astype(object))


def _sum_products(rows: DataFrame, vector: str) -> np.ndarray:
    """Sums over all vectors of the products of their entries, each vector extended by a 1."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                steps = _steps(batch.column(0))
                products = exact_products(np.hstack([steps, np.ones((len(steps), 1), np.int64)]))
                total = products if total is None else total + products
        if total is not None:
            values = pa.array([Decimal(v) for v in total.ravel().tolist()], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), values], ["place", "value"])

    sums = rows.select(vector).mapInArrow(partial, "place long, value decimal(38,0)").groupBy("place").agg(
        F.sum("value").alias("value")).orderBy("place").collect()
    width = isqrt(len(sums))
    return np.array([int(r["value"]) for r in sums], dtype=object).reshape(width, width)


def _is_prime(n: int) -> bool:
    """Miller and Rabin's test, certain for these bases and numbers below 2**32."""
    if n % 2 == 0:
        return n == 2
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 7, 61):
        power = pow(base, odd, n)
        if power not in (1, n - 1) and all((power := power * power % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def _primes(product: int) -> list[int]:
    """Primes whose product exceeds ``product``, the largest first."""
    found, candidate = [], _PRIME_LIMIT
    while product:
        candidate -= 1
        if _is_prime(candidate):
            found.append(candidate)
            product //= candidate
    return found


def _inverse(values: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Inverses modulo the primes ``p``; 0 for 0."""
    result, power, exponent = np.ones_like(values), values, p - 2
    while exponent.any():
        result = np.where(exponent & 1, result * power % p, result)
        power, exponent = power * power % p, exponent >> 1
    return result


def modular_polynomials(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomial of a whole matrix modulo each prime, the constant term first."""
    width, count = len(matrix), len(primes)
    h = np.stack([(matrix % int(p)).astype(np.int64) for p in primes])
    p, every = primes.astype(np.int64), np.arange(count)
    for c in range(width - 2):  # clear column c below its second entry, which a row swap makes non-zero
        pivot = c + 1 + np.argmax(h[:, c + 1:, c] != 0, axis=1)
        h[every, pivot], h[:, c + 1] = h[:, c + 1].copy(), h[every, pivot]
        h[every, :, pivot], h[:, :, c + 1] = h[:, :, c + 1].copy(), h[every, :, pivot]
        factor = h[:, c + 2:, c] * _inverse(h[:, c + 1, c], p)[:, None] % p[:, None]
        h[:, c + 2:] = (h[:, c + 2:] - factor[:, :, None] * h[:, None, c + 1] % p[:, None, None]) % p[:, None, None]
        back = h[:, :, c + 2:] * factor[:, None] % p[:, None, None]
        h[:, :, c + 1] = (h[:, :, c + 1] + back.sum(axis=2)) % p[:, None]
    # polynomials of the leading blocks, each from the ones before it
    blocks = np.zeros((width + 1, count, width + 1), np.int64)
    blocks[0, :, 0] = 1
    for k in range(1, width + 1):
        new = -h[:, k - 1, k - 1, None] * blocks[k - 1] % p[:, None]
        new[:, 1:] += blocks[k - 1, :, :-1]
        chain = np.ones(count, np.int64)
        for i in range(k - 1, 0, -1):
            chain = chain * h[:, i, i - 1] % p
            new -= (chain * h[:, i - 1, k - 1] % p)[:, None] * blocks[i - 1] % p[:, None]
        blocks[k] = new % p[:, None]
    return blocks[width]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, the constant term first, for a symmetric whole matrix without negative roots.

    The primes are shared out to tasks.
    """
    width = len(matrix)
    # the roots' elementary symmetric functions are largest when all roots are equal
    primes = _primes((1 + -(-int(np.trace(matrix)) // width)) ** width)

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = modular_polynomials(matrix, batch.column(0).to_numpy())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.tolist(), pa.list_(pa.int64()))],
                                                 ["prime", "rest"])

    given = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(-(-len(primes) // _PRIMES_PER_TASK))
    rests = dict(given.mapInArrow(remainders, "prime long, rest array<long>").collect())
    product = reduce(int.__mul__, primes)
    parts = [(product // p * pow(product // p, -1, p), rests[p]) for p in primes]
    # signs alternate, so the sizes are what the remainders of the signed coefficients stand for
    signs = [(-1) ** (width - k) for k in range(width + 1)]
    return [s * (sum(part * s * rest[k] for part, rest in parts) % product) for k, s in enumerate(signs)]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, repeated ones included, if all are real.

    The sign changes among the coefficients of the polynomial moved by ``at`` (Descartes' rule).
    """
    moved = list(polynomial)
    for start in range(len(moved) - 1):
        for k in range(len(moved) - 2, start - 1, -1):
            moved[k] += at * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], number: int) -> list[float]:
    """The ``number`` largest roots above zero, falling, of a whole polynomial that has only real ones."""
    degree = len(polynomial) - 1
    number = min(number, roots_above(polynomial, 0))
    # whole numbers in finer units: every root is multiplied by 2 ** _ROOT_BITS
    fine = [c << (_ROOT_BITS * (degree - k)) for k, c in enumerate(polynomial)]
    high = (-polynomial[-2] + 1) << _ROOT_BITS  # the sum of all roots
    known = {0: degree, high: 0}
    roots = []
    for j in range(1, number + 1):
        low = max(at for at, above in known.items() if above >= j)
        top = min(at for at, above in known.items() if above < j)
        while top - low > max(1, low >> _ROOT_BITS):
            middle = (low + top) // 2
            if known[low] - known[top] > 1:
                known[middle] = roots_above(fine, middle)
            else:  # one root is left between them, and the polynomial is positive above an even number of roots
                value = reduce(lambda total, c: total * middle + c, reversed(fine))
                known[middle] = known[low if value and (value > 0) == (known[low] % 2 == 0) else top]
            low, top = (middle, top) if known[middle] >= j else (low, middle)
        roots.append((low + top) / 2 / (1 << _ROOT_BITS))
    return roots


def null_vectors(matrix: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Unit vectors, as columns, that the symmetric ``matrix`` multiplies by each of its ``roots``.

    Vectors of equal or close roots are kept at right angles. Each vector's largest entry is positive.
    """
    found = np.zeros((len(matrix), 0))
    nudge = np.finfo(float).eps * roots.max(initial=0)
    for number, root in enumerate(roots):
        vector = np.random.default_rng(number).normal(size=len(matrix))
        for _ in range(4):
            vector = np.linalg.solve(matrix - (root + nudge) * np.eye(len(matrix)), vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= found @ (found.T @ vector)
            vector /= np.linalg.norm(vector)
        found = np.column_stack([found, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return found


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Mean and leading components of all vectors of ``rows``, which are of one width; None without rows.

    Directions in which the vectors do not differ have no component, so there may be fewer.
    """
    products = _sum_products(rows, vector)
    if not products.size:
        return None
    count, sums = products[-1, -1], products[-1, :-1]
    scatter = count * products[:-1, :-1] - np.outer(sums, sums)
    trace = int(np.trace(scatter))
    roots = largest_roots(characteristic_polynomial(rows.sparkSession, scatter), components) if trace else []
    covariance = np.array([[int(v) / count**2 for v in row] for row in scatter])
    variances = np.array([r / count**2 for r in roots])
    return Whitening(count, sums.tolist(), null_vectors(covariance, variances), variances,
                     np.array([r / trace for r in roots]))


def whiten(rows: DataFrame, fitted: Whitening, vector: str = "embedding") -> DataFrame:
    """``rows`` with ``whitened``, one number a component, in place of the vector, and ``deviation``.

    The deviation is the squared distance from the mean, times the square of the number of
    fitted vectors: a whole number of steps.
    """
    count, sums = fitted.count, np.array(fitted.sums, dtype=object)
    mean = np.array([s / count for s in fitted.sums])
    project = fitted.components / np.sqrt(fitted.variances)
    kept = [i for i, c in enumerate(rows.columns) if c not in (vector, "whitened", "deviation")]
    at = rows.columns.index(vector)
    names = [rows.columns[i] for i in kept] + ["whitened", "deviation"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                steps = _steps(batch.column(at))
                values = (steps - mean) @ project
                ends = pa.array(np.arange(len(steps) + 1) * values.shape[1], pa.int32())
                whole = steps.astype(object) * count - sums
                deviation = pa.array([Decimal(v) for v in (whole * whole).sum(axis=1).tolist()], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], pa.ListArray.from_arrays(
                    ends, pa.array(values.ravel())), deviation], names)

    types = ", ".join(f"`{c}` {t}" for c, t in rows.select(*names[:-2]).dtypes)
    return rows.mapInArrow(run, f"{types}, whitened array<double>, deviation decimal(38,0)".lstrip(", "))


def identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the ``whitened`` fitted vectors and the identity."""
    width = len(fitted.variances)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().reshape(-1, width)
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = whitened.select("whitened").mapInArrow(partial, "place long, value double").groupBy("place").agg(
        F.sum("value").alias("value")).orderBy("place").collect()
    covariance = np.array([r["value"] for r in sums]).reshape(width, width) / fitted.count
    return float(np.abs(covariance - np.eye(width)).max())


WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on each of the leading components, at unit variance."""
    rows = usable_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    fitted = fit_whitening(rows)
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], WHITENED)
    whitened = whiten(rows, fitted)
    error = identity_error(whitened, fitted)
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained])
    return whitened.select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation",
        F.col("col").alias("whitened"), F.get(explained, F.col("pos")).alias("explained"),
        F.lit(error).alias("identity_error"))
