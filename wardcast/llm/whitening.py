"""PCA whitening of integer vectors, based on an exactly computed covariance matrix.

Each task shifts every dimension to start at 0 and splits it into bit planes, packed 64 rows per word. The dot
product of two dimensions is then a sum of popcounts of ANDed planes, weighted by powers of two. Spark aggregates
these integers, and they are centred before any rounding. The covariance is therefore independent of row order,
partitioning and the distance of the data from the origin.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from wardcast.errors import MissingTableError, SizeLimitExceededError
from wardcast.functions.sql import summarize
from wardcast.llm.arrays import to_list_array, to_padded_matrix
from wardcast.llm.corpus import share
from wardcast.llm.vectors import NO_NULL_COMPONENTS_EXPR
from wardcast.sources import files
from wardcast.sources.scratch import materialize

# The covariance matrix grows quadratically with the dimension count and is decomposed in a single process.
MAX_DIMENSIONS = 4_096

# Target number of vector components per chunk, and roughly the number of words ANDed at once.
BATCH_CELLS = 1 << 18

# Arbitrary-precision integers are summed in Spark as digits of this many bits. A BIGINT holds the sum of 2^31 digits.
DIGIT_BITS = 32

# Maximum precision of a Spark decimal.
MAX_DIGITS = 38

METADATA_FILE = "whitening.json"


class WhiteningModel(NamedTuple):
    """A PCA whitening model fitted on ``n`` distinct vectors with per-dimension ``sums``.

    The columns of ``axes`` are unit eigenvectors of the covariance matrix, sorted by descending ``variances``.
    ``identity_error`` is the maximum absolute difference between the measured covariance of the whitened vectors
    and the identity matrix.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def _mean_parts(self) -> np.ndarray:
        """Return the mean of each dimension as the quotient and remainder of its sum divided by n."""
        return (
            np.array([divmod(total, self.n) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row. The integer part of the mean is subtracted exactly, in high and low 32-bit halves."""
        quotient, remainder = self._mean_parts()
        (high, low), (mean_high, mean_low) = np.divmod(vectors, 2**32), np.divmod(
            quotient, 2**32
        )
        centred = (high - mean_high) * 2.0**32 + (low - mean_low) - remainder / self.n
        return np.einsum(
            "ij,kj->ik",
            centred,
            np.ascontiguousarray((self.axes / np.sqrt(self.variances)).T),
        )

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's sum of (n * x - sums)^2 as a Python integer.

        Scaling by n happens last, so the intermediate values usually fit in 64 bits.
        """
        quotient, remainder = self._mean_parts()
        # The last term is a margin for the rounding error of casting 64-bit integers to doubles.
        max_diff = np.abs(vectors.astype(float) - quotient).max(initial=0) + 2**12
        dtype = (
            np.int64
            if max_diff * max(max_diff, self.n) * len(quotient) < 2**62
            else object
        )
        diffs = vectors.astype(dtype) - quotient.astype(dtype)
        squares, cross_terms = (
            (diffs * factor).sum(axis=1).astype(object)
            for factor in (diffs, remainder.astype(dtype))
        )
        return (
            self.n**2 * squares
            - 2 * self.n * cross_terms
            + sum(value**2 for value in remainder.tolist())
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model at full precision, so that new vectors can be whitened into the same space."""
        record = self._replace(
            axes=self.axes.tolist(), variances=self.variances.tolist()
        )._asdict()
        with files.replacing(spark, folder) as staging_dir:
            files.write_record(
                spark, files.join_path(staging_dir, METADATA_FILE), record
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model most recently saved to ``folder``."""
        if not (
            record := files.read_json_record(
                spark, files.join_path(files.current(spark, folder), METADATA_FILE)
            )
        ):
            raise MissingTableError(f"no whitening is published in {folder}")
        axes = np.reshape(
            record["axes"], (len(record["sums"]), len(record["variances"]))
        )
        return cls(**record)._replace(
            axes=axes, variances=np.array(record["variances"])
        )


def to_bit_planes(matrix: np.ndarray) -> list[np.ndarray]:
    """Split an unsigned (rows, dimensions) matrix into one packed (dimensions, words) plane per bit in use."""
    columns = np.pad(matrix, ((0, -len(matrix) % 64), (0, 0))).T.copy()
    n_bits = int(matrix.max(initial=0)).bit_length()
    return [
        np.packbits(columns & 1 << bit > 0, axis=1).view(np.uint64)
        for bit in range(n_bits)
    ]


def _count_common_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of dimensions from two bit planes, count the rows in which both bits are set."""
    chunk_size = max(BATCH_CELLS // right.size, 1)
    intersections = (
        left[start : start + chunk_size, None] & right
        for start in range(0, len(left), chunk_size)
    )
    return np.vstack(
        [np.bitwise_count(words).sum(axis=2, dtype=np.int64) for words in intersections]
    )


def scatter(vectors: np.ndarray) -> np.ndarray:
    """Return the exact uncentred scatter matrix, as Python integers, of the vectors with a column of ones appended.

    The last row therefore holds the sum of each dimension, followed by the number of vectors.
    """
    minimums = vectors.min(axis=0)
    planes = to_bit_planes(
        np.column_stack(
            [(vectors - minimums).view(np.uint64), np.ones(len(vectors), np.uint64)]
        )
    )
    products = np.zeros((len(minimums) + 1,) * 2, object)
    for exponent in range(2 * len(planes) - 1):
        counts = 0
        for low_bit in range(max(exponent - len(planes) + 1, 0), exponent // 2 + 1):
            common = _count_common_bits(planes[low_bit], planes[exponent - low_bit])
            counts = counts + (common if 2 * low_bit == exponent else common + common.T)
        products += counts.astype(object) << exponent
    shift = np.append(minimums, 0).astype(object)
    products += np.outer(shift, products[-1])
    return products + np.outer(products[:, -1], shift)


def _iter_matrices(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    step = max(BATCH_CELLS // max(width, 1), 2_048)
    return (
        to_padded_matrix(batch["vector"][i : i + step], width)
        for batch in batches
        for i in range(0, len(batch), step)
    )


def _compute_scatter_digits(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lower triangle of a partition's scatter matrix as signed digits, keyed by cell and digit position."""
    total = sum(
        map(scatter, _iter_matrices(batches, width)), np.zeros((width + 1,) * 2, object)
    )
    remaining = total[np.tril_indices(width + 1)]
    place = 0
    while len(cells := np.flatnonzero(remaining)):
        digits = (remaining + 2 ** (DIGIT_BITS - 1)) % 2**DIGIT_BITS - 2 ** (
            DIGIT_BITS - 1
        )
        yield pa.record_batch(
            {
                "cell": cells,
                "place": np.full(len(cells), place),
                "digit": digits[cells].astype(int),
            }
        )
        remaining = remaining - digits >> DIGIT_BITS
        place = place + 1


def compute_exact_scatter(vectors: DataFrame, width: int) -> np.ndarray:
    """Compute the ``scatter`` matrix of the ``vector`` column across all partitions."""
    digits_df = vectors.mapInArrow(
        partial(_compute_scatter_digits, width),
        "cell bigint, place bigint, digit bigint",
    )
    cell, place, digit = map(
        np.asarray,
        summarize(digits_df, ["cell", "place"], "sum(digit)").toArrow().columns,
    )
    lower, (rows, columns) = np.zeros((width + 1,) * 2, object), np.tril_indices(
        width + 1
    )
    np.add.at(
        lower,
        (rows[cell], columns[cell]),
        digit.astype(object) << (DIGIT_BITS * place).astype(object),
    )
    return lower + np.tril(lower, -1).T


def _compute_identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Whiten the vectors in a second pass and return the maximum deviation of their covariance from the identity."""
    broadcast_model = share(vectors.sparkSession, model)
    size = len(model.variances) + 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for matrix in _iter_matrices(batches, len(broadcast_model.value.sums)):
            augmented = np.column_stack(
                [broadcast_model.value.apply(matrix), np.ones(len(matrix))]
            )
            total += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    moments_df = summarize(
        vectors.mapInArrow(compute_moments, "cell bigint, moment double"),
        ["cell"],
        "sum(moment) AS moment",
    )
    means = (
        moments_df.toArrow().sort_by("cell")["moment"].to_numpy().reshape(size, size)
        / model.n
    )
    covariance = (means - np.outer(means[-1], means[-1]))[:-1, :-1]
    return float(np.abs(covariance - np.eye(size - 1)).max())


def fit_whitening(df: DataFrame, n_components: int) -> WhiteningModel:
    """Fit up to ``n_components`` principal components on the distinct values of the integer array column ``vector``.

    Vectors are deduplicated, with a map-side combine before the shuffle. Vectors that are null or contain a null
    are skipped, and shorter ones are zero-padded. A direction with zero variance at double precision cannot be
    whitened, so n distinct vectors yield at most n - 1 components and an empty table yields none. Each axis is
    oriented so that its largest-magnitude entry is positive.
    """
    valid_df = df.where(NO_NULL_COMPONENTS_EXPR).selectExpr(
        "CAST(vector AS ARRAY<BIGINT>) AS vector"
    )
    width = valid_df.selectExpr("max(size(vector))").first()[0] or 0
    if width > MAX_DIMENSIONS:
        raise SizeLimitExceededError(
            f"a vector has more than {MAX_DIMENSIONS:,} dimensions"
        )
    padded_expr = f"concat(vector, array_repeat(0L, {width} - size(vector))) AS vector"
    distinct_df = materialize(valid_df.selectExpr(padded_expr).distinct())

    products = compute_exact_scatter(distinct_df, width)
    n, sums = products[-1, -1], products[-1, :-1]
    covariance = (
        (n * products[:-1, :-1] - np.outer(sums, sums)) / max(n, 1) ** 2
    ).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    selected = np.flatnonzero(
        variances > 4 * width * np.finfo(float).eps * variances.max(initial=0)
    )[::-1][:n_components]
    signs = [np.sign(max(axis, key=abs)) for axis in axes.T[selected]]
    model = WhiteningModel(
        n,
        sums.tolist(),
        axes[:, selected] * signs,
        variances[selected],
        float(covariance.trace()),
    )
    return (
        model._replace(identity_error=_compute_identity_error(distinct_df, model))
        if len(selected)
        else model
    )


def with_deviation(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``exact_deviation``, n^2 times the squared distance from the mean. Drops the same rows as ``whiten``.

    The value overflows 64 bits at a few million vectors, so it is a decimal. It is null only if it exceeds 38 digits.
    """
    broadcast_model = share(df.sparkSession, model)

    @arrow_udf(f"decimal({MAX_DIGITS})")
    def deviation(vectors: pa.Array) -> pa.Array:
        deviations = broadcast_model.value.deviations(
            to_padded_matrix(vectors, len(broadcast_model.value.sums))
        )
        return pa.array(
            np.where(deviations < 10**MAX_DIGITS, deviations, None),
            pa.decimal128(MAX_DIGITS),
        )

    return df.where(NO_NULL_COMPONENTS_EXPR).withColumn(
        "exact_deviation", deviation("vector")
    )


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add the array column ``whitened``: the centred ``vector`` projected onto each axis, in standard deviations.

    Rows whose vector is null or contains a null are dropped. All others are kept, including duplicates and null
    ids. Vectors are zero-padded or truncated to the model's dimension count.
    """
    broadcast_model = share(df.sparkSession, model)

    @arrow_udf("array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        components = broadcast_model.value.apply(
            to_padded_matrix(vectors, len(broadcast_model.value.sums))
        )
        return to_list_array(
            components.ravel(), np.arange(len(vectors) + 1) * components.shape[1]
        )

    return df.where(NO_NULL_COMPONENTS_EXPR).withColumn(
        "whitened", whitened.asNondeterministic()("vector")
    )
