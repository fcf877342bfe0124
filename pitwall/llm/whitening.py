"""Whiten embedding vectors: turn them to their main directions and scale each to variance 1.

Every partition keeps the spectrum of its vectors' covariance up to date by rank-one updates. The
spectra of partitions are merged the same way, a hundred at a time. A last pass over all vectors
refines the result: their covariance within the found directions is summed up in Spark, and its
eigenvectors correct what rounding left (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.spectrum import Spectrum

#: Spectra that one task merges.
MERGED = 128
#: Directions with a smaller share of the variance are rounding, not data.
LEAST_SHARE = 1e-12
#: Larger entries, which squaring would take beyond double precision, count as not finite.
LARGEST = 1e150
SPECTRUM = "dimension bigint, part bigint, n bigint, sums array<double>, values array<double>, vectors array<double>"


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with these ``sums`` by dimension; ``components`` holds one direction a row, with
    their ``variances`` in falling order and the ``total`` variance of all directions.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, vector: Column) -> Column:
        """A column with the whitened entries of a usable vector, one for each component."""
        mean, turn = self.sums / max(self.n, 1), self.components.T / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                found = (_matrix(batch) - mean) @ turn
                yield _lists(found)

        return whiten(vector)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(matrix.ravel(), pa.float64()))


def usable(vector: Column) -> Column:
    """Whether a vector and all its entries are present and finite, and there is at least one."""
    finite = F.forall(vector, lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < LARGEST))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _spectra(spectra: dict[int, Spectrum], part: int) -> pa.RecordBatch:
    rows = [
        {"dimension": dimension, "part": part, "n": found.n, "sums": found.sums, "values": found.values, "vectors": found.vectors.ravel()}
        for dimension, found in spectra.items()
    ]
    kinds = {"sums": pa.list_(pa.float64()), "values": pa.list_(pa.float64()), "vectors": pa.list_(pa.float64())}
    names = ("dimension", "part", "n", "sums", "values", "vectors")
    return pa.RecordBatch.from_arrays([pa.array([row[name] for row in rows], kinds.get(name, pa.int64())) for name in names], names)


def _decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spectra: dict[int, Spectrum] = {}
    for batch in batches:
        vectors = batch["vector"]
        lengths = vectors.value_lengths().to_numpy()
        for dimension in np.unique(lengths).tolist():
            rows = _matrix(vectors.filter(pa.array(lengths == dimension)))
            spectra.setdefault(dimension, Spectrum(dimension)).add(rows)
    yield _spectra(spectra, TaskContext.get().partitionId())


def _merged(rows: list[dict]) -> dict[int, Spectrum]:
    merged: dict[int, Spectrum] = {}
    for row in sorted(rows, key=lambda row: row["part"]):
        dimension, one = row["dimension"], Spectrum(row["dimension"])
        one.n, one.sums, one.values = row["n"], np.array(row["sums"]), np.array(row["values"])
        one.vectors = np.array(row["vectors"]).reshape(dimension, dimension)
        if dimension in merged:
            merged[dimension].merge(one)
        else:
            merged[dimension] = one
    return merged


def _merge_group(rows: pa.Table) -> pa.Table:
    merged = _merged(rows.to_pylist())
    return pa.Table.from_batches([_spectra(merged, rows["part"][0].as_py() // MERGED)])


def _sums_of_squares(turn: Callable[[np.ndarray], np.ndarray], size: int) -> Callable:
    """The entries of the sum over all vectors of each turned vector's product with itself."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            turned = turn(_matrix(batch["vector"]))
            total += turned.T @ turned
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "value"])

    return add


def _scatter(vectors: DataFrame, turn: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    parts = vectors.mapInArrow(_sums_of_squares(turn, size), "place bigint, value double")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toArrow()
    return rows["value"].to_numpy().reshape(size, size)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """The main directions of all usable vectors in the column ``vector`` (array of doubles).

    Vectors that are not ``usable`` are left out, and so are those of another length than most.
    Repeated rows count again. There are fewer components than asked for if the vectors vary in
    fewer directions, and none without vectors.
    """
    vectors = vectors.select("vector").where(usable(F.col("vector")))
    spectra = vectors.mapInArrow(_decompose, SPECTRUM)
    for _ in range(2):  # leaves one spectrum for each 16,384 partitions
        group = F.floor(F.col("part") / MERGED).alias("group")
        spectra = spectra.groupBy("dimension", group).applyInArrow(_merge_group, SPECTRUM)
    merged = _merged(spectra.toArrow().to_pylist())
    if not merged:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    found = merged[max(merged, key=lambda dimension: (merged[dimension].n, dimension))]
    mean, directions, size = found.sums / found.n, found.vectors, len(found.sums)
    vectors = vectors.where(F.size("vector") == size)
    refined, turn = np.linalg.eigh(_scatter(vectors, lambda rows: (rows - mean) @ directions, size) / found.n)
    total = float(refined.sum())
    main = [n for n in range(size - 1, -1, -1) if refined[n] > LEAST_SHARE * total][:components]
    return Whitening(found.n, found.sums, (directions @ turn[:, main]).T, refined[main], total)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    size = len(whitening.variances)
    if not size:
        return 0.0
    mean, turn = whitening.sums / whitening.n, whitening.components.T / np.sqrt(whitening.variances)
    vectors = vectors.select("vector").where(usable(F.col("vector")) & (F.size("vector") == len(mean)))
    scatter = _scatter(vectors, lambda rows: (rows - mean) @ turn, size)
    return float(np.abs(scatter / whitening.n - np.eye(size)).max())


def whitened(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """The usable rows of ``vectors`` that have the fitted length, each with all its columns as ``row``
    and its ``whitened`` entries. An empty table gives no rows.
    """
    rows = vectors.where(usable(F.col("vector")) & (F.size("vector") == len(whitening.sums)))
    return rows.select(F.struct("*").alias("row"), whitening.apply(F.col("vector")).alias("whitened"))
