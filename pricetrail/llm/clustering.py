"""Clusters of whole-number vectors around centroids, exact whatever the partitioning.

Vectors are packed in blocks once. A block keeps, per dimension, the values that
occur in it, and each vector as places in those lists. A round then tabulates
the squared difference of every such value to every centroid; a vector's distance is a sum of
table entries. Tasks hand back sums per centroid, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.storage import settle
from pricetrail.session import ship_package

#: Vectors of a block. Their distinct values bound the size of a round's tables.
BLOCK_ROWS = 4096
#: Scaled components stay below this size, so that squared distances and a task's sums fit 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, dims: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """`id` and `v`, each component x as floor(scale * x).

    Rows with another number of components, or with one that is null or not finite, are left out.
    """
    x = F.col(vector_col)
    fits = (F.size(x) == dims) & F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return vectors.filter(x.isNotNull() & fits).select(
        F.col(id_col).alias("id"), F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v")
    )


def first_centroids(whole: DataFrame, k: int, seed: int) -> np.ndarray:
    """The `k` vectors whose ids have the smallest digests; equal ids are ordered by their vectors."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = whole.select(digest.alias("digest"), "v").orderBy("digest", "v").limit(k).collect()
    return np.array([row["v"] for row in chosen], np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            v = part.column(1).flatten().to_numpy().reshape(len(part), -1)
            if np.abs(v).max(initial=0) >= LARGEST:
                raise ValueError(f"vector components must be smaller than {LARGEST} after scaling")
            values, places = zip(*(np.unique(column, return_inverse=True) for column in v.T))
            cells = {
                "ids": pa.array([part.column(0).to_pylist()], pa.list_(part.schema.field(0).type)),
                "values": pa.array([np.concatenate(values)], pa.list_(pa.int64())),
                "sizes": pa.array([[len(x) for x in values]], pa.list_(pa.int32())),
                "places": pa.array([np.array(places, np.uint16).tobytes()], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(cells)


@dataclass
class Block:
    """The packed vectors of one row: `values[first[d] + places[d, i]]` is component `d` of vector `i`."""

    ids: pa.Array
    values: np.ndarray
    first: np.ndarray
    places: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            for i in range(len(batch)):
                ids, values, sizes = (batch.column(c)[i].values for c in range(3))
                sizes = sizes.to_numpy()
                places = np.frombuffer(batch.column(3)[i].as_buffer(), np.uint16).reshape(len(sizes), -1)
                yield cls(ids, values.to_numpy(), np.cumsum(sizes) - sizes, places)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid (the first of equally near ones) and squared distance."""
        dimension = np.searchsorted(self.first, np.arange(len(self.values)), side="right") - 1
        table = (self.values[:, None] - centroids.T[dimension]) ** 2
        total = np.zeros((self.places.shape[1], len(centroids)), np.int64)
        for start, place in zip(self.first, self.places):
            total += table[start + place.astype(np.int64)]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def vectors(self) -> np.ndarray:
        return self.values[self.first[:, None] + self.places].T


def _next_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""

    def sums(batches):
        total = np.zeros_like(centroids)
        counts = np.zeros(len(centroids), np.int64)
        for block in Block.read(batches):
            cluster, _ = block.nearest(centroids)
            order = np.argsort(cluster, kind="stable")
            found, start = np.unique(cluster[order], return_index=True)
            total[found] += np.add.reduceat(block.vectors()[order], start)
            counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {
                "cluster": pa.array(used, pa.int32()),
                "n": pa.array(counts[used]),
                "total": pa.array(list(total[used]), pa.list_(pa.int64())),
            }
        )

    per_task = blocks.mapInArrow(sums, "cluster int, n long, total array<long>")
    exact = [F.sum(F.col("total")[d].cast("decimal(38,0)")) for d in range(centroids.shape[1])]
    after = centroids.copy()
    for row in per_task.groupBy("cluster").agg(F.sum("n"), F.array(*exact)).collect():
        after[row[0]] = [int(total) // row[1] for total in row[2]]
    return after


@dataclass
class Clusters:
    """`vectors` holds `id`, `cluster` and squared `distance`; `centroids` one row per cluster number."""

    vectors: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    rounds: int,
    dims: int,
    scale: int = 1024,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clusters:
    """Assign every vector to the nearest of `k` centroids after `rounds` of moving them.

    Components become whole numbers, floor(scale * x), and all arithmetic is
    exact, so results do not depend on how the rows are dealt. The first centroids are the vectors of
    the ids with the smallest digests of seed and id. Among equally near centroids
    the smaller number wins.

    Left out are vectors that are null, have another length than `dims`, or hold a
    null or a number that is not finite. Repeated rows count each; a null id is an
    id like others. With fewer than `k` vectors there are fewer centroids; an empty table gives no
    rows. Other columns are ignored. A scaled component of 2^26 or more is an error.
    """
    ship_package(vectors.sparkSession)
    whole = whole_vectors(vectors, dims, scale, id_col, vector_col)
    id_type = whole.schema["id"].dataType.simpleString()
    centroids = first_centroids(whole, k, seed)
    if not len(centroids):
        nothing = whole.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return Clusters(nothing, centroids)
    blocks = settle(
        whole.mapInArrow(_pack, f"ids array<{id_type}>, values array<long>, sizes array<int>, places binary"), "vector_blocks"
    )
    for _ in range(rounds):
        centroids = _next_centroids(blocks, centroids)
    final = centroids

    def assign(batches):
        for block in Block.read(batches):
            cluster, distance = block.nearest(final)
            yield pa.RecordBatch.from_arrays([block.ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = blocks.mapInArrow(assign, f"id {id_type}, cluster int, distance long")
    return Clusters(settle(assigned, "vector_clusters"), final)
