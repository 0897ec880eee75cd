"""Exact clustering of integer vectors around centroids, by counting bits.

A vector's 64 components are kept as bit planes: one unsigned 64-bit number holds the
lowest bit of all components, the next one their second bit, and so on. The dot product of
two vectors is then a weighted sum of the bits that their planes have in common, so
distances come out exact with ANDs and bit counts alone. Components are counted from the
smallest one of the table, which keeps them from being negative and changes no distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.llm.cluster import ship_package, stored

COMPONENTS = 64
#: Squared distances of components with more bits don't fit into a long.
MOST_BITS = 28
#: Vectors that a task works on at a time.
BLOCK = 4096

Centroids = list[list[int]]


def to_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes (lowest first) of rows of 64 components below 2 to the power ``bits``."""
    found = (values[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    return np.packbits(found.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def component_sums(planes: np.ndarray) -> list[int]:
    """Sum of each component over all rows: bits of one place are counted, then weighted."""
    held = np.ascontiguousarray(planes).view(np.uint8).reshape(len(planes), -1)
    counts = np.unpackbits(held, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    weights = 1 << np.arange(planes.shape[1], dtype=np.int64)
    return (counts.reshape(-1, COMPONENTS) * weights[:, None]).sum(axis=0).tolist()


def dot_products(planes: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Dot product of each row with a centroid, both as bit planes."""
    total = np.zeros(len(planes), np.int64)
    for j in range(planes.shape[1]):
        column = np.ascontiguousarray(planes[:, j])
        for k, plane in enumerate(centroid):
            total += np.bitwise_count(column & plane).astype(np.int64) << (j + k)
    return total


def nearest(planes: np.ndarray, squares: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid (the smaller of equals) and the squared distance."""
    values = np.array(centroids, np.int64)
    sides = to_planes(values, planes.shape[1])
    distances = np.stack([squares - 2 * dot_products(planes, side) + int((value * value).sum())
                          for side, value in zip(sides, values, strict=True)])
    cluster = distances.argmin(axis=0)
    return cluster, distances[cluster, np.arange(len(planes))]


@dataclass
class PlaneTable:
    """Stored vectors as bit planes: ``id, planes, square``, and how to read them."""

    rows: DataFrame
    bits: int
    least: int


def usable(vector: Column) -> Column:
    """Whether a vector has 64 components, none of them null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) == COMPONENTS) & finite, F.lit(False))


def bit_planes(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> PlaneTable:
    """Turn each component x of the usable vectors into floor(scale * x) and store the planes."""
    ship_package(vectors.sparkSession)
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    kept = vectors.where(usable(F.col(vector_column))).select(
        F.col(id_column).cast("long").alias("id"), whole.alias("components"))
    least, most = kept.agg(F.min(F.array_min("components")), F.max(F.array_max("components"))).first()
    least, most = least or 0, most or 0
    bits = max(1, (most - least).bit_length())
    if bits > MOST_BITS:
        raise ValueError(f"components from {least} to {most} are too far apart for exact distances in a long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                values = part.column("components").flatten().to_numpy(zero_copy_only=False)
                values = values.reshape(-1, COMPONENTS) - least
                planes = to_planes(values, bits)
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "planes": pa.array([row.tobytes() for row in planes], pa.binary()),
                    "square": pa.array((values * values).sum(axis=1))})

    return PlaneTable(stored(kept.mapInArrow(pack, "id long, planes binary, square long"), "planes"), bits, least)


def _blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            planes = np.frombuffer(b"".join(part.column("planes").to_pylist()), "<u8").reshape(-1, bits)
            yield part, planes, part.column("square").to_numpy()


def first_centroids(table: PlaneTable, count: int, seed: int) -> Centroids:
    """The ``count`` vectors whose id, written after the seed, has the smallest SHA-256."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = table.rows.orderBy(order.asc_nulls_last(), "planes").limit(count).select("planes").collect()
    return [component_sums(np.frombuffer(r.planes, "<u8").reshape(1, -1)) for r in first]


def cluster_totals(table: PlaneTable, centroids: Centroids) -> dict[int, tuple[int, int, list[int]]]:
    """Per cluster with vectors: their number, summed distances and summed components.

    A task adds up its own vectors first, so one row for each cluster leaves it.
    """
    bits, size = table.bits, len(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((size, 2 + COMPONENTS), object)
        for _, planes, squares in _blocks(batches, bits):
            cluster, distance = nearest(planes, squares, centroids)
            for c in np.unique(cluster):
                mine = cluster == c
                totals[c] += [int(mine.sum()), sum(distance[mine].tolist()), *component_sums(planes[mine])]
        rows = [(c, k, str(x)) for c in range(size) if totals[c, 0] for k, x in enumerate(totals[c])]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)],
                                             ["cluster", "place", "total"])

    sums = (table.rows.select("planes", "square")
            .mapInArrow(add_up, "cluster long, place long, total string")
            .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    found: dict[int, dict[int, int]] = {}
    for row in sums.collect():  # 66 numbers for each cluster
        found.setdefault(row.cluster, {})[row.place] = int(row.total)
    return {c: (t[0], t[1], [t[2 + k] for k in range(COMPONENTS)]) for c, t in found.items()}


def learn_centroids(table: PlaneTable, count: int, rounds: int, seed: int) -> Centroids:
    """Centroids after some rounds of assigning vectors and taking whole-number means.

    A centroid without vectors stays where it is. Components count from ``table.least``.
    """
    centroids = first_centroids(table, count, seed)
    for _ in range(rounds if centroids else 0):
        for c, (n, _, sums) in cluster_totals(table, centroids).items():
            centroids[c] = [x // n for x in sums]
    return centroids


def assign(table: PlaneTable, centroids: Centroids) -> DataFrame:
    """``id, cluster, distance`` of every vector; the distance is squared."""
    bits = table.bits

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, planes, squares in _blocks(batches, bits):
            cluster, distance = nearest(planes, squares, centroids)
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)})

    return table.rows.mapInArrow(place, "id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    count: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024) -> DataFrame:
    """Cluster vectors of 64 components; one row for each usable vector.

    Returns ``id_column, cluster, distance, cluster_inertia, inertia, centroid``: distances are
    squared and exact, the inertias their sums over the cluster and over all vectors, and
    ``centroid`` has whole numbers, as components have after ``floor(scale * x)``. Vectors of
    another length, or with null, infinite or undefined components, give no row; an empty
    table gives none at all. With fewer vectors than ``count``, each starts a cluster.
    Repeated rows are clustered one by one; equal distances go to the smaller cluster number.
    Components so far apart that distances don't fit into a long are an error. Other
    columns are ignored.
    """
    table = bit_planes(vectors, id_column, vector_column, scale)
    centroids = learn_centroids(table, count, rounds, seed)
    totals = cluster_totals(table, centroids) if centroids else {}
    inertia = sum(distance for _, distance, _ in totals.values())
    facts = vectors.sparkSession.createDataFrame(
        [(c, distance, inertia, [x + table.least for x in centroids[c]]) for c, (_, distance, _) in totals.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assign(table, centroids).join(F.broadcast(facts), "cluster")
            .select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
