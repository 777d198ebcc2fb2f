"""Near-duplicate embeddings by shared cells of random directions.

Every vector lies in the cells of the few directions nearest to it. How many it
takes for similar vectors to meet is measured on made partners of sampled vectors,
so a vector travels a handful of times however many there are. Vectors are
compared only within cells, very large ones in blocks, and a pair that meets in
several cells counts in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exchange_analytics.llm.components import connected_components, local_components
from exchange_analytics.llm.staging import materialize

#: Up to so many vectors are all compared with each other.
ONE_CELL = 2000
#: Vectors that the cells are fitted to; all vectors are placed and compared.
SAMPLED_VECTORS = 2000
#: Share of pairs at the very threshold that must meet in a cell.
MEETING = 0.999
#: Larger cells are compared in blocks of about this size.
BLOCK = 8192


class Cells:
    """Random directions, fitted to sampled unit vectors; a vector lies in the ``reach`` nearest cells."""

    def __init__(self, sample: np.ndarray, rows: int, similarity: float):
        self.dimensions = sample.shape[1]
        # Placing a vector and comparing it then both cost about the square root of all rows.
        self.count = 1 if rows <= ONE_CELL or not len(sample) else int(np.ceil(2 * np.sqrt(rows)))
        random = np.random.Generator(np.random.PCG64(11))
        self.directions = random.standard_normal((self.count, self.dimensions))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.offsets, self.reach = np.zeros(self.count), 1
        if self.count == 1:
            return
        sample = sample[np.arange(SAMPLED_VECTORS) % len(sample)]
        aside = random.standard_normal(sample.shape)
        aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        partners = similarity * sample + np.sqrt(max(1 - similarity**2, 0)) * aside
        # Vectors that lean to one side fill cells evenly when seen from their mean, but need more of them to meet.
        fits = []
        for offsets in (self.offsets, self.directions @ sample.mean(axis=0)):
            self.offsets = offsets
            self.reach = self._reach(sample, partners)
            filled = np.bincount(self.place(sample).ravel(), minlength=self.count)
            fits.append((float((filled.astype(float) ** 2).sum()), self.reach, offsets))
        _, self.reach, self.offsets = min(fits, key=lambda fit: fit[:2])

    def _scores(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.directions.T - self.offsets

    def _reach(self, sample: np.ndarray, partners: np.ndarray) -> int:
        """Cells per vector with which nearly all vectors share one with their partner."""
        needed = []
        for start in range(0, len(sample), 200):
            ranks = [
                np.argsort(np.argsort(-self._scores(side[start : start + 200]), axis=1), axis=1) for side in (sample, partners)
            ]
            needed.append(np.maximum(*ranks).min(axis=1) + 1)
        return int(np.quantile(np.concatenate(needed), MEETING, method="higher"))

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The cells of each vector, ascending."""
        nearest = np.argpartition(-self._scores(vectors), self.reach - 1, axis=1)[:, : self.reach]
        return np.sort(nearest, axis=1).astype(np.int32)


def _unit_vectors(packed: list[bytes], dimensions: int, number: str) -> np.ndarray:
    """Vectors of length one; shorter ones are filled with zeros."""
    vectors = np.zeros((len(packed), dimensions))
    for row, values in zip(vectors, packed):
        values = np.frombuffer(values, number)
        row[: len(values)] = values
    vectors /= np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack(number: str):
    """Vectors as bytes of the given kind of number; null where they cannot be compared."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for values in batch.column("vector"):
                vector = None if not values.is_valid else values.values.to_numpy(zero_copy_only=False).astype(number)
                usable = vector is not None and len(vector) and np.isfinite(vector).all() and vector.any()
                packed.append((vector + 0).tobytes() if usable else None)
            yield pa.record_batch({"id": batch.column("id"), "vector": pa.array(packed, pa.binary())})

    return pack


def _place(cells: Cells, number: str):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                own = cells.place(_unit_vectors(part.column("vector").to_pylist(), cells.dimensions, number))
                bounds = np.arange(part.num_rows + 1, dtype=np.int32) * cells.reach
                own = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(own.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, own], names=[*part.schema.names, "cells"])

    return place


def _met_before(one: np.ndarray, other: np.ndarray, cell: int) -> np.ndarray:
    """For rows of cells, whether two share a cell that comes before this one."""
    met = np.zeros(len(one), bool)
    for column in range(one.shape[1]):
        mine = one[:, column]
        open_pairs = np.flatnonzero(~met & (mine < cell))
        if len(open_pairs):
            met[open_pairs] = (other[open_pairs] == mine[open_pairs, None]).any(axis=1)
    return met


def _compare(similarity: float, dimensions: int, number: str):
    """Links within one block of a cell, or between two: counts per vector and a spanning forest."""

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        cell = int(key[0])
        group = group.sort_values(["side", "id"], kind="stable")
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        packed = group["vector"].tolist()
        vectors, sizes = _unit_vectors(packed, dimensions, number), np.array([len(v) for v in packed])
        cells = np.stack(group["cells"].to_list())
        cross = int(np.searchsorted(group["side"].to_numpy(), 1))
        within = cross == len(ids)
        links = np.zeros(len(ids), np.int64)
        component = np.arange(len(ids))
        for start in range(0, cross, 512):
            first = start if within else cross
            i, j = np.nonzero(vectors[start : min(start + 512, cross)] @ vectors[first:].T >= similarity)
            i, j = i + start, j + first
            keep = (i < j) & (sizes[i] == sizes[j])
            i, j = i[keep], j[keep]
            new = ~_met_before(cells[i], cells[j], cell)
            i, j = i[new], j[new]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            # Links to what is already joined add nothing to the components.
            component = local_components(len(ids), np.concatenate([component, i]), np.concatenate([np.arange(len(ids)), j]))
        linked = links > 0
        return pd.DataFrame({"a": ids[linked], "b": ids[component[linked]], "links": links[linked]})

    return compare


def similar_vectors(vectors: DataFrame, similarity: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row ``(vec_id, n_links, component_id, kept)`` per vector.

    Vectors are linked when their cosine, in double precision, is at least
    ``similarity``. A vector that is null, empty or zero, or holds a null or a
    number that is not finite, links with nothing, and so do vectors of
    different lengths and rows without an id. Equal vectors are compared once
    and counted as often as they occur.
    """
    spark = vectors.sparkSession
    # Single-precision input is kept as it came and widened only where it is compared.
    single = vectors.select(vector_col).schema[0].dataType.elementType == T.FloatType()
    kind, number = ("array<float>", "<f4") if single else ("array<double>", "<f8")
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"))
    packed = materialize(source.mapInArrow(_pack(number), "id long, vector binary"), "vectors")
    usable = packed.where("id is not null and vector is not null")
    classes = materialize(
        usable.groupBy("vector").agg(F.min("id").alias("class_id"), F.count("*").alias("copies")), "equal-vectors"
    )
    rows, longest = classes.agg(F.count("*"), F.max(F.octet_length("vector"))).first()
    dimensions = (longest or 0) // np.dtype(number).itemsize
    one_in = -(-rows // SAMPLED_VECTORS) or 1
    sampled = classes.where(F.pmod(F.xxhash64("class_id"), F.lit(one_in)) == 0).select("vector").toArrow()
    sample = _unit_vectors(sampled.column("vector").to_pylist(), dimensions, number)
    cells = Cells(sample, rows, similarity)

    placed = classes.select(F.col("class_id").alias("id"), "vector", "copies")
    placed = materialize(placed.mapInArrow(_place(cells, number), "id long, vector binary, copies long, cells array<int>"), "cells")
    in_cell = placed.withColumn("cell", F.explode("cells"))
    # One number per cell that takes several blocks; the number of cells bounds them.
    counted = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    per_cell = spark.createDataFrame(counted.where("blocks > 1").collect(), "cell int, blocks int")
    dealt = (
        in_cell.join(F.broadcast(per_cell), "cell", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "cell", "id", "vector", "copies", "cells",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            (F.col("block") > F.col("other")).cast("int").alias("side"),
        )
    )
    compare = _compare(similarity, dimensions, number)
    links = materialize(dealt.groupBy("cell", "low", "high").applyInPandas(compare, "a long, b long, links long"), "vector-links")
    counts = materialize(links.groupBy("a").agg(F.sum("links").alias("links")), "link-counts")
    found = materialize(connected_components(links), "vector-components")
    per_class = (
        classes.join(counts, classes["class_id"] == counts["a"], "left")
        .join(found, classes["class_id"] == found["id"], "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class_id").alias("component"),
        )
    )
    per_class = materialize(per_class, "vector-classes")
    everything = packed.withColumn("vector", F.when(F.col("id").isNotNull(), F.col("vector"))).join(per_class, "vector", "left")
    component = F.coalesce("component", "id")
    return everything.select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked vectors of the ``embeddings`` table at a cosine of 0.9."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
