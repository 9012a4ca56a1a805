"""Links and groups of vectors that point almost the same way, by an exact metric range join.

On vectors of length 1 a least cosine is a greatest distance. Pivots part the
vectors into cells, each vector in the cell of its nearest pivot. By the
triangle inequality a vector can only have a partner in another cell if it lies
within the greatest distance of the border between the two; it is compared with
such cells and its own, and with no others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import connected_components, reliable
from streamtally.llm.near_duplicates import in_runs

MIN_COSINE = 0.93
BLOCK_ROWS = 1_000
MAX_PIVOTS = 256


def has_direction(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not all zero, every part a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal size as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def choose_pivots(vectors: DataFrame, block_rows: int) -> dict[int, np.ndarray]:
    """Pivots for each size of vector: about one for each ``block_rows`` of the largest label."""
    sizes = vectors.groupBy("label", F.size("vector").alias("size")).count()
    largest = {r["size"]: r["rows"] for r in sizes.groupBy("size").agg(F.max("count").alias("rows"))
               .orderBy(F.desc("rows")).limit(16).collect()}
    pivots = {}
    for size, rows in largest.items():
        count = min(MAX_PIVOTS, -(-rows // block_rows))
        found = (vectors.filter(F.size("vector") == size).orderBy(F.xxhash64("id")).select("vector")
                 .limit(count).toArrow().column("vector"))
        pivots[size] = np.unique(unit_rows(pa.concat_arrays(found.chunks)), axis=0)
    return pivots


def cell_gaps(rows: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's cell, and a lower bound of its distance to every cell (0 for its own)."""
    squares = np.maximum(0, 2 - 2 * rows @ pivots.T)
    home = squares.argmin(1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    gaps = (squares - squares[np.arange(len(rows)), home][:, None]) / (2 * np.maximum(apart, 1e-9))
    gaps[np.arange(len(rows)), home] = 0
    return home, gaps


def add_cells(vectors: DataFrame, pivots: dict[int, np.ndarray], reach: float) -> DataFrame:
    """Add ``cell`` and ``near``, the cells that can hold a vector within ``reach``."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                if size in shared.value:
                    home, gaps = cell_gaps(unit_rows(part.column("vector")), shared.value[size])
                    near = [np.flatnonzero(row <= reach + 1e-9).astype(np.int32) for row in gaps]
                else:
                    home, near = np.zeros(part.num_rows, np.int64), [np.zeros(1, np.int32)] * part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(home.astype(np.int32)), pa.array(near, pa.list_(pa.int32()))],
                    names=[*part.schema.names, "cell", "near"])

    rows = vectors.select("id", "label", F.size("vector").alias("size"), F.col("vector").cast("array<double>"))
    return rows.mapInArrow(placed, "id long, label string, size int, vector array<double>, cell int, near array<int>")


def comparison_tasks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Each vector with the ``task`` of every comparison it takes part in, and its ``side`` there.

    A cell's vectors are dealt into blocks of about ``block_rows``, and each pair
    of blocks that can have links is one task, so a task's size is bounded.
    """
    cells = rows.groupBy("label", "size", "cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    there = cells.select(F.col("label").alias("_label"), F.col("size").alias("_size"), F.col("cell").alias("_cell"), "blocks")
    same = (F.col("label") == F.col("_label")) & (F.col("size") == F.col("_size"))
    dealt = rows.join(there, same & (F.col("cell") == F.col("_cell"))).withColumn(
        "side", F.xxhash64("cell", F.pmod(F.xxhash64("id"), F.col("blocks")))).drop("_label", "_size", "_cell", "blocks")
    return (dealt.withColumn("near", F.explode("near"))
            .join(there, same & (F.col("near") == F.col("_cell")))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("other", F.xxhash64("near", F.col("block").cast("long")))
            .select("id", "vector", "side", (F.col("side") == F.col("other")).alias("within"), F.xxhash64(
                "label", "size", F.least("side", "other"), F.greatest("side", "other")).alias("task")))


def links_in_task(rows: np.ndarray, sides: np.ndarray, within: bool, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """How many links each row has, and the first row of its connected part."""
    linked = rows @ rows.T >= min_cosine
    if within:
        np.fill_diagonal(linked, False)
    else:
        linked &= sides[:, None] != sides[None, :]
    counts = linked.sum(1)
    a, b = np.nonzero(linked)
    part = np.arange(len(rows))
    starts = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])[:len(a)])
    while len(a):
        least = part.copy()
        least[a[starts]] = np.minimum(part[a[starts]], np.minimum.reduceat(part[b], starts))
        least = least[least]
        if (least == part).all():
            break
        part = least
    return counts, part


def link_similar_vectors(df: DataFrame, key: str, vector: str, label: str, min_cosine: float = MIN_COSINE,
                         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and not null, their sizes
    are equal and their cosine, in double precision, is ``min_cosine`` or more.
    ``n_links`` counts the linked others, ``component_id`` is the least key that
    links lead to, itself included, and ``kept`` marks the rows that have it as
    key. A vector that is null, zero or holds a null or non-finite part has no
    links. Keys are whole numbers; rows with equal keys are one vector and get
    the same answer, and a null key has no links. Other columns are ignored.
    """
    usable = df.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & has_direction(F.col(vector)))
    vectors = usable.groupBy(F.col(key).alias("id")).agg(F.min(F.struct(
        F.col(label).cast("string").alias("label"), F.col(vector).alias("vector"))).alias("row")).select("id", "row.*")
    reach = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))
    rows = reliable(add_cells(vectors, choose_pivots(vectors, block_rows), reach))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in in_runs(batches, "task"):
            ids = task.column("id").to_numpy()
            order = np.argsort(ids)
            ids = ids[order]
            vectors = task.column("vector").combine_chunks()
            vectors = vectors if isinstance(vectors, pa.Array) else pa.concat_arrays(vectors.chunks)
            counts, part = links_in_task(unit_rows(vectors)[order], task.column("side").to_numpy()[order],
                                         task.column("within")[0].as_py(), min_cosine)
            some = counts > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[part[some]]), pa.array(counts[some])],
                                             names=["id", "first", "links"])

    found = reliable(comparison_tasks(rows, block_rows).repartition("task").sortWithinPartitions("task")
                     .mapInArrow(compared, "id long, first long, links long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = counts.join(connected_components(found, "id", "first"), F.col("id") == F.col("node"), "left")
    return (df.select(F.col(key).alias("_key")).join(groups, F.col("_key") == F.col("id"), "left")
            .select(F.col("_key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "_key").cast("long").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
