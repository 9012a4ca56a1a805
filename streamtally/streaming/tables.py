"""Result tables that streaming jobs keep current: rows merged by key, per micro-batch.

Each micro-batch's changes are written as a version of their own, and a reader
merges the versions by key, so a merge costs as much as its changes, whatever the
size of the table. Now and then a merge also writes the whole merged table, from
which later readers start. A version counts only once the merge has also written
its entry in the list of finished ones, so readers see whole versions, a
half-written one is written again when its micro-batch is replayed, and a
micro-batch that was merged before changes nothing. Earlier versions stay on disk
for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "v"
WHOLE_EVERY = 16


class MergedTable:
    """A table at ``path`` with one row per ``keys`` value; null is a value of its own.

    ``rules`` maps each other column to an aggregate over the rows that the
    micro-batches wrote for a key, such as ``F.sum("total")``. The aggregate must
    give the same result when some of the rows were merged before.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], rules: dict[str, Column],
                 whole_every: int = WHOLE_EVERY):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.rules = rules
        self.whole_every = whole_every

    def _finished(self) -> list[tuple[int, bool]]:
        """Every finished version, and whether it is the whole table or one micro-batch's changes."""
        try:
            found = self.spark.read.schema(f"whole boolean, {VERSION} long").parquet(f"{self.path}/finished")
            return sorted((row[VERSION], row["whole"]) for row in found.collect())
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":  # nothing merged yet
                return []
            raise

    def versions(self) -> list[int]:
        return [version for version, whole in self._finished() if not whole]

    def _read(self, kind: str, versions: Sequence[int]) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.path}/{kind}").parquet(
            *[f"{self.path}/{kind}/{VERSION}={version}" for version in versions])

    def merged(self, rows: DataFrame) -> DataFrame:
        """One row for each key, from rows with a version ``v``."""
        return rows.groupBy(*self.keys).agg(*[rule.alias(name) for name, rule in self.rules.items()])

    def current(self, before: int | None = None) -> DataFrame | None:
        """The merged table, or None before the first merge; with ``before``, as that micro-batch found it."""
        found = [(version, whole) for version, whole in self._finished() if before is None or version < before]
        base = max((version for version, whole in found if whole), default=None)
        later = [version for version, whole in found if not whole and (base is None or version > base)]
        parts = [self._read("whole", [base])] if base is not None else []
        parts += [self._read("rows", later)] if later else []
        if not parts:
            return None
        return self.merged(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{kind}/{VERSION}={version}")
        self.spark.range(1, numPartitions=1).select(F.lit(kind == "whole").alias("whole")).write.mode(
            "overwrite").parquet(f"{self.path}/finished/{VERSION}={version}/kind={kind}")

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch's rows; a batch id already merged is ignored."""
        finished = self._finished()
        if (batch_id, False) in finished:
            return
        self._write(changes, "rows", batch_id)
        base = max((version for version, whole in finished if whole), default=-1)
        if sum(version > base for version, _ in finished) + 1 >= self.whole_every:
            self._write(self.current(), "whole", batch_id)

    def for_each_batch(self):
        """A ``foreachBatch`` function that merges each micro-batch into this table."""
        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            self.merge(batch, batch_id)
        return merge_batch


class UpsertTable(MergedTable):
    """A table in which the last micro-batch that has a key gives its row, as update-mode aggregations need."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], whole_every: int = WHOLE_EVERY):
        super().__init__(spark, path, keys, {}, whole_every)

    def merged(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in (*self.keys, VERSION)]
        newest = F.max_by(F.struct(*others), VERSION).alias("_newest")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, *[F.col("_newest")[c].alias(c) for c in others])
