"""The response store: replay-safe keyed upserts on Parquet, with compaction.

Each micro-batch is written into its own ``batch_id=N`` partition with
dynamic partition overwrite, so rewriting a batch (a replay after a restart)
replaces its earlier copy instead of adding to it. Reading the store keeps,
per key, the row that sorts last by the store's order columns, which is what
a keyed upsert leaves behind. A store belongs to one streaming checkpoint,
because batch ids restart with a new checkpoint.

Compaction is a job of its own. It folds finished batches into buckets of
current rows, parted by a hash of the key, and rewrites only the buckets whose
keys have new rows. A new version of the bucket list then takes effect at once:
readers take the newest complete one and the batches that it does not cover.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe.session import glob, made_here, remove_made

BATCH_COLUMN = "batch_id"


def write_batches(batches: DataFrame, path: str, by: str = BATCH_COLUMN) -> None:
    """Write rows into the partitions that their column ``by`` names.

    Only the partitions present in ``batches`` are replaced; others stay.
    """
    (
        batches.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )


def write_batch(batch: DataFrame, path: str, batch_id: int, by: str = BATCH_COLUMN) -> None:
    """Write one micro-batch as batch ``batch_id``, replacing any earlier copy."""
    write_batches(batch.withColumn(by, F.lit(batch_id).cast("bigint")), path, by)
    made_here(f"{path}/{by}={batch_id}")


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every stored row, with ``batch_id`` typed as bigint.

    ``schema`` lists the stored columns without ``batch_id``.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).parquet(path)


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: the whole row that is greatest by ``order``.

    ``max_by`` keeps the entire winning row, nulls included, and combines
    partially before the shuffle on ``key``, so even a key written very
    often costs one small record per map task.
    """
    columns = list(columns or rows.columns)
    winner = F.max_by(F.struct(*columns), F.struct(*order)).alias("row")
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(winner).select("row.*")


@dataclass(frozen=True)
class Version:
    """A state of the compacted rows: the folder of each bucket, and the batches that they cover."""

    number: int
    buckets: int
    first: int
    last: int
    folders: dict[int, str]

    def covers(self, batch: int) -> bool:
        return self.first <= batch <= self.last


NOTHING = Version(-1, 0, 0, -1, {})


@dataclass(frozen=True)
class KeyedStore:
    """A store's folders and columns, and what makes a key's row the current one.

    ``schema`` lists the stored columns without the batch column ``by``.
    """

    batches: str
    compacted: str
    schema: T.StructType
    order: Sequence[str] = (BATCH_COLUMN, "written_at")
    by: str = BATCH_COLUMN
    key: str = "Identifier"

    def versions(self, spark: SparkSession) -> list[int]:
        """Numbers of all complete versions, the newest one last."""
        return sorted(int(marker.split("/")[-2]) for marker in glob(spark, f"{self.compacted}/versions/*/_SUCCESS"))

    def version(self, spark: SparkSession, number: int) -> Version:
        rows = spark.read.parquet(f"{self.compacted}/versions/{number}").collect()  # one for each bucket
        return Version(number, rows[0].buckets, rows[0].first, rows[0].last, {row.bucket: row.folder for row in rows})

    def newest(self, spark: SparkSession) -> Version:
        numbers = self.versions(spark)
        return self.version(spark, numbers[-1]) if numbers else NOTHING

    def batch_numbers(self, spark: SparkSession) -> list[int]:
        """Numbers of all batches that have a folder."""
        return sorted(int(folder.rsplit("=", 1)[1]) for folder in glob(spark, f"{self.batches}/{self.by}=*"))

    def bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def rows(self, spark: SparkSession, folders: Sequence[str], batches: Sequence[int]) -> DataFrame:
        """Stored rows in bucket ``folders`` and ``batches``; several may have the same key."""
        full = T.StructType([*self.schema, T.StructField(self.by, T.LongType())])
        reader = spark.read.schema(full)
        parts = [reader.parquet(*folders)] if folders else []
        if batches:
            parts.append(reader.option("basePath", self.batches).parquet(*(f"{self.batches}/{self.by}={n}" for n in batches)))
        return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], full)

    def current(self, spark: SparkSession, keys: Sequence[str] | None = None) -> DataFrame:
        """The current row of every key, or of the few ``keys`` given.

        Only the buckets of those keys are read, and the batches that are not
        compacted yet.
        """
        version = self.newest(spark)
        folders, fresh = version.folders, [n for n in self.batch_numbers(spark) if not version.covers(n)]
        if keys is None:
            return latest_per_key(self.rows(spark, list(folders.values()), fresh), self.key, self.order)
        if folders:
            wanted = spark.createDataFrame([(key,) for key in keys], f"{self.key} string").select(self.bucket(version.buckets).alias("bucket"))
            folders = {row.bucket: folders[row.bucket] for row in wanted.distinct().collect() if row.bucket in folders}
        rows = self.rows(spark, list(folders.values()), fresh)
        return latest_per_key(rows.where(F.col(self.key).isin(*keys)), self.key, self.order)

    def compact(self, spark: SparkSession, buckets: int = 64) -> Version:
        """Fold all batches that are complete now into the buckets, and return the version in effect.

        Nothing waits for this job: batches written meanwhile are read as they
        are until the next run. A batch written again after it was folded in
        changes nothing. Run one compaction of a store at a time. The first one
        fixes the number of ``buckets``; a bucket should fit one task.
        """
        before = self.newest(spark)
        fresh = [n for n in self.batch_numbers(spark) if not before.covers(n)]
        if not fresh:
            return before
        number, buckets = before.number + 1, before.buckets or buckets
        added = self.rows(spark, [], fresh)
        changed = [row.bucket for row in added.where(F.col(self.key).isNotNull()).select(self.bucket(buckets).alias("bucket")).distinct().collect()]
        rows = self.rows(spark, [before.folders[b] for b in changed if b in before.folders], fresh)
        target = f"{self.compacted}/rows/{number}"
        latest = latest_per_key(rows, self.key, self.order).withColumn("bucket", self.bucket(buckets))
        latest.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
        folders = before.folders | {b: made_here(f"{target}/bucket={b}") for b in changed}
        first, last = min(fresh[0], before.first), max(fresh[-1], before.last)
        listed = [(b, folder, buckets, first, last) for b, folder in folders.items()]
        if listed:
            table = spark.createDataFrame(listed, "bucket int, folder string, buckets int, first bigint, last bigint")
            table.coalesce(1).write.mode("overwrite").parquet(made_here(f"{self.compacted}/versions/{number}"))
        return self.newest(spark)

    def replaced(self, spark: SparkSession, keep: int = 1) -> list[str]:
        """Folders that neither the newest version nor the ``keep`` ones before it need.

        A lookup that began before a switch still reads the version before it.
        """
        numbers = self.versions(spark)
        old, kept = numbers[: -keep - 1], [self.version(spark, n) for n in numbers[-keep - 1 :]]
        if len(kept) <= keep:
            return []
        needed = {folder for version in kept for folder in version.folders.values()}
        buckets = {folder for n in old for folder in self.version(spark, n).folders.values()} - needed
        batches = [f"{self.batches}/{self.by}={n}" for n in self.batch_numbers(spark) if kept[0].covers(n)]
        return [*batches, *sorted(buckets), *(f"{self.compacted}/versions/{n}" for n in old)]

    def remove_replaced(self, spark: SparkSession, keep: int = 1) -> list[str]:
        """Remove the ``replaced`` folders that this process wrote, and return the others.

        The scoring job and the compaction job each remove their own. What
        stopped processes left behind is for the operator to remove.
        """
        return [folder for folder in self.replaced(spark, keep) if not remove_made(spark, folder)]
