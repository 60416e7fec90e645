"""Stored result tables: task-tagged tables, versioned tables and batch-tagged logs.

* Task-tagged tables are saved run by run; readers take each task's latest
  complete run, so a re-run replaces all of a task's rows and other tasks stay
  untouched.
* A versioned table is a folder of versions ``v00000001``…; readers take the
  highest one that Spark has finished, so they never see a half-written table
  and a crash at any point leaves the version before current.
* Batch logs hold one partition per micro-batch id, overwritten on replay,
  which makes stream sinks idempotent.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a complete folder its final name, so that readers see all of its files at once."""
    fs, old = _fs(spark, source)
    new = _fs(spark, target)[1]
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"{source} can't be moved to {target}")


def finished(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers of the folders ``<prefix><number>`` under ``root`` that Spark wrote to the end."""
    fs, folder = _fs(spark, root)
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    found = [name for name in names if name.startswith(prefix) and name[len(prefix):].isdigit()]
    return [int(name[len(prefix):]) for name in found if path_exists(spark, f"{root}/{name}/_SUCCESS")]


class TaskRuns:
    """Result tables of a job, saved run by run under ``root``.

    A run writes all its tables to a folder that no other run can have,
    ``run=<number>-<random part>``, and last the list of its tasks, which publishes them at
    once.  A task's rows are those of its latest published run, none included, so a re-run
    replaces everything and a failed one changes nothing.  Runs that start together may share
    a number; each keeps its tasks, and the random part decides between them for a task of both.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def published(self) -> list[str]:
        """Names of all complete runs, in their order."""
        fs, folder = _fs(self.spark, self.root)
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        runs = [name.removeprefix("run=") for name in names if name.startswith("run=")]
        return sorted(run for run in runs if path_exists(self.spark, f"{self.root}/run={run}/tasks/_SUCCESS"))

    def publish(self, tables: dict[str, DataFrame], task_ids: list[int]) -> None:
        earlier = self.published()
        number = int(earlier[-1].split("-")[0]) + 1 if earlier else 1
        folder = f"{self.root}/run={number:08d}-{uuid4().hex}"
        for name, rows in tables.items():
            rows.write.parquet(f"{folder}/{name}")
        tasks = self.spark.createDataFrame([(task_id,) for task_id in task_ids], "task_id int")
        tasks.coalesce(1).write.parquet(f"{folder}/tasks")

    def _read(self, name: str, schema: T.StructType, runs: list[str]) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
        if not runs:
            return self.spark.createDataFrame([], full)
        paths = [f"{self.root}/run={run}/{name}" for run in runs]
        return self.spark.read.schema(full).option("basePath", self.root).parquet(*paths)

    def _latest(self, runs: list[str], task_ids: list[int] | None = None) -> DataFrame:
        """The run of each task that holds its rows."""
        tasks = self._read("tasks", T.StructType([T.StructField("task_id", T.IntegerType())]), runs)
        if task_ids is not None:
            tasks = tasks.where(F.col("task_id").isin(task_ids))
        return tasks.groupBy("task_id").agg(F.max("run").alias("run"))

    def read(self, name: str, schema: T.StructType, task_ids: list[int] | None = None) -> DataFrame:
        """The current rows of one table, of all tasks or those given; reads no run that a later one replaced wholly."""
        latest = self._latest(self.published(), task_ids)
        needed = sorted(row["run"] for row in latest.select("run").distinct().collect())
        rows = self._read(name, schema, needed)
        return rows.join(latest, ["task_id", "run"], "left_semi").select(*schema.names)

    def replaced(self) -> list[str]:
        """Folders of complete runs that no task needs any more, for whoever cleans up the storage."""
        runs = self.published()
        needed = {row["run"] for row in self._latest(runs).select("run").distinct().collect()}
        return [f"{self.root}/run={run}" for run in runs if run not in needed]


class VersionedTable:
    """A table published as whole versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def latest_version(self) -> int:
        return max(finished(self.spark, self.root, "v"), default=0)

    def version_path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def current(self) -> DataFrame:
        version = self.latest_version()
        if version == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.version_path(version))

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next version, which is current once it is complete."""
        version = self.latest_version() + 1
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(self.version_path(version))
        return version


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``target`` with the same key; new keys are added."""
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``target`` plus the distinct rows of ``rows`` whose key it lacks."""
    new = rows.select(*target.columns).dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new)


def replace_groups(target: DataFrame, fresh: DataFrame, group_keys: list[str],
                   touched: DataFrame | None = None) -> DataFrame:
    """Every touched group is replaced wholly by its ``fresh`` rows; other groups stay.

    ``touched`` defaults to the groups present in ``fresh``; pass it when a
    touched group may have no fresh rows and must then vanish.
    """
    groups = fresh.select(*group_keys).distinct() if touched is None else touched.select(*group_keys).distinct()
    kept = target.join(groups, group_keys, "left_anti")
    return kept.unionByName(fresh.select(*target.columns))


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Overwrite micro-batch ``batch_id``'s partition of a batch log (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches of a log with their ``batch_id``; empty when nothing was written."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


class BatchLog:
    """A micro-batch log with periodic compaction.

    Batch *b* is written to ``gen=<c>/batch_id=<b>/`` (partitioned further by
    ``prune_col`` when given, so reads of a few days or hours skip the rest).
    Compaction at cut *c* folds every batch before *c* into
    ``_snapshots/cut=<c>/``, which counts once it is complete; later batches go to the new generation folder, so reads touch one snapshot and
    at most one generation of recent batches.  Snapshot rows keep the
    ``batch_id`` that produced them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, prune_col: str | None = None,
                 derive=None):
        """``derive`` adds ``prune_col`` to written rows when it is not one of their own columns."""
        self.spark, self.root, self.schema, self.prune_col = spark, root.rstrip("/"), schema, prune_col
        self.derive = derive
        self.full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])

    def cut(self) -> int:
        return max(finished(self.spark, f"{self.root}/_snapshots", "cut="), default=0)

    def _writer(self, df: DataFrame):
        w = df.write.mode("overwrite")
        return w.partitionBy(self.prune_col) if self.prune_col else w

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write batch ``batch_id``, few files per ``prune_col`` value; several tasks share a large one."""
        out = (self.derive(df) if self.derive else df).select(*[f.name for f in self.schema.fields])
        if self.prune_col:
            out = out.hint("rebalance", F.col(self.prune_col))
        self._writer(out).parquet(f"{self.root}/gen={self.cut()}/batch_id={batch_id}")

    def read(self, before: int | None = None, only: list | None = None, upto: int | None = None) -> DataFrame:
        """Rows of batches before ``before`` (or up to ``upto``), snapshot included, with ``batch_id``.

        ``only`` keeps the listed values of ``prune_col``, pruning folders.
        """
        cut = self.cut()
        parts = []
        snap = f"{self.root}/_snapshots/cut={cut}"
        if cut > 0 and path_exists(self.spark, snap):
            parts.append(self.spark.read.schema(self.full).parquet(snap))
        gen = f"{self.root}/gen={cut}"
        if path_exists(self.spark, gen):
            recent = self.spark.read.schema(self.full).parquet(gen)
            if before is not None:
                recent = recent.where(F.col("batch_id") < before)
            if upto is not None:
                recent = recent.where(F.col("batch_id") <= upto)
            parts.append(recent)
        if not parts:
            return self.spark.createDataFrame([], self.full)
        cols = [f.name for f in self.full.fields]
        out = parts[0].select(*cols) if len(parts) == 1 else parts[0].select(*cols).unionByName(parts[1].select(*cols))
        if only is not None and self.prune_col:
            out = out.where(F.col(self.prune_col).isin(only))
        return out

    def compact(self, cut: int, fold) -> None:
        """Fold batches before ``cut`` with ``fold`` (rows with ``batch_id`` in, rows with ``batch_id`` out)."""
        if cut <= self.cut():
            return
        folded = fold(self.read(before=cut)).select(*[f.name for f in self.full.fields])
        self._writer(folded).parquet(f"{self.root}/_snapshots/cut={cut}")
