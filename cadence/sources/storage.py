"""Where jobs keep durable intermediate and output tables.

Everything a job persists (merged tables, stream checkpoints, staged inputs) lives
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so that it
survives the loss of any executor and is visible from every node. Each job run
takes a fresh sub-folder; nothing here ever deletes files.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a private folder of its own (and the
    setting is filled in); a cluster session without it is a configuration error,
    since a machine-local folder would not survive executor loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    local = tempfile.mkdtemp(prefix="cadence-")
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    ensure_checkpoint_dir(spark)
    return f"{shared_dir(spark)}/cadence/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and checkpoint it to the shared folder; the result's plan
    starts from those files, so later reuse neither recomputes nor grows the lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = kept.checkpoint(eager=True)
    kept.unpersist()
    return saved


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` as Parquet at ``path`` and return the table read back.

    Used to cut long lineages and to share one reduced input between several
    answers of a job, instead of an in-memory cache that an executor loss would drop.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it does not exist)."""
    fs, folder = _file_system(spark, path)
    if not fs.exists(folder):
        return []
    return [status.getPath().getName() for status in fs.listStatus(folder)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = _file_system(spark, path)
    return bool(fs.exists(target))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    fs, folder = _file_system(spark, path)
    return int(fs.getContentSummary(folder).getLength())


_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]+$")
_MERGED = re.compile(r"^m(\d{8})-(\d{8})-[0-9a-f]+$")


class SnapshotTable:
    """A table kept as numbered, immutable Parquet snapshots under one root folder.

    Snapshot N is written into a fresh folder ``v<N>-<random>`` and counts only once
    Spark's commit has left its ``_SUCCESS`` marker, so a write interrupted by a
    failure is simply ignored and retried elsewhere. Writing a version that already
    exists is skipped, so replaying a write (a restarted stream batch, a rerun job)
    changes nothing. Readers take the greatest committed version.
    """

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _committed(self) -> dict[int, str]:
        found: dict[int, str] = {}
        for name in sorted(list_children(self.spark, self.root)):
            match = _VERSION.match(name)
            if match and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                found.setdefault(int(match.group(1)), f"{self.root}/{name}")
        return found

    def versions(self) -> list[int]:
        return sorted(self._committed())

    def latest_version(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The snapshot ``version`` (default: the newest), or None for an empty table."""
        committed = self._committed()
        version = max(committed) if version is None and committed else version
        if version is None or version not in committed:
            return None
        return self.spark.read.schema(self.schema).parquet(committed[version])

    def read_or_empty(self) -> DataFrame:
        current = self.read()
        if current is None:
            return self.spark.createDataFrame([], self.schema)
        return current

    def read_all(self) -> DataFrame:
        """Every committed snapshot together (for append-only tables such as quarantines)."""
        paths = list(self._committed().values())
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, version: int) -> bool:
        """Write snapshot ``version`` unless it is already committed; True if written."""
        if version in self._committed():
            return False
        target = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        df.select([F.col(f.name) for f in self.schema.fields]).write.parquet(target)
        return True


class MergedTable(SnapshotTable):
    """A table that equals ``reduce`` of all batches written to it, such as the latest row per key.

    A batch is reduced and written once, as snapshot ``version``, so a small batch costs little
    however large the table is. Readers reduce what the snapshots hold together; for that,
    ``reduce`` must give the same table in whichever order and groups it gets the rows.

    From ``most_runs`` pieces on, the newest are merged into a larger one wherever they outweigh
    the piece before them. Each row is thereby rewritten only as often as the table doubles.
    Merged pieces are folders ``m<first>-<last>-<random>`` beside the snapshots, which stay.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema, reduce: Callable[[DataFrame], DataFrame], most_runs: int = 8
    ):
        super().__init__(spark, root, schema)
        self.reduce = reduce
        self.most_runs = most_runs

    def _runs(self, version: int | None = None) -> list[tuple[int, int, str]]:
        """(first version, last version, folder) of the fewest pieces up to ``version``, newest first."""
        single = self._committed()
        widest: dict[int, tuple[int, str]] = {v: (v, path) for v, path in single.items()}
        for name in sorted(list_children(self.spark, self.root)):
            if (match := _MERGED.match(name)) and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                first, last = int(match.group(1)), int(match.group(2))
                widest[last] = min(widest[last], (first, f"{self.root}/{name}"))
        runs: list[tuple[int, int, str]] = []
        for last in sorted(single, reverse=True):
            if (version is None or last <= version) and (not runs or last < runs[-1][0]):
                runs.append((widest[last][0], last, widest[last][1]))
        return runs

    def _rows(self, runs: list[tuple[int, int, str]]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[path for _, _, path in runs])

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table after ``version`` (default: the newest), or None before the first one."""
        runs = self._runs(version)
        if not runs:
            return None
        return self._rows(runs) if len(runs) == 1 else self.reduce(self._rows(runs))

    def read_matching(self, keys: DataFrame, version: int) -> DataFrame:
        """The table's rows after ``version`` whose key is in ``keys`` (the key columns, none repeated).

        Other rows are left out before the reduction, so only the matching ones are grouped.
        """
        return self.reduce(self._rows(self._runs(version)).join(keys, keys.columns, "left_semi"))

    def write(self, df: DataFrame, version: int) -> bool:
        """Add the batch ``version`` unless it is there already; True if written."""
        written = super().write(self.reduce(df), version)
        if written:
            self._merge_newest()
        return written

    def merge(self, df: DataFrame, version: int | None = None) -> int:
        """Add a batch as ``version`` (default: the next one) and return the newest version.

        A version that is not newer than the table is taken for a repeated batch and skipped.
        """
        newest = self.latest_version() or 0
        target = newest + 1 if version is None else version
        if target > newest:
            self.write(df, target)
        return max(target, newest)

    def _merge_newest(self) -> None:
        runs = self._runs()
        if len(runs) < self.most_runs:
            return
        sizes = [folder_bytes(self.spark, path) for _, _, path in runs]
        merged = max((i + 1 for i in range(1, len(runs)) if sizes[i] <= sum(sizes[:i])), default=1)
        if merged > 1:
            target = f"{self.root}/m{runs[merged - 1][0]:08d}-{runs[0][1]:08d}-{uuid.uuid4().hex[:8]}"
            table = self.reduce(self._rows(runs[:merged]))
            table.select([F.col(f.name) for f in self.schema.fields]).write.parquet(target)
