"""Versioned storage of the account mirror and the outputs of a sync run.

Parquet has no ``UPDATE``, so each run writes the whole next mirror to a new
version folder and readers take the newest complete one (the one holding a
``_SUCCESS`` marker). A run never writes into the version it reads, so a failed
or lost run leaves the previous version intact and can simply be repeated.
A run that makes many versions stores them together, each row once for all the
versions in which it is the same.
Folders are listed through the Hadoop file system API, so the store works on
any file system Spark can write to.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rostersync.schema import MIRROR_COLUMNS, MIRROR_DEFAULTS, MIRROR_SCHEMA, conform, empty_mirror


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder this session keeps checkpoints and job outputs in.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a local
    session without one gets a fresh private folder; a cluster must name a shared
    folder, since executors can be lost and their local disks with them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rostersync-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{shared_work_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame) -> DataFrame:
    """``df`` written to a fresh folder under the shared work folder and read back.

    Like a checkpoint this cuts lineage. But Spark also learns the true size: a checkpoint keeps
    the estimate of its plan, which multiplies with every join of a table with itself.
    """
    path = new_job_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _Fs:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        root_path = self._path_cls(root)
        self.fs = root_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._path_cls(path)))

    def children(self, path: str) -> list[str]:
        p = self._path_cls(path)
        if not self.fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self.fs.listStatus(p) if s.isDirectory())

    def create(self, path: str) -> None:
        """Create a folder and those above it."""
        self.fs.mkdirs(self._path_cls(path))


_RUN_SCHEMA = StructType([*MIRROR_SCHEMA, StructField("since", LongType()), StructField("until", LongType())])


def _version(number: int, label: str | None = None) -> str:
    return f"v{number:06d}" + (f"-{label}" if label else "")


def _number(version: str) -> int:
    return int(version[1:7])


class MirrorStore:
    """A folder of mirror versions plus the rejects and summaries of each run.

    Layout: ``versions/v<seq>[-<label>]/`` (Parquet), ``rejects/<version>/`` and
    ``summaries/`` (Parquet, one row appended per run). A version written by
    ``write_run`` holds no rows, only an empty subfolder ``run=<name>``; its rows are
    among those of ``runs/<name>/``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)

    @property
    def versions_dir(self) -> str:
        return f"{self.root}/versions"

    def _run(self, version: str) -> str | None:
        """The folder with the rows of a version that ``write_run`` wrote; None for others."""
        runs = [c for c in self._fs.children(f"{self.versions_dir}/{version}") if c.startswith("run=")]
        return f"{self.root}/runs/{runs[0].removeprefix('run=')}" if runs else None

    def versions(self) -> list[str]:
        """Complete versions, oldest first."""
        return [
            v
            for v in self._fs.children(self.versions_dir)
            if self._fs.exists(f"{self.versions_dir}/{v}/_SUCCESS") or self._run(v)
        ]

    def latest(self) -> str | None:
        v = self.versions()
        return v[-1] if v else None

    @property
    def layout_dir(self) -> str:
        return f"{self.root}/layout"

    def create(self) -> DataFrame:
        """Create the empty, typed target table of a new store (idempotent) and return it.

        A store holding only its layout reads as an empty mirror with the declared
        columns and types, so a first load starts from a real, typed table.
        """
        if not self._fs.exists(f"{self.layout_dir}/_SUCCESS"):
            empty_mirror(self.spark).write.mode("errorifexists").parquet(self.layout_dir)
        return self.spark.read.schema(MIRROR_SCHEMA).parquet(self.layout_dir)

    def read(self, version: str | None = None) -> DataFrame:
        """A stored version, the newest complete one by default; the empty layout
        when the store was created but holds no version yet."""
        version = version or self.latest()
        if version is None:
            if self._fs.exists(f"{self.layout_dir}/_SUCCESS"):
                return self.spark.read.schema(MIRROR_SCHEMA).parquet(self.layout_dir)
            raise FileNotFoundError(f"no complete mirror version under {self.versions_dir}")
        run = self._run(version)
        if run is None:
            return self.spark.read.schema(MIRROR_SCHEMA).parquet(f"{self.versions_dir}/{version}")
        rows = self.spark.read.schema(_RUN_SCHEMA).parquet(run)
        number = _number(version)
        return rows.where((F.col("since") <= number) & (F.col("until") > number)).select(*MIRROR_COLUMNS)

    def next_version(self, label: str | None = None) -> str:
        existing = self._fs.children(self.versions_dir)
        seq = 1 + max((_number(v) for v in existing if v[:1] == "v" and v[1:7].isdigit()), default=0)
        return _version(seq, label)

    def write(self, mirror: DataFrame, label: str | None = None) -> str:
        """Write ``mirror`` as a new version and return its name.

        The folder must not exist yet; it only counts once Spark has written its
        ``_SUCCESS`` marker, so a half-written version is never read.
        """
        version = self.next_version(label)
        conform(mirror, MIRROR_SCHEMA, MIRROR_DEFAULTS).write.mode("errorifexists").parquet(
            f"{self.versions_dir}/{version}"
        )
        return version

    def write_run(self, history: DataFrame, labels: list[str]) -> list[str]:
        """Write one version for each label and return their names.

        ``history`` has the rows of all of them: a row belongs to the versions ``since`` <= number
        < ``until``, numbered from 1. The versions are added in order once all rows are written, so
        after a failure those that are there are whole.
        """
        before = _number(self.next_version()) - 1
        run = f"{_version(before + 1)}-{uuid.uuid4().hex[:12]}"
        numbers = {c: (F.col(c) + before).alias(c) for c in ("since", "until")}
        rows = history.select(*MIRROR_COLUMNS, *numbers.values())
        conform(rows, _RUN_SCHEMA).write.mode("errorifexists").parquet(f"{self.root}/runs/{run}")
        names = [_version(before + i, label) for i, label in enumerate(labels, 1)]
        for name in names:
            self._fs.create(f"{self.versions_dir}/{name}/run={run}")
        return names

    def write_rejects(self, rejects: DataFrame, version: str) -> None:
        """Quarantine the entries a run refused, next to the version it wrote."""
        rejects.write.mode("errorifexists").parquet(f"{self.root}/rejects/{version}")

    def append_summary(self, summary: DataFrame) -> None:
        summary.write.mode("append").parquet(f"{self.root}/summaries")

    def read_summaries(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/summaries")


def write_once(df: DataFrame, folder: str, *partitions: str) -> bool:
    """Write ``df`` under ``folder``, in one subfolder for each value of ``partitions``, unless a
    complete copy is already there.

    Each attempt goes to its own ``attempt=<id>`` subfolder, so a retried or
    replayed micro-batch never deletes or mixes with an earlier attempt's files;
    ``read_once`` reads one complete attempt per folder. Returns whether it wrote.
    """
    fs = _Fs(df.sparkSession, folder)
    if any(fs.exists(f"{folder}/{a}/_SUCCESS") for a in fs.children(folder)):
        return False
    df.write.mode("errorifexists").partitionBy(*partitions).parquet(f"{folder}/attempt={uuid.uuid4().hex}")
    return True


def complete_attempts(spark: SparkSession, parent: str) -> dict[str, str]:
    """For each subfolder of ``parent`` in which ``write_once`` completed an attempt, the path of one."""
    fs = _Fs(spark, parent)
    found = {}
    for sub in fs.children(parent):
        done = [a for a in fs.children(f"{parent}/{sub}") if fs.exists(f"{parent}/{sub}/{a}/_SUCCESS")]
        if done:
            found[sub] = f"{parent}/{sub}/{done[0]}"
    return found


def stored_partitions(spark: SparkSession, folder: str) -> list[tuple[str, ...]]:
    """The partition values for which ``folder`` has files, by its subfolders alone; NULL ones are left out."""
    fs = _Fs(spark, folder)

    def below(path: str) -> list[tuple[str, ...]]:
        names = [name for name in fs.children(path) if "=" in name]
        if not names:
            return [()]
        return [(name.split("=", 1)[1], *rest) for name in names for rest in below(f"{path}/{name}")]

    return [values for values in below(folder) if values and "__HIVE_DEFAULT_PARTITION__" not in values]


def read_once(spark: SparkSession, parent: str, schema, partitioned: bool = False) -> DataFrame:
    """Everything ``write_once`` stored under the subfolders of ``parent``: one
    complete attempt per subfolder.

    With ``partitioned`` the attempts have partitions of their own. They are read as one table,
    which needs subfolders named ``<column>=<value>``; otherwise these may have any name.
    """
    paths = complete_attempts(spark, parent).values()
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if partitioned:
        reader = reader.option("basePath", parent)
    return reader.parquet(*paths).select(*spark.createDataFrame([], schema).columns)
