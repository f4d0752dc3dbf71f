"""Where jobs keep what they write.

Jobs that store tables, checkpoints or quarantines write below the shared
folder that the cluster names in ``spark.checkpoint.dir``. Only a local
session, whose one machine sees every folder, may leave it unset; it then
uses a folder below its warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, configuring one when it is unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def new_name() -> str:
    """A folder name that nothing else uses."""
    return uuid.uuid4().hex


def finished_folders(spark: SparkSession, location: str) -> list[str]:
    """The folders below ``location`` whose write was finished."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers) or []
    return [marker.getPath().getParent().toString() for marker in found]


def put_in_place(spark: SparkSession, folder: str, target: str) -> None:
    """Move a finished folder to ``target``. What was there is kept beside it, under a name of its own."""
    folder, target = folder.rstrip("/"), target.rstrip("/")
    new, old, aside = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (folder, target, f"{target}-until-{new_name()}"))
    files = new.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(old) and not files.rename(old, aside):
        raise OSError(f"cannot move {target}")
    if not files.rename(new, old):
        raise OSError(f"cannot move {folder} to {target}")


def move_files(spark: SparkSession, folder: str, target: str, suffix: str, new_suffix: str) -> None:
    """Move the files of a finished folder, made in this run, into another one under a new ending, and delete the first."""
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (folder, target))
    files = old.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(new)
    for status in files.listStatus(old):
        name = status.getPath().getName()
        if name.endswith(suffix):
            moved = spark._jvm.org.apache.hadoop.fs.Path(new, name.removesuffix(suffix) + new_suffix)
            if not files.rename(status.getPath(), moved):
                raise OSError(f"cannot move {name} to {target}")
    files.delete(old, True)


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/saldo/{purpose}/{new_name()}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a fresh shared folder and read them back.

    This cuts the lineage: a lost executor costs the tasks that read the
    folder, not the work that filled it.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Intermediate tables of one run, deleted when its ``with`` block ends.

    Nothing that outlives the block may still read them. The folder is new and
    belongs to this run alone.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._path, self._tables = spark, new_run_dir(spark, purpose), 0

    def __enter__(self) -> Workspace:
        return self

    def stored(self, df: DataFrame) -> DataFrame:
        """Write the rows to the workspace and read them back."""
        self._tables += 1
        path = f"{self._path}/{self._tables}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
