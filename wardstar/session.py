"""Session defaults and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "wardstar", driver_memory: str = "8g"
) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    UTC session time keeps timestamp-without-zone columns stable; AQE is on so
    shuffle sizes, skewed joins and broadcast choices are re-planned at run time.
    The driver memory only takes effect when this call starts the JVM (local
    mode runs all tasks in the driver).
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark


def run_concurrently(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent driver-side job submissions at the same time.

    Spark schedules jobs from several threads side by side, so small
    independent writes (one per feed or relation) fill the cluster instead of
    queueing. ``tasks`` maps a name to a no-argument callable; results come
    back by name and the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def shared_root(spark: SparkSession) -> str:
    """Folder for tables this library writes: the cluster's checkpoint folder.

    The folder named by ``spark.checkpoint.dir``, or else the one set on the Spark
    context, is shared by all executors on a cluster. Only a local session that
    names neither gets a private folder, which is recorded in the session; on a
    cluster that is an error, as executors would write to their own disks.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that driver and executors share")
        root = tempfile.mkdtemp(prefix="wardstar-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/wardstar/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a small result once to shared storage and read it back.

    Spark then knows its size in bytes before it plans the joins that use it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local listings work on test paths."""
    return path[5:] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through Hadoop's file system, so it works on any store."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _file_system(spark: SparkSession, path: str):
    """Hadoop path and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _listed(spark: SparkSession, path: str, folders: bool) -> list[str]:
    hpath, fs = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory() == folders) if fs.exists(hpath) else []


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    return _listed(spark, path, folders=True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    return _listed(spark, path, folders=False)


_MADE: set[str] = set()


def note_made(path: str) -> str:
    """Record a folder that this process is about to write, so that it may delete it later."""
    _MADE.add(path)
    return path


def delete_made(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this process wrote it; tells whether it did."""
    if path not in _MADE:
        return False
    _MADE.remove(path)
    hpath, fs = _file_system(spark, path)
    return bool(fs.delete(hpath, True))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears under its name only when it is complete."""
    hpath, fs = _file_system(spark, path)
    draft, _ = _file_system(spark, f"{path}.{uuid.uuid4().hex[:12]}.tmp")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(draft, hpath):
        fs.delete(draft, False)
        raise FileExistsError(f"{path} was written by another run")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a marker written by :func:`write_marker`; None when absent."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


__all__ = [
    "build_session",
    "run_concurrently",
    "shared_root",
    "run_folder",
    "stored",
    "local_path",
    "path_exists",
    "list_dirs",
    "list_files",
    "note_made",
    "delete_made",
    "write_marker",
    "read_marker",
]
