"""Session helpers: the shared work folder.

Joins with small dimension tables (city registry, geocoder answers, event
list, fitted coefficients) carry no broadcast hints.  Spark broadcasts a
side whose estimated size is below ``spark.sql.autoBroadcastJoinThreshold``
and plans a shuffle join otherwise; adaptive execution re-checks with the
actual sizes at run time.  That size check needs no extra job.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables, stores and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  When the setting is unset
    and Spark runs in local mode, a fresh folder is taken under the system
    temp directory and recorded as the checkpoint dir; on a cluster an unset
    value is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="airlens-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work folder for one run of ``job``."""
    base = work_dir(spark)
    return f"{base}/{job}/run-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, as Spark itself would resolve it."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the folders directly under ``path``, in order; none if it does not exist."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory())


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file that appears under ``path`` all at once."""
    fs, hpath = _file_system(spark, path)
    part = hpath.suffix(f".{uuid.uuid4().hex}.part")
    out = fs.create(part, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(part, hpath):
        raise OSError(f"could not publish {path}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller itself has made in this run."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def visible_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the data files directly in a folder."""
    fs, hpath = _file_system(spark, path)
    return sorted(s.getPath().toString() for s in fs.listStatus(hpath)
                  if s.isFile() and s.getPath().getName()[0] not in "._")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Moves the file ``source`` to ``target``, in place of a file there, in one step."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    source_path, target_path = hadoop.Path(source), hadoop.Path(target)
    files = hadoop.FileContext.getFileContext(source_path.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(source_path, target_path, overwrite)
