"""Session helpers: a shared work folder and Hadoop file-system access.

Jobs that must materialise intermediate tables (processed and presentation
layers, staging for rewrites, stream checkpoints) put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors, unlike a machine-local temporary directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "paddock"

#: For file streams.  By default they pass over files a week older than the newest one, such as a drop moved in late.
ANY_FILE_AGE = "36500d"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with
    ``setCheckpointDir``).  When neither is set, a folder inside the session's
    warehouse directory, which a cluster keeps on shared storage."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that every executor can reach"
            )
        root = warehouse.rstrip("/") + "/_paddock_work"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the work root, unique to this call."""
    return f"{work_root(spark)}/{WORK_SUBDIR}/{label}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder fits a path that may hold ``*``."""
    fs, p = file_system(spark, pattern)
    return bool(fs.globStatus(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it is absent)."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def file_stamps(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Every data file under a folder, recursively: relative path -> (size, mtime)."""
    fs, p = file_system(spark, path)
    out: dict[str, tuple[int, int]] = {}
    if not fs.exists(p):
        return out
    base = str(fs.makeQualified(p).toString()).rstrip("/")
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        full = str(st.getPath().toString())
        out[full[len(base) + 1:]] = (int(st.getLen()), int(st.getModificationTime()))
    return out


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder within one file system; the parent of ``dst`` is created."""
    fs, s = file_system(spark, src)
    _, d = file_system(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = file_system(spark, path)
    fs.mkdirs(p)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file in one call (fails if it exists); used for journal
    entries, which must not need a Spark job each."""
    fs, p = file_system(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_files(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(name, text) of every file directly under a folder, by name."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in sorted(fs.listStatus(p), key=lambda s: str(s.getPath().getName())):
        if st.isDirectory():
            continue
        name = str(st.getPath().getName())
        if name.startswith((".", "_")):
            continue
        stream = fs.open(st.getPath())
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        out.append((name, str(text)))
    return out
