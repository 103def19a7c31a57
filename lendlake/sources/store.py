"""Writing job results: copy-on-write table versions, upserts and lineage cuts.

Parquet files cannot be updated in place and a Spark job must never overwrite
a path it is reading. Every job therefore writes the after-image of a table as
a new version folder ``<root>/<table>/v<N>`` and readers take the newest
committed one (Spark's committer leaves ``_SUCCESS`` only when all tasks
succeeded). A failed or killed job leaves an uncommitted folder that readers
skip, so a rerun is safe.

Rows that a job only adds to a table are written as ``v<N>-from-<first id>``
beside its versions and read together with the newest version before them. A
job that is repeated from the same state gives its rows the same ids, so its
later attempt takes the place of the earlier one.

A job that changes few rows writes only the files that hold them: its version,
``v<N>-with-<list>``, names a list of older files that still belong to the table.

Versions named ``...-in-<commit>`` belong together: readers see none of them until
the commit is finished, and then all of them.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Optional
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{8})(?:-from-(\d+))?(?:-with-(\w+))?(?:-in-(\w+))?$")
_COMMITS, _FILE_LISTS = "_commits", "_files"
MOST_FILES = 2_000  # a table with more files than this is written anew as a whole
ROWS_PER_FILE = 250_000  # of a table whose rows are replaced
# Ids in order are stored as differences from row to row, which take next to no room.
_IN_ORDER = {
    "parquet.writer.version": "v2", "parquet.enable.dictionary#id": "false",
    "parquet.enable.dictionary#user_id": "false", "compression": "zstd",
}


@dataclass
class Version:
    """One folder of a table: all its rows, or rows added to those before (``first`` is their first id)."""

    number: int
    path: str
    done: bool
    first: Optional[str]
    kept: Optional[str]


class Commit:
    """Table versions under ``root`` that appear together when :meth:`finish` is called.

    ``label`` says what the commit stands for, such as the day that a job has dealt with.
    """

    def __init__(self, root: str, label: str) -> None:
        self.root, self.label, self.id = root, label, uuid.uuid4().hex

    def finish(self, spark: SparkSession) -> None:
        path = os.path.join(self.root, _COMMITS, f"{self.label}.{self.id}")
        spark.createDataFrame([(self.label,)], "label string").coalesce(1).write.mode("errorifexists").parquet(path)


def finished_commits(spark: SparkSession, root: str) -> dict[str, str]:
    """The labels of all finished commits under ``root``, by commit id."""
    fs, folder = _fs(spark, os.path.join(root, _COMMITS))
    if not fs.exists(folder):
        return {}
    jvm, found = spark.sparkContext._jvm, {}
    for status in fs.listStatus(folder):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            label, _, commit = status.getPath().getName().rpartition(".")
            found[commit] = label
    return found


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _versions(spark: SparkSession, table_dir: str) -> list[Version]:
    """All that was written of a table, in order."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out, commits = [], None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m:
            number, first, kept, commit = m.groups()
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            if commit is not None:
                commits = finished_commits(spark, os.path.dirname(table_dir)) if commits is None else commits
                done = done and commit in commits
            out.append(Version(int(number), os.path.join(table_dir, name), done, first, kept))
    return sorted(out, key=lambda version: version.number)


def current_version(spark: SparkSession, root: str, table: str) -> Optional[str]:
    """Path of the newest committed version of ``table`` under ``root``, or None."""
    whole = [v.path for v in _versions(spark, os.path.join(root, table)) if v.done and v.first is None]
    return whole[-1] if whole else None


def read_current(spark: SparkSession, root: str, table: str, schema=None,
                 base: Optional[DataFrame] = None) -> Optional[DataFrame]:
    """The newest version of ``table`` with all rows added since; ``base`` stands in for a missing version."""
    whole, added = None, {}
    for version in _versions(spark, os.path.join(root, table)):
        if version.done and version.first is None:
            whole, added = version, {}
        elif version.done:
            added[version.first] = version.path
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if whole is not None:
        kept = []
        if whole.kept is not None:
            kept = [r[0] for r in spark.read.parquet(os.path.join(root, table, _FILE_LISTS, whole.kept)).collect()]
        return reader.parquet(whole.path, *kept, *added.values())
    if not added:
        return base
    rows = reader.parquet(*added.values())
    return rows if base is None else base.unionByName(rows)


def _next_path(spark: SparkSession, root: str, table: str, suffix: str = "", commit: Optional[Commit] = None) -> str:
    existing = _versions(spark, os.path.join(root, table))
    number = existing[-1].number + 1 if existing else 1
    return os.path.join(root, table, f"v{number:08d}{suffix}" + (f"-in-{commit.id}" if commit else ""))


def last_id(spark: SparkSession, root: str, table: str, rows: Optional[DataFrame], id_col: str = "id") -> int:
    """The highest id of ``table``, whose current rows are ``rows``; 0 if it has none.

    Added rows continue the ids, so where there are any, only those added last are read.
    """
    done = [v for v in _versions(spark, os.path.join(root, table)) if v.done]
    if done and done[-1].first is not None:
        rows = spark.read.parquet(done[-1].path)
    return 0 if rows is None else int(rows.agg(F.max(id_col)).first()[0] or 0)


def append_rows(df: DataFrame, root: str, table: str, id_col: str = "id", commit: Optional[Commit] = None,
                first: Optional[int] = None) -> Optional[str]:
    """Add ``df``, whose ids continue those of ``table``, to it; None if there are no rows.

    ``first`` is the lowest of these ids, for a caller that knows it; otherwise ``df`` is read for it.
    """
    first = df.agg(F.min(id_col)).first()[0] if first is None else first
    if first is None:
        return None
    path = _next_path(df.sparkSession, root, table, f"-from-{first}", commit)
    df.write.mode("errorifexists").options(**_IN_ORDER).parquet(path)
    return path


def write_version(df: DataFrame, root: str, table: str, partition_by: Optional[list[str]] = None,
                  fmt: str = "parquet", commit: Optional[Commit] = None) -> str:
    """Write ``df`` as the next version of ``table`` (Parquet, or text for one string column)."""
    path = _next_path(df.sparkSession, root, table, "", commit)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return path


def replace_rows(rows: DataFrame, root: str, table: str, keys: list[str], base: Optional[DataFrame] = None,
                 commit: Optional[Commit] = None) -> str:
    """Put ``rows`` in the place of those with their ``keys``, or add them where there are none.

    Only the files that hold such keys are read whole and written anew; the next version lists all others as they are.
    ``base`` stands in for a table without a version. Rows that stay are written in the order in which they lie, without
    a shuffle, and ``rows`` in the order of their keys. Files are small, so that later changes to neighbouring keys
    touch little of the table.
    """
    spark = rows.sparkSession
    rows = materialize(rows)
    current = read_current(spark, root, table, rows.schema, base)
    if current is None:
        return write_version(rows.repartitionByRange(*keys), root, table, commit=commit)
    places = current.select(*keys, F.input_file_name().alias("_file"))
    hit = places.join(rows.select(*keys), keys, "left_semi").select("_file").distinct()
    touched = {r["_file"] for r in hit.collect()}  # names of files, which the driver lists anyway
    files = current.inputFiles()
    kept = [f for f in files if f not in touched] if len(files) <= MOST_FILES else []
    gone = sorted(set(files) - set(kept))
    old = spark.read.schema(rows.schema).parquet(*map(unquote, gone)) if gone else None  # the names are URIs
    suffix = ""
    if kept:
        name = uuid.uuid4().hex
        listed = spark.createDataFrame([(unquote(f),) for f in kept], "file string").coalesce(1)
        listed.write.mode("errorifexists").parquet(os.path.join(root, table, _FILE_LISTS, name))
        suffix = f"-with-{name}"
    path = _next_path(spark, root, table, suffix, commit)
    changed = rows.repartitionByRange(*keys)
    whole = changed if old is None else old.join(rows.select(*keys), keys, "left_anti").unionByName(changed)
    whole.write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    return path


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` as the first version under ``path`` unless a finished one is there; True when written.

    An interrupted write leaves an uncommitted version, which does not count.
    """
    root, table = os.path.split(path.rstrip("/"))
    if current_version(df.sparkSession, root, table) is not None:
        return False
    write_version(df, root, table)
    return True


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for frames that cut lineage, as ``spark.checkpoint.dir`` names it.

    A session on one machine may leave it unset and gets a fresh temporary
    folder. On a cluster such a folder would be invisible to the other
    machines, so there the setting is required.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            named = tempfile.mkdtemp(prefix="lendlake-checkpoints-")
        context.setCheckpointDir(named)
    return context.getCheckpointDir()


_written: list[str] = []


def written_count() -> int:
    """How many frames :func:`materialize` has written in this process so far."""
    return len(_written)


def remove_written(spark: SparkSession, since: int, keep: int = 0) -> None:
    """Delete frames that :func:`materialize` wrote in this run after the first ``since``
    ones, except the last ``keep`` of them. Only folders this process wrote are removed;
    meant for one iterative job at a time on the session's driver thread."""
    end = len(_written) - keep
    for path in _written[since:end]:
        fs, p = _fs(spark, path)
        fs.delete(p, True)
    del _written[since:end]


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as Parquet in the shared checkpoint folder.

    With ``partition_by``, later reads that filter on these columns skip the other rows' files.

    The frame is read back from the written files, so later plans start from a
    plain scan whose size statistics are the files' size. (An RDD checkpoint
    would keep the estimate of the original plan, and iterative jobs that join
    such frames round after round make the optimizer's size arithmetic grow
    without bound.)
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/lendlake-frames/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    _written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def upsert(target: Optional[DataFrame], delta: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``delta``, plus all of ``delta``."""
    if target is None:
        return delta
    return target.join(delta.select(*keys), keys, "left_anti").unionByName(delta)
