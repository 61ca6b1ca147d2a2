"""Versioned table folders: every write adds a new version, nothing is deleted.

A write goes to ``<path>/version=<UTC time>-<random>`` and takes effect when it
is listed as the next number in ``<path>/_commits``. Only one writer can take a
number, so of two writers at once the later one sees that it lost: it takes the
next number, or makes its change anew on top of the other's (``update``).
Readers take the newest listed version and never see a half-written table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


class Conflict(Exception):
    """Others kept changing the table first."""


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, root = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(root)) if fs.exists(root) else []


def _last_commit(spark: SparkSession, path: str) -> int:
    """The number of the newest commit; 0 if there is none."""
    return max((int(name) for name in _names(spark, f"{path}/_commits") if name.isdigit()), default=0)


def _commit(spark: SparkSession, path: str, number: int, version: str) -> bool:
    """List ``version`` as commit ``number``; false if another writer has taken that number."""
    fs, draft = _file_system(spark, f"{path}/_commits/_{version}-{number}")
    target = f"{path}/_commits/{number:010d}"
    out = fs.create(draft)
    out.write(bytearray(version.encode()))
    out.close()
    if fs.getScheme() == "file":  # renaming would replace a local file, a link never does
        try:
            os.link(draft.toUri().getPath(), _file_system(spark, target)[1].toUri().getPath())
        except FileExistsError:
            return False
        return True
    return fs.rename(draft, _file_system(spark, target)[1])


def _write(df: DataFrame, path: str, partition_by: list | None) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    version = f"version={stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{version}")
    return version


def write_version(df: DataFrame, path: str, partition_by: list | None = None) -> str:
    """Write ``df`` as the newest version of the table, whatever others write; its folder."""
    spark, path = df.sparkSession, path.rstrip("/")
    version = _write(df, path, partition_by)
    while not _commit(spark, path, _last_commit(spark, path) + 1, version):
        pass
    return f"{path}/{version}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` as the newest version of the table at ``path``, read back from there; a rerun replaces what readers get."""
    return df.sparkSession.read.parquet(write_version(df, path))


def update(spark: SparkSession, path: str, change: Callable[[DataFrame | None], DataFrame], attempts: int = 20) -> DataFrame:
    """Replace the table by ``change`` of it (``None`` if there is none) and read it.

    If another writer commits in between, the change is made again on what it wrote, so neither is lost.
    """
    path = path.rstrip("/")
    for _ in range(attempts):
        number = _last_commit(spark, path)
        current = latest_version(spark, path)
        version = _write(change(None if current is None else spark.read.parquet(current)), path, None)
        if _commit(spark, path, number + 1, version):
            return spark.read.parquet(f"{path}/{version}")
    raise Conflict(f"{path} changed during each of {attempts} attempts")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest version."""
    path = path.rstrip("/")
    number = _last_commit(spark, path)
    if not number:
        return None
    fs, target = _file_system(spark, f"{path}/_commits/{number:010d}")
    stream = fs.open(target)
    try:
        return f"{path}/{bytes(stream.readAllBytes()).decode()}"
    finally:
        stream.close()


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a versioned table."""
    target = latest_version(spark, path)
    if target is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(target)
