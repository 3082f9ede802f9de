"""Atomic, manifest-based commits on any Hadoop file system.

Each write goes to its own folder and becomes visible once a small versioned manifest references it.
The latest manifest is the source of truth. Readers therefore never see partial writes, an
interrupted job leaves the previous version intact, and overwrites never delete data.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file. On other file systems, this lock serializes writers
# within a single process.
_PUBLISH_LOCK = threading.Lock()


class ConcurrentWrite(RuntimeError):
    """Another writer committed first; none of this write is visible."""


class ManifestLog:
    """The log of versioned manifests under a root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = f"{root.rstrip('/')}/_manifests"
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(root).getFileSystem(hadoop_conf)

    def latest_version(self) -> int:
        """Return the latest version, or 0. Uses binary search, as streams create many manifests."""
        low, high = 0, 1
        while self._files.exists(self._file(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._file(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, version: int) -> dict[str, Any]:
        with closing(self._files.open(self._file(version))) as stream:
            return json.loads(stream.readAllBytes())

    def publish(self, version: int, manifest: dict[str, Any]) -> None:
        temp_path = self._path(f"{self._folder}/draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(manifest).encode())
        target_path = self._file(version)
        with _PUBLISH_LOCK:
            if not self._files.exists(target_path) and self._files.rename(
                temp_path, target_path
            ):
                return
        if not self._files.exists(target_path):
            raise OSError(f"cannot write version {version} in {self._folder}")
        raise ConcurrentWrite(
            f"version {version} in {self._folder} was written meanwhile"
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI that resolves identically for every reader."""
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._files.getConf())
            .makeQualified(hadoop_path)
            .toString()
        )

    def _file(self, version: int) -> Any:
        return self._path(f"{self._folder}/{version:010d}.json")


@contextmanager
def new_edition(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new folder under ``root`` that becomes the current version if the block succeeds."""
    manifest_log = ManifestLog(spark, root)
    version = manifest_log.latest_version() + 1
    folder_name = f"{version:06d}-{uuid.uuid4().hex[:12]}"
    yield f"{root.rstrip('/')}/{folder_name}"
    manifest_log.publish(version, {"folder": folder_name})


def has_published_version(spark: SparkSession, root: str) -> bool:
    """Return whether any version has been published under ``root``."""
    return ManifestLog(spark, root).latest_version() > 0


def get_current_version_path(spark: SparkSession, root: str) -> str:
    """Return the folder most recently published by :func:`new_edition`."""
    manifest_log = ManifestLog(spark, root)
    version = manifest_log.latest_version()
    if version == 0:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return f"{root.rstrip('/')}/{manifest_log.read(version)['folder']}"
