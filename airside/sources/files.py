"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class MarkerFolder:
    """A directory of small marker files, accessed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._files, self._root = resolve_hadoop_path(spark, self.path)
        _, self._root_pattern = resolve_hadoop_path(spark, escape_glob(self.path))

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match the glob pattern."""
        depth = pattern.count("/") + 1
        statuses = (
            self._files.globStatus(self._root_pattern.suffix(f"/{pattern}")) or []
        )
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def create(self, name: str, text: str = "") -> None:
        """Atomically create a new file containing ``text``."""
        target_path = self._child(name)
        write_path = self._child(f"{name}.{uuid.uuid4().hex}") if text else target_path
        stream = self._files.create(write_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if text and (
            self._files.exists(target_path)
            or not self._files.rename(write_path, target_path)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _child(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")
