"""Small-file I/O and directory listings on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. Intended for marker files, metadata and model parameters, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[-1]

    def _java(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, class_name)

    def _locate(self, name: str = "."):
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(self.path, name)
        return (
            hadoop_path.getFileSystem(
                self.spark.sparkContext._jsc.hadoopConfiguration()
            ),
            hadoop_path,
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        file_system, hadoop_path = self._locate(name)
        return file_system.exists(hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to the folder."""
        file_system, hadoop_path = self._locate()
        prefix = file_system.makeQualified(hadoop_path).toString()
        escaped_prefix = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", prefix)
        statuses = file_system.globStatus(
            self._java("org.apache.hadoop.fs.Path")(f"{escaped_prefix}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch the listing as a single "{path,path}" string to avoid one JVM call per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{prefix}/")[1:])

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        file_system, hadoop_path = self._locate()
        return file_system.getContentSummary(hadoop_path).getLength()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write bytes to a new file. Fail if it already exists."""
        file_system, hadoop_path = self._locate(name)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, name: str) -> bytes:
        """Read an entire file as bytes."""
        file_system, hadoop_path = self._locate(name)
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Write a JSON document to a new file."""
        self.write_bytes(name, json.dumps(document, indent=2).encode())

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        return json.loads(self.read_bytes(name))


class ManagedFolder(Folder):
    """A folder created and owned by this object. The library only ever moves or deletes managed folders."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        file_system, hadoop_path = self._locate()
        if file_system.exists(hadoop_path):
            raise FileExistsError(f"{path} exists already")
        file_system.mkdirs(hadoop_path)

    def move_to(self, target: Folder) -> None:
        """Move the folder to ``target``, which must not already exist."""
        file_system, source_path = self._locate()
        _, target_path = target._locate()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(
            source_path, target_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        file_system, hadoop_path = self._locate()
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        file_system, hadoop_path = self._locate()
        file_system.deleteOnExit(hadoop_path)
