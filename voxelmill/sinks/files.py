"""Utilities for directories and small marker files on the cluster's file system."""

import re
import tempfile
import uuid

import pyarrow.fs
from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(root).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file exists in this directory."""
        return self._files.exists(self._path(self.uri, name))

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path(self.uri, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Create a small file, failing if it already exists."""
        stream = self._files.create(self._path(self.uri, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a small file by renaming a temporary file. An interrupted write does not block retries."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.create(temp_name, text)
        if not self._files.rename(
            self._path(self.uri, temp_name), self._path(self.uri, name)
        ):
            raise OSError(f"cannot publish {self.uri}/{name}")


def get_executor_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a ``Folder.uri`` to a PyArrow file system and path for use on executors."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def new_shared_folder_path(spark: SparkSession) -> str:
    """Name an unused folder that every executor can reach, below ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave that unset; it gets the temporary folder.
    """
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        shared_dir = (
            f"file:{tempfile.gettempdir()}/voxelmill-{spark.sparkContext.applicationId}"
        )
    return f"{shared_dir.rstrip('/')}/voxelmill-{uuid.uuid4().hex}"
