"""I/O for many small text files with exact file names, which Spark's text writer does not support."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame

from voxelmill.functions.columns import derive_columns
from voxelmill.functions.shuffles import repartition_across_cores
from voxelmill.sinks.files import Folder, get_executor_file_system


def write_text_files(files: DataFrame, folder: str, order: str = "0") -> None:
    """Write each row's ``file_text`` to its ``file_path`` under ``folder``, from the executors.

    Files are renamed into place once complete, so a failed or retried task never exposes a partial file. One task
    writes all files in a top-level directory, sorted ascending by the SQL expression ``order``. A null ``file_text``
    means no file may exist at that path. Nothing is deleted: an existing file at a target path is archived under
    ``<folder>.superseded``, preserving its relative path.
    """
    uri = Folder(files.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _TextFileWriter(*get_executor_file_system(uri))
        for batch in batches:
            for path, text in zip(*(column.to_pylist() for column in batch.columns)):
                writer.put(path, text)
            yield pa.record_batch({"n_files": [batch.num_rows]})

    partitioned_df = repartition_across_cores(
        derive_columns(files, top="substring_index(file_path, '/', 1)", step=order),
        "top",
    )
    sorted_df = partitioned_df.sortWithinPartitions("top", "step", "file_path").select(
        "file_path", "file_text"
    )
    sorted_df.mapInArrow(write_partition, "n_files bigint").write.format("noop").mode(
        "append"
    ).save()


def read_text_files(files: DataFrame, folder: str) -> DataFrame:
    """Read each ``file_path`` under ``folder`` into ``file_text``. Unlike Spark's reader, this keeps empty files."""
    uri = Folder(files.sparkSession, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = get_executor_file_system(uri)
        for batch in batches:
            texts = []
            for path in batch["file_path"].to_pylist():
                with fs.open_input_stream(f"{root}/{path}", compression=None) as stream:
                    texts.append(stream.read().decode())
            yield batch.append_column("file_text", pa.array(texts, pa.string()))

    return repartition_across_cores(files.select("file_path"), "file_path").mapInArrow(
        read_partition, "file_path string, file_text string"
    )


class _TextFileWriter:
    """Per-task file writer. Caches the current directory's listing to avoid an existence check for every file."""

    def __init__(self, fs: pyarrow.fs.FileSystem, root: str):
        self._system = fs
        self._root = root
        self._attempt = uuid.uuid4().hex
        self._parent, self._present = None, set()

    def put(self, path: str, text: str | None) -> None:
        parent, name = posixpath.split(f"{self._root}/{path}")
        if parent != self._parent:
            self._system.create_dir(parent)
            listing = self._system.get_file_info(pyarrow.fs.FileSelector(parent))
            self._parent, self._present = parent, {entry.base_name for entry in listing}
        if name in self._present:
            archive_path = f"{self._root}.superseded/{self._attempt}/{path}"
            self._system.create_dir(posixpath.dirname(archive_path))
            self._system.move(f"{parent}/{name}", archive_path)
            self._present.discard(name)
        if text is not None:
            temp_path = f"{parent}/.{name}.{self._attempt}"
            with self._system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(text.encode())
            self._system.move(temp_path, f"{parent}/{name}")
