"""Directory listing and small-file I/O on any file system that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from clearwell.settings import RECORD_BYTES


def join_path(base_dir: str, *parts: str) -> str:
    """Join path segments with forward slashes, which works for both local paths and URIs."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopFileSystem:
    """Wrapper for Hadoop file system operations not exposed by DataFrame readers and writers."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def stamp(self, path: str) -> tuple[int, int]:
        """Return a file's size in bytes and its modification time in epoch milliseconds."""
        fs, hadoop_path = self._resolve(path)
        status = fs.getFileStatus(hadoop_path)
        return status.getLen(), status.getModificationTime()

    def file_names(self, directory: str) -> list[str]:
        """Return the sorted names of the regular files directly inside ``directory``."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"There is no folder {directory}")
        statuses = fs.listStatus(hadoop_path)
        return sorted(
            status.getPath().getName() for status in statuses if status.isFile()
        )

    def folders_holding(self, directory: str, file_name: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories that contain ``file_name``."""
        fs, pattern = self._resolve(join_path(escape_glob(directory), "*", file_name))
        statuses = fs.globStatus(pattern) or []
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def first_line(self, path: str) -> bytes:
        """Read the bytes before the first line feed."""
        fs, hadoop_path = self._resolve(path)
        reader = self._hadoop("util.LineReader")(fs.open(hadoop_path), b"\n")
        line = self._hadoop("io.Text")()
        max_bytes = RECORD_BYTES.of(self._spark)
        try:
            bytes_read = reader.readLine(line, max_bytes, max_bytes)
        finally:
            reader.close()
        if bytes_read >= max_bytes:
            raise ValueError(f"The first line of {path} is too long to be a header")
        return bytes(line.copyBytes())

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_temporary_folder(self, path: str) -> Callable[[], None]:
        """Create a directory at ``path``, which must not exist, and return a cleanup callback.

        If the callback is never called, the directory is deleted when the application exits.
        """
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

        def cleanup() -> None:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

        return cleanup

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")

    def _resolve(self, path: str):
        hadoop_path = self._hadoop("fs.Path")(str(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
