"""Basic file operations for the warehouse on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Lists directories and reads and writes small text files. Never deletes anything."""

    def __init__(self, spark: SparkSession, root: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = getattr(spark._jvm, "org.apache.hadoop.fs")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_local = self._system.getUri().getScheme() == "file"
        if self._is_local:
            # Skip checksums: a file and its checksum file cannot be replaced together atomically.
            self._system = self._system.getRawFileSystem()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(path)
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, path: str, text: str) -> None:
        """Atomically write or overwrite a small file, so readers never see a partial write."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._is_local:
            overwrite = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            overwrite[0] = self._hadoop.Options.Rename.OVERWRITE
            fs_args = self._system.getUri(), self._system.getConf()
            self._hadoop.FileContext.getFileContext(*fs_args).rename(
                temp_path, target_path, overwrite
            )
        elif not self._system.rename(temp_path, target_path):
            raise OSError(f"could not replace {path}")

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a file, raising `FileExistsError` if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.replace_text(path, text)
