"""Read and write small metadata files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Hadoop FileSystem operations that Spark's readers and writers do not expose. None of them deletes data."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI that Spark resolves the path to."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def read(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if the path already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.pending"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. Raises ``FileExistsError`` if the target already exists."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path) or not fs.rename(
            self._hadoop.Path(source), hadoop_path
        ):
            error_type = FileExistsError if fs.exists(hadoop_path) else OSError
            raise error_type(f"Cannot rename {source} to {target}.")

    def stamp(self, path: str) -> str:
        """Return a metadata fingerprint that changes when the file or folder is overwritten or appended to."""
        fs, hadoop_path = self._locate(path)
        status = fs.getFileStatus(hadoop_path)
        summary = fs.getContentSummary(hadoop_path)
        return f"{status.getPath()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
