"""File system operations that DataFrame readers and writers do not provide.

These use the session's Hadoop file systems, so they support any path that Spark can read.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


def java_class(spark: SparkSession, name: str):
    """Return the JVM class with the given fully qualified name."""
    return getattr(spark._jvm, name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted, non-hidden entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    file_system, source = _resolve_path(spark, path)
    _, target = _resolve_path(spark, new_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise FileExistsError(new_path)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. An existing file is never overwritten."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    write_new_bytes(spark, path, text.encode())


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. The caller must have named and created it during this run."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.delete(hadoop_path, True)


class TemporaryFolder:
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
