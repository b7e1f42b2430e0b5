"""File operations on any Hadoop-compatible file system configured in Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Files:
    """Hadoop FileSystem wrapper that resolves local, HDFS and object store paths as Spark does."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def count(self, path: str) -> int:
        """Return the number of files at or under ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getFileCount()

    def names(self, directory: str) -> list[str]:
        """List the names directly under a directory, or return an empty list if it is missing."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        # Concatenate the paths in the JVM to avoid one Py4J call per entry.
        paths = self._hadoop.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
        listing = self._gateway.jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def signature(self, path: str) -> tuple:
        """Return a fingerprint that changes when a file or table is rewritten or appended to."""
        fs, hadoop_path = self._locate(path)
        status = fs.getFileStatus(hadoop_path)
        version = (
            status.getModificationTime()
            if status.isFile()
            else sorted(self.names(path))
        )
        return version, self.size(path)

    def touch(self, path: str) -> None:
        """Create an empty file."""
        fs, hadoop_path = self._locate(path)
        fs.createNewFile(hadoop_path)

    def publish(self, source: str, target: str) -> None:
        """Atomically rename ``source`` to ``target``, so readers never see a partial file."""
        fs, target_path = self._locate(target)
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._settings)
        context.rename(self._hadoop.Path(source), target_path, options)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden staging directory under ``parent`` and delete it on exit."""
        staging = f"{parent}/_staging-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(staging)
        fs.mkdirs(hadoop_path)
        try:
            yield staging
        finally:
            fs.delete(hadoop_path, True)
