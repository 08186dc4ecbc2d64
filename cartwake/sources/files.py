"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_GLOB_CHARACTERS = frozenset("*?[]{}\\")


class HadoopFileSystem:
    """A client for the file system at ``root``, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        if _GLOB_CHARACTERS.intersection(root):
            raise ValueError(
                f"Spark would read {root} as a pattern. Choose a plainer path."
            )
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(self._settings)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return sorted absolute paths matching a pattern, fetched from the JVM in one batch."""
        statuses = self._system.globStatus(self._path(pattern))
        if not statuses:
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(statuses)
        lines = self._gateway.jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(lines.split("\n"))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, source: str, target: str) -> bool:
        """Rename atomically. Return True on success, or False if ``target`` already exists."""
        context = self._hadoop.fs.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        no_options = self._gateway.new_array(self._hadoop.fs.Options.Rename, 0)
        try:
            context.rename(self._path(source), self._path(target), no_options)
        except Py4JJavaError:
            if self.exists(source) and self.exists(target):
                return False
            raise
        return True

    @contextmanager
    def hidden_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary path hidden from readers of ``parent``, and delete it on exit."""
        path = f"{parent}/_draft-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            self.remove(path)

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on paths the caller created in this run."""
        self._system.delete(self._path(path), True)
