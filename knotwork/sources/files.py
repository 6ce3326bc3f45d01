"""Small-file access through the Hadoop FileSystem API, supporting any path that Spark can read."""

import logging
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._as_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every machine."""
        return self._files.makeQualified(self._location).toUri().toString()

    @property
    def full_path(self) -> str:
        """`uri` without percent-encoding, as Spark SQL expects it."""
        return self._files.makeQualified(self._location).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._files.exists(self._child(name))

    def subfolders(self) -> list[str]:
        """Return the sorted subfolder names, or an empty list if the folder is missing."""
        entries = (
            self._files.listStatus(self._location)
            if self._files.exists(self._location)
            else []
        )
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def size(self) -> int:
        """Return the total size of all files in bytes, or 0 if the folder is missing. Tolerates concurrent writers."""
        while self._files.exists(self._location):
            try:
                return self._files.getContentSummary(self._location).getLength()
            except Py4JJavaError as error:
                if (
                    error.java_exception.getClass().getName()
                    != "java.io.FileNotFoundException"
                ):
                    raise
        return 0

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            if not self._give_name(temp_path, self._child(name)):
                raise FileExistsError(f"{self.path}/{name}")
        finally:
            self._files.delete(temp_path, False)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by this run."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion at application exit. Use only on scratch folders created by this run."""
        self._files.deleteOnExit(self._location)

    def _give_name(self, temp_path, target) -> bool:
        """Publish `temp_path` as `target` unless it exists. Prefers a hard link locally, where rename would overwrite."""
        if self._files.getUri().getScheme() == "file":
            try:
                os.link(
                    *(
                        self._files.makeQualified(path).toUri().getPath()
                        for path in (temp_path, target)
                    )
                )
                return True
            except FileExistsError:
                return False
            except OSError:
                logging.getLogger(__name__).debug(
                    "%s does not take hard links", self.path
                )
        if not self._files.exists(target) and self._files.rename(temp_path, target):
            return True
        if not self._files.exists(target):
            raise OSError(f"Cannot create {target.toString()}")
        return False

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")
