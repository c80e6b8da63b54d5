"""Path utilities for any Hadoop-compatible file system."""

import copy
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_CHECKSUM_FS_CLASS = "org.apache.hadoop.fs.ChecksumFileSystem"
# A marker file starts with a header line holding the payload's size and CRC32 checksum.
_HEADER_FORMAT = b"%08x %08x\n"
_HEADER_BYTES = len(_HEADER_FORMAT % (0, 0))
_PARTIAL_HEADER_RE = re.compile(rb"[0-9a-f]{0,8}( [0-9a-f]{0,8}\n?)?")


def join_path(root: str, name: str) -> str:
    """Join ``name`` to ``root``, which may or may not have a trailing slash."""
    return f"{root}{name}" if root.endswith("/") else f"{root}/{name}"


class Folder:
    """A Hadoop path wrapper with the directory and marker file operations Spark's API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._locate = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._locate(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._location.getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = join_path(self.path, name)
        child._location = self._locate(child.path)
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, using the session's default scheme and host if needed."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if it is only accessible through Hadoop."""
        qualified_uri = self._system.makeQualified(self._location).toUri()
        return qualified_uri.getPath() if qualified_uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._location)
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def create_temporary(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._location)

    def remove_temporary(self) -> None:
        """Immediately delete a folder created by ``create_temporary`` in this application."""
        if not self._system.cancelDeleteOnExit(self._location):
            raise PermissionError(
                f"{self.path} is not a temporary folder of this application"
            )
        self._system.delete(self._location, True)

    @contextmanager
    def workspace(self, prefix: str) -> Iterator["Folder"]:
        """Yield a new scratch subfolder that is deleted on success and kept on failure."""
        scratch_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        scratch_dir.create()
        yield scratch_dir
        self._system.delete(scratch_dir._location, True)

    def rename(self, target: "Folder") -> None:
        """Move this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write(self, name: str, content: bytes = b"") -> None:
        """Write a small file in the folder. Not atomic: a crash can leave a partial file."""
        stream = self._system.create((self / name)._location, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, text: str = "") -> None:
        """Write a small marker file that appears atomically to readers.

        Object stores have no atomic rename, so the marker records its own size and checksum
        instead, and readers treat a truncated marker as missing.
        """
        payload = text.encode()
        self.write(name, _HEADER_FORMAT % (len(payload), zlib.crc32(payload)) + payload)

    def marker(self, name: str) -> str | None:
        """Return the text of a marker file, or None if it is missing or truncated."""
        file = self / name
        if not file.exists():
            return None
        # Read from the raw file system: a crash can leave a local file out of sync with its .crc file.
        is_checksum_fs = is_instance_of(
            self.spark.sparkContext._gateway, self._system, _CHECKSUM_FS_CLASS
        )
        fs = self._system.getRawFileSystem() if is_checksum_fs else self._system
        stream = fs.open(file._location)
        try:
            raw_bytes = bytes(stream.readAllBytes())
        finally:
            stream.close()
        header = raw_bytes[:_HEADER_BYTES]
        payload = raw_bytes[_HEADER_BYTES:]
        if header == _HEADER_FORMAT % (len(payload), zlib.crc32(payload)):
            return payload.decode()
        if _PARTIAL_HEADER_RE.fullmatch(header) and (
            not payload or len(payload) < int(header[:8], 16)
        ):
            return None
        raise OSError(f"the marker {file.path} is damaged")
