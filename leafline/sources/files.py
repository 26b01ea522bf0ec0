"""Folder operations on any Hadoop-compatible file system: HDFS, cloud storage or a mounted disk."""

import copy
import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

_PARALLEL_RENAMES = 8


class Folder:
    """A path with the file system operations that Spark's readers and writers don't provide.

    An instance can delete only a folder that it created, or that folder's contents.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._text = str(path).rstrip("/")
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Folder":
        return self._at(f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def location(self) -> str:
        """The fully qualified path, including its scheme, independent of the default file system."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a locally mounted disk or network share."""
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> "Folder":
        self._fs.mkdirs(self._path)
        return self

    def create_temporary(self, prefix: str) -> "Folder":
        """Create a temporary subfolder that is deleted when the application exits."""
        folder = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._fs.deleteOnExit(folder._path)
        folder._made_here = True
        return folder

    def children(self) -> list["Folder"]:
        """List the entries visible to Spark's readers, sorted by name. Empty if the folder doesn't exist."""
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._path)
        names = sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def count(self, pattern: str) -> int:
        """Count the entries under the folder that match a glob pattern."""
        return len(self._fs.globStatus((self / pattern)._path) or ())

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries under the folder that match a glob pattern."""
        statuses = self._fs.globStatus((self / pattern)._path) or ()
        return [statuses[index].getPath().getName() for index in range(len(statuses))]

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def as_glob(self) -> str:
        """Return a glob matching only this path. File streams accept a single file only in this form."""
        return str(
            self._sibling("{" + re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", self.name) + "}")
        )

    def write_atomically(self, write: Callable[[str], None]) -> None:
        """Call ``write`` on a hidden temporary path, then rename it into place so partial output is never visible."""
        temp_folder = self._sibling(f"_draft-{uuid.uuid4().hex}")
        write(str(temp_folder))
        temp_folder.rename(self)
        self._made_here = True

    def rename(self, target: "Folder") -> None:
        """Rename this path to ``target``, raising ``OSError`` rather than overwriting it."""
        target_path = target._path
        if self._fs.exists(target_path) or not self._fs.rename(self._path, target_path):
            raise OSError(f"Could not rename {self} to {target}")

    def move_content_to(self, target: "Folder") -> None:
        """Move a table's files into another table, merging partition folders that exist in both."""
        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(pool.map(lambda move: Folder.rename(*move), self._moves_to(target)))

    def discard(self) -> None:
        """Delete a folder created by ``create_temporary`` or ``write_atomically``, or a path inside one."""
        if not self._made_here:
            raise PermissionError(
                f"{self} wasn't made by this run, which therefore won't remove it"
            )
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    @property
    def _path(self):
        return self._to_hadoop(self._text)

    def _moves_to(self, target: "Folder") -> Iterator[tuple["Folder", "Folder"]]:
        for entry in self.children():
            destination = target / entry.name
            if "=" in entry.name and destination.exists():
                yield from entry._moves_to(destination)
            else:
                yield entry, destination

    def _sibling(self, name: str) -> "Folder":
        return self._at(self._text.removesuffix(self.name) + name)

    def _at(self, path: str) -> "Folder":
        clone = copy.copy(self)
        clone._text = path
        return clone
