"""Binary files that Spark tasks write to and read from shared storage.

A task writes a file under a name of its own and reports it in a row. Only the
files of reported rows are read, so a task that was lost or run twice leaves a
stray file, but no missing or repeated records.
"""

from __future__ import annotations

from uuid import uuid4

from pyarrow import fs
from pyspark import TaskContext


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a Hadoop-style path: a URI or an absolute path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def new_part(folder: str, suffix: str) -> str:
    """A path that no other task attempt uses, in the order of the partitions."""
    context = TaskContext.get()
    part = context.partitionId() if context else 0
    return f"{folder}/part-{part:06}-{uuid4().hex}{suffix}"


def create(path: str):
    """Open a new file for writing, with its folder."""
    system, place = locate(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return system.open_output_stream(place, compression=None)


def read_from(path: str, offset: int = 0):
    """Open a file for reading at a byte offset."""
    system, place = locate(path)
    file = system.open_input_file(place)
    file.seek(offset)
    return file
