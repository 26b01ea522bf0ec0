"""Streaming file I/O between Spark tasks and shared storage, for formats that have no Spark writer.

Supports any filesystem that Arrow can access: HDFS, S3, GCS, Azure or a share mounted on every node.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from leafline.sources.files import Folder


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its full location. Raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.children():
        raise FileExistsError(f"{path} is not empty")
    return folder.create().location


def open_file(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so that task retries are safe."""
    filesystem, path = _resolve_filesystem(location)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
