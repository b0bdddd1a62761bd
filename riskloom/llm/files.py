"""File I/O on shared storage from within tasks.

Works with any file system PyArrow supports: a mounted directory, HDFS or an object store.
"""

from __future__ import annotations

import posixpath
import re
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    if not uri.startswith("/"):
        uri = quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
    return FileSystem.from_uri(uri)


def publish(uri: str, content: bytes) -> None:
    """Write a file atomically, so a failed task never leaves partial content at ``uri``."""
    fs, path = _resolve_uri(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = posixpath.join(parent_dir, f"_{uuid4().hex}")
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)
