"""Files in the cluster's shared folder, written and read inside tasks.

Paths are URIs of any store that pyarrow opens (``file:``, ``s3:``, ``hdfs:``
and others) or plain paths of a mounted shared disk.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``uri``, and the path there."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)
    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri


@contextmanager
def new_file(folder: str, name: str):
    """Yields a binary stream and the URI of a new file.

    Each attempt of a task writes a file of its own, so a repeated task never
    meets a half-written one.  Only files named in the task's result count.
    """
    uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}-{name}"
    store, path = open_store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        yield out, uri


def open_file(uri: str):
    """A seekable binary stream of a file."""
    store, path = open_store(uri)
    return store.open_input_file(path)


def read_range(uri: str, offset: int, length: int) -> bytes:
    with open_file(uri) as source:
        source.seek(offset)
        return source.read(length)
