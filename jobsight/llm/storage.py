"""Files that tasks write and read themselves, on any file system the URI names."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_fs(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it; a plain path is a local or mounted one."""
    scheme, colon, path = uri.partition(":")
    if colon and scheme == "file":
        uri = "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    """A fresh file name for one attempt of a task.

    A task that runs twice leaves two files; only the attempt whose result
    Spark keeps is named in the result, so the other is never read.
    """
    files, path = open_fs(folder)
    files.create_dir(path)
    return files, f"{path}/{name}-{uuid.uuid4().hex[:12]}"
