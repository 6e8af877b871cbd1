"""Plain files in shared storage, read and written by tasks.

Paths are URIs or absolute paths; any store that Arrow can open works
(``file``, ``hdfs``, ``s3``, ``gs``).
"""

from __future__ import annotations

import re
from typing import BinaryIO

from pyarrow import fs


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def create(path: str) -> BinaryIO:
    """Open a new file for writing, with its folder."""
    store, inner = opened(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def read(path: str) -> BinaryIO:
    """Open a file for reads at any place."""
    store, inner = opened(path)
    return store.open_input_file(inner)
