"""Files that tasks write themselves into the cluster's shared storage."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location given as a path or URI."""
    local = re.match(r"(?:file:)?/+(.*)", uri)
    if local:
        return fs.LocalFileSystem(), f"/{local[1]}"
    return fs.FileSystem.from_uri(uri)


@contextmanager
def whole_file(uri: str):
    """Write a file that appears under its name only when it is complete, so a
    task that dies half way or runs twice leaves no partial file behind."""
    store, path = open_store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    unfinished = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(unfinished) as out:
        yield out
    store.move(unfinished, path)
