"""Files that tasks write into, and read from, the cluster's shared storage."""

from __future__ import annotations

from pyarrow import fs

from dialmart.sources.stores import open_store, whole_file

__all__ = ["open_store", "read_file", "whole_file"]


def read_file(uri: str):
    """Open a file for random access; local files are memory-mapped."""
    import pyarrow as pa

    store, path = open_store(uri)
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
