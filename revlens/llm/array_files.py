"""Sorted arrays on shared storage, written by tasks and memory-mapped by the workers that read them."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

import numpy as np


def _local(path: str) -> str | None:
    """The path in the file system of this machine, or None for a remote store."""
    parts = urlparse(path)
    return parts.path if parts.scheme in ("", "file") else None


def save(path: str, array: np.ndarray) -> None:
    """Write ``array`` whole or not at all; a repeated task puts the same file in its place."""
    partial = f"{path}.{uuid.uuid4().hex}"
    if local := _local(path):
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(_local(partial), "wb") as file:
            np.save(file, array)
        os.replace(_local(partial), local)
        return
    from pyarrow.fs import FileSystem

    store, name = FileSystem.from_uri(path)
    store.create_dir(os.path.dirname(name), recursive=True)
    partial_name = FileSystem.from_uri(partial)[1]
    with store.open_output_stream(partial_name) as file:
        np.save(file, array)
    store.move(partial_name, name)


def load(path: str) -> np.ndarray | None:
    """The memory-mapped array, or None if there is none.

    From a remote store it is first copied to an unnamed file, which goes when the worker ends.
    """
    if local := _local(path):
        return np.load(local, mmap_mode="r") if os.path.exists(local) else None
    from pyarrow.fs import FileSystem, FileType

    store, name = FileSystem.from_uri(path)
    if store.get_file_info(name).type == FileType.NotFound:
        return None
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy, store.open_input_stream(name) as file:
        while block := file.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")
