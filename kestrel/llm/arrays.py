"""Sorted numpy arrays in the shared folder, mapped into memory by workers."""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.fs as pafs


def _local(path: str) -> str | None:
    """The path on this machine if the folder is mounted here, as file: paths are."""
    parts = urlparse(path)
    return unquote(parts.path) if parts.scheme in ("", "file") else None


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array; it appears under its name only once complete, so a task may run twice."""
    local = _local(folder)
    if local is not None:
        os.makedirs(local, exist_ok=True)
        part = f"{local}/{name}.{uuid.uuid4().hex}"
        with open(part, "wb") as out:
            np.save(out, values)
        os.replace(part, f"{local}/{name}.npy")
        return
    files, path = pafs.FileSystem.from_uri(folder)
    files.create_dir(path)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        np.save(out, values)
    files.move(part, f"{path}/{name}.npy")


@cache
def map_array(folder: str, name: str) -> np.ndarray:
    """The array, read from disk page by page as it is used.

    From a store that is not mounted here the file is fetched first, into a
    temporary file that has no name any more once it is mapped.
    """
    local = _local(folder)
    if local is not None:
        return np.load(f"{local}/{name}.npy", mmap_mode="r")
    files, path = pafs.FileSystem.from_uri(folder)
    with tempfile.NamedTemporaryFile(suffix=".npy") as out, files.open_input_stream(f"{path}/{name}.npy") as source:
        while data := source.read(1 << 24):
            out.write(data)
        out.flush()
        return np.load(out.name, mmap_mode="r")
