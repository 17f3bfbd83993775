"""Files that tasks write to and read from a folder shared by the cluster."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder given as a URI or an absolute path."""
    system, path = fs.FileSystem.from_uri(uri)
    return system, path.rstrip("/")


def save_array(folder: str, label: str, values: np.ndarray) -> str:
    """Write an array under a name no other attempt uses, and return that name.

    A repeated or speculative task leaves a file of its own, and only names that reach the result
    of a finished task are ever read.
    """
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    name = f"{label}-{uuid.uuid4().hex}.npy"
    with system.open_output_stream(f"{path}/{name}") as out:
        np.lib.format.write_array(out, np.ascontiguousarray(values))
    return name


def map_array(folder: str, name: str) -> np.ndarray:
    """Memory-map a saved array: in place on a mounted folder, else from a local copy, whose name
    is removed at once so that the space is freed with the mapping."""
    system, path = open_folder(folder)
    if isinstance(system, fs.LocalFileSystem):
        return np.load(f"{path}/{name}", mmap_mode="r")
    with tempfile.NamedTemporaryFile(delete=False) as copy, system.open_input_stream(f"{path}/{name}") as source:
        while piece := source.read(1 << 24):
            copy.write(piece)
    mapped = np.load(copy.name, mmap_mode="r")
    os.unlink(copy.name)
    return mapped
