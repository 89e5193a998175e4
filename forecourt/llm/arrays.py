"""Sorted arrays in a folder that all workers share, mapped into memory where they are read."""

from __future__ import annotations

import re
import shutil
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _local(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def write_arrays(folder: str, arrays: list[np.ndarray]) -> str:
    """Arrays one after another in a new file; its name also says how long they are."""
    system, path = _local(folder)
    name = f"{uuid.uuid4().hex}-{len(arrays[0])}"
    system.create_dir(path)
    with system.open_output_stream(f"{path}/{name}") as out:
        for a in arrays:
            out.write(np.ascontiguousarray(a).data)
    return name


def map_arrays(folder: str, name: str, layout: tuple[tuple[str, str], ...]) -> dict[str, np.ndarray]:
    """A file's arrays, mapped into memory; one in a remote store is copied to an unnamed local file first."""
    system, path = _local(f"{folder}/{name}")
    n = int(name.rpartition("-")[2])
    if not n:
        return {key: np.zeros(0, kind) for key, kind in layout}
    if isinstance(system, fs.LocalFileSystem):
        data = np.memmap(path, mode="r")
    else:
        with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:
            shutil.copyfileobj(source, copy)
            data = np.memmap(copy, mode="r")
    out, at = {}, 0
    for key, kind in layout:
        size = n * np.dtype(kind).itemsize
        out[key] = data[at : at + size].view(kind)
        at += size
    return out
