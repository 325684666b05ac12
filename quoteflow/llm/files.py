"""Binary files in shared folders, written and read by Spark tasks.

A task names its file with a fresh id and returns the name, and readers open
only the files that a finished task has returned.  A task that runs twice, or
whose executor is lost, therefore leaves at most an unused file.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (local paths are memory-mapped) and the path in it."""
    scheme, _, rest = folder.partition(":")
    if not rest or scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + (rest or folder).lstrip("/")
    return fs.FileSystem.from_uri(folder)


def new_name(suffix: str) -> str:
    return f"{uuid.uuid4().hex}.{suffix}"


def write_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays, each aligned to 64 bytes, into one file; returns its name."""
    system, path = open_folder(folder)
    name, at, entries = new_name("arrays"), 0, {}
    for key, array in arrays.items():
        entries[key] = (str(array.dtype), at, len(array))
        at += -(-array.nbytes // 64) * 64
    header = json.dumps(entries).encode()
    with system.open_output_stream(f"{path}/{name}") as out:
        out.write(len(header).to_bytes(8, "little") + header + bytes(-(len(header) + 8) % 64))
        for array in arrays.values():
            out.write(np.ascontiguousarray(array))
            out.write(bytes(-array.nbytes % 64))
    return name


def read_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of a file, as views of the mapped file where the file system allows it."""
    system, path = open_folder(folder)
    with system.open_input_file(f"{path}/{name}") as file:
        data: pa.Buffer = file.read_buffer()
    size = int.from_bytes(data[:8].to_pybytes(), "little")
    start = -(-(size + 8) // 64) * 64
    entries = json.loads(data[8 : 8 + size].to_pybytes())
    return {key: np.frombuffer(data, kind, count, start + at) for key, (kind, at, count) in entries.items()}
