"""Helpers for tasks to write NumPy arrays to shared storage and memory-map them."""

import math
import os
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyarrow import fs

_ALIGNMENT = 8


def resolve_path(path: str | os.PathLike) -> str:
    """Convert a plain path to an absolute path; return URIs unchanged."""
    path = os.fspath(path)
    return path if ":/" in path else os.path.abspath(path)


def is_local_path(path: str) -> bool:
    """Check whether a path is on a local or locally mounted filesystem."""
    return path.startswith(("/", "file:"))


def write_file_atomically(path: str, chunks: Iterable[bytes | np.ndarray]) -> None:
    """Write a file atomically, even if two task attempts write it concurrently."""
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    parent_dir, filename = fs_path.rsplit("/", 1)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, fs_path)


def map_file(path: str) -> pa.Buffer:
    """Return a file's contents, memory-mapping local files and reading remote ones in full."""
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    opener = pa.memory_map if is_local_path(path) else filesystem.open_input_file
    with opener(fs_path) as source:
        return source.read_buffer()


def write_arrays(path: str, arrays: Iterable[np.ndarray]) -> None:
    """Write arrays sequentially as aligned ``.npy`` records."""
    chunks = []
    for array in map(np.ascontiguousarray, arrays):
        header = pa.BufferOutputStream()
        header_data = np.lib.format.header_data_from_array_1_0(array)
        np.lib.format.write_array_header_1_0(header, header_data)
        chunks += [
            header.getvalue(),
            array.reshape(-1),
            bytes(-array.nbytes % _ALIGNMENT),
        ]
    write_file_atomically(path, chunks)


def map_arrays(path: str) -> list[np.ndarray]:
    """Return read-only views of the arrays written by ``write_arrays``."""
    buffer = map_file(path)
    reader, arrays = pa.BufferReader(buffer), []
    while reader.tell() < len(buffer):
        np.lib.format.read_magic(reader)
        shape, _, dtype = np.lib.format.read_array_header_1_0(reader)
        array = np.frombuffer(buffer, dtype, math.prod(shape), reader.tell()).reshape(
            shape
        )
        reader.seek(reader.tell() + array.nbytes + -array.nbytes % _ALIGNMENT)
        arrays.append(array)
    return arrays
