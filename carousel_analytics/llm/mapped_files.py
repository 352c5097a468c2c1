"""Arrays in files of the shared folder, which tasks map into memory.

All workers of a machine share one copy of a mapped file, and only the pages in use take room.
"""

from __future__ import annotations

import json
import mmap
import sys

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from carousel_analytics.llm.storage import new_path


def new_folder(spark: SparkSession, name: str) -> str:
    """The URI of a new folder beside the other intermediate tables."""
    folder = new_path(spark, name)
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    return folder


def write_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """All arrays in one file, behind a header that says where each begins."""
    places, at = {}, 0
    for name, a in arrays.items():
        places[name] = (a.dtype.str, at, len(a))
        at += -(-a.nbytes // 64) * 64
    header = json.dumps(places).encode()
    files, path = fs.FileSystem.from_uri(uri)
    with files.open_output_stream(path) as out:
        out.write(f"{len(header):<64}".encode() + header.ljust(-(-len(header) // 64) * 64))
        for a in arrays.values():
            out.write(a.tobytes().ljust(-(-a.nbytes // 64) * 64, b"\0"))


# Keeps no file descriptor for each mapping, where Python can do without.
CLOSED = {"trackfd": False} if sys.version_info >= (3, 13) else {}


class MappedArrays(dict):
    """Arrays by name."""

    memory: mmap.mmap | None = None

    def release(self) -> None:
        """Give back the memory of the pages read so far; they are read again when needed."""
        if self.memory is not None:
            self.memory.madvise(mmap.MADV_DONTNEED)


def map_arrays(uri: str) -> MappedArrays:
    """The arrays of a file: mapped where the folder is mounted, read where it is a remote store."""
    files, path = fs.FileSystem.from_uri(uri)
    found = MappedArrays()
    if isinstance(files, fs.LocalFileSystem):
        with open(path, "rb") as source:
            found.memory = mmap.mmap(source.fileno(), 0, access=mmap.ACCESS_READ, **CLOSED)
        data = np.frombuffer(found.memory, np.uint8)
    else:
        with files.open_input_file(path) as source:
            data = np.frombuffer(source.read_buffer(), np.uint8)
    size = int(bytes(data[:64]))
    start = 64 + -(-size // 64) * 64
    places = json.loads(bytes(data[64 : 64 + size]))
    for name, (kind, at, n) in places.items():
        found[name] = data[start + at : start + at + n * np.dtype(kind).itemsize].view(kind)
    return found
