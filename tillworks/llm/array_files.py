"""A binary file format for named arrays that tasks write to shared storage and memory-map.

A file contains the magic bytes `TWARRAY1`, the JSON header length as an unsigned little-endian 64-bit
integer, the header {name: [dtype, count, offset]}, and the array data. Offsets are relative to the end of
the header and 8-byte aligned. Any Arrow-supported file system works: mounted, HDFS, S3, GCS.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from tillworks.sources.folders import StoragePath
from tillworks.sources.scratch import get_target_or_scratch

MAGIC_BYTES = b"TWARRAY1"


def create_output_folder(
    spark: SparkSession, target: str | None, purpose: str
) -> StoragePath:
    """Create an empty output folder, raising `FileExistsError` rather than overwriting existing content."""
    folder = StoragePath(spark, get_target_or_scratch(spark, target, purpose))
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    return folder.create()


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write arrays to a temporary file and rename it, so a failed task never leaves a partial file at `uri`."""
    layout, offset = {}, 0
    for name, array in arrays.items():
        layout[name] = [array.dtype.str, array.size, offset]
        offset += array.nbytes + -array.nbytes % 8
    header = json.dumps(layout).encode()
    header += b" " * (-len(header) % 8)
    filesystem, path = fs.FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(MAGIC_BYTES + len(header).to_bytes(8, "little") + header)
        for array in arrays.values():
            stream.write(np.ascontiguousarray(array).reshape(-1).view(np.uint8))
            stream.write(bytes(-array.nbytes % 8))
    try:
        filesystem.move(temp_path, path)
    except OSError:
        # Some file systems cannot overwrite the output of an earlier attempt of the same task.
        if not filesystem.get_file_info(path).is_file:
            raise
        filesystem.delete_file(temp_path)


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return read-only views of a file's arrays: memory-mapped on mounted file systems, otherwise read in full."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        filesystem = fs.LocalFileSystem(use_mmap=True)
    with filesystem.open_input_file(path) as file:
        content = memoryview(file.read_buffer())
    if bytes(content[:8]) != MAGIC_BYTES:
        raise ValueError(f"{uri} is not a file of arrays")
    data_start = 16 + int.from_bytes(content[8:16], "little")
    layout = json.loads(bytes(content[16:data_start]))
    return {
        name: np.frombuffer(content, dtype, count, data_start + offset)
        for name, (dtype, count, offset) in layout.items()
    }
