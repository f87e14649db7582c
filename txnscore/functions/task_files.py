"""Direct file I/O from tasks, for cases where Spark's writers can't produce the required file names."""

import os
import uuid

import pyarrow as pa
import pyarrow.fs as pafs


def resolve_filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a Hadoop-style URI or path to a PyArrow filesystem and path. Local files are memory-mapped."""
    if uri.startswith("file:") or "://" not in uri:
        return pafs.LocalFileSystem(use_mmap=True), os.path.abspath(
            uri.removeprefix("file:")
        )
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_filesystem(uri)
    return file_system.open_input_file(path)


def write_file_atomically(uri: str, content: bytes) -> None:
    """Write to a temporary file and rename it, so failed or duplicate task attempts never expose partial output."""
    file_system, path = resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path) as sink:
        sink.write(content)
    file_system.move(temp_path, path)
