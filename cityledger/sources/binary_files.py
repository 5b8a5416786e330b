"""Binary files that tasks read and write themselves, in any store that Arrow can reach (file, hdfs, s3, gs)."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import ArrowException, fs

# The endings of files that Arrow unpacks.
COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|lz4|zst)$"

_BUFFER_BYTES = 1 << 22


def is_reachable(path: str) -> bool:
    """Whether tasks can open this path. One without a scheme lies on the cluster's own file system.

    A remote store is tried, since Arrow may lack the native library or the credentials that Hadoop has for it.
    """
    if re.match(r"file:|[^:]*(/|$)", path):
        return True
    try:
        return (
            bool(re.match(r"(hdfs|s3a?|gs):", path))
            and describe(path).type != fs.FileType.NotFound
        )
    except (OSError, ArrowException):
        return False


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Paths are as Hadoop prints them: with a scheme, and not escaped."""
    scheme, authority, within = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), within
    system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return system, root.rstrip("/") + within


def open_for_reading(path: str) -> BinaryIO:
    system, within = _locate(path)
    return io.BufferedReader(system.open_input_file(within), _BUFFER_BYTES)


def open_at(path: str, offset: int, unpack: bool = True) -> BinaryIO:
    """A file from an offset, without a buffer. If it is unpacked, the offset counts the unpacked bytes."""
    system, within = _locate(path)
    if unpack and re.search(COMPRESSED_SUFFIX_PATTERN, path):
        file = system.open_input_stream(within)
        file.read(offset)
    else:
        file = system.open_input_file(within)
        file.seek(offset)
    return file


def describe(path: str) -> fs.FileInfo:
    system, within = _locate(path)
    return system.get_file_info(within)


def list_folder(path: str) -> list[fs.FileInfo]:
    system, within = _locate(path)
    return system.get_file_info(fs.FileSelector(within))


@contextmanager
def created(path: str) -> Iterator[BinaryIO]:
    """Write a file that appears whole or not at all, so that a lost or repeated task leaves no half of one."""
    system, within = _locate(path)
    folder, _, name = within.rpartition("/")
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    system.create_dir(folder)
    with system.open_output_stream(
        draft, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    system.move(draft, within)
