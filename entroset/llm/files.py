"""Binary files on whatever file system a path names, for tasks and driver."""

from __future__ import annotations

import posixpath

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, FileType


def open_new(path: str) -> NativeFile:
    """A new file for writing, with its folder."""
    system, at = FileSystem.from_uri(path)
    system.create_dir(posixpath.dirname(at), recursive=True)
    return system.open_output_stream(at)


def open_file(path: str) -> NativeFile:
    """A file for reading at any place."""
    system, at = FileSystem.from_uri(path)
    return system.open_input_file(at)


def publish(temporary: str, final: str) -> None:
    """Give a finished file its final name; harmless when done already."""
    system, source = FileSystem.from_uri(temporary)
    target = FileSystem.from_uri(final)[1]
    if system.get_file_info(source).type != FileType.NotFound:
        system.move(source, target)
    elif system.get_file_info(target).type == FileType.NotFound:
        raise FileNotFoundError(temporary)
