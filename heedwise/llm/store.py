"""Binary files on a store that all executors share, read and written from inside tasks."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]+):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)

# Hadoop's names for stores that Arrow knows under another.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_input(location: str) -> pa.NativeFile:
    """Open a file, given as a path or URI, for reads at any offset."""
    store, path = _resolve_filesystem(location)
    return store.open_input_file(path)


@contextmanager
def open_output(location: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all, so that a repeated task leaves the same result as one."""
    store, path = _resolve_filesystem(location)
    folder = posixpath.dirname(path)
    attempt = f"{folder}/.attempt-{uuid.uuid4().hex}"
    store.create_dir(folder)
    with store.open_output_stream(
        attempt, compression=None, buffer_size=1 << 20
    ) as output:
        yield output
    store.move(attempt, path)


def require_empty_dir(folder: str) -> None:
    """Refuse a folder that holds anything: old and new files would be read as one set."""
    store, path = _resolve_filesystem(folder)
    if store.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")


def to_absolute_location(location: str) -> str:
    """The same location in a form that does not depend on the working folder, which differs between machines."""
    return (
        location.rstrip("/") if _URI.fullmatch(location) else os.path.abspath(location)
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    uri = _URI.fullmatch(location)
    if not uri or uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"] if uri else location
    scheme = _ARROW_SCHEMES.get(uri["scheme"], uri["scheme"])
    return fs.FileSystem.from_uri(f"{scheme}://{uri['host'] or ''}{quote(uri['path'])}")
