"""Helpers for binary file I/O from tasks on shared storage, and for locating vocabulary files."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def vocabulary_path(name: str) -> Path:
    """Return the path to ``name`` in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that tasks can be retried safely."""
    file_system, folder = _resolve_filesystem(folder_uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, folder = _resolve_filesystem(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop prints unescaped URIs, but Arrow expects them to be percent-encoded.
    return FileSystem.from_uri(quote(uri, safe="/:@"))
