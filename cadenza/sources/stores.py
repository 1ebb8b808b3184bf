"""Access to shared folders from inside tasks."""

from __future__ import annotations

import re

import pyarrow.fs

from cadenza.shipping import ship

ship(__name__)


def open_store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a local path or URI, and the path in it."""
    local = re.sub(r"^file:/*", "/", uri)
    return (pyarrow.fs.LocalFileSystem(), local) if local.startswith("/") else pyarrow.fs.FileSystem.from_uri(uri)
