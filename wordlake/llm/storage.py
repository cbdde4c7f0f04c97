"""Files that tasks write to and read from storage shared by all executors.

A task writes under a name of its own and hands the name on in its result.
Only results of finished tasks are read, so the files of lost or repeated
attempts are never used.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def new_file(folder: str, suffix: str) -> str:
    """An unused file name in ``folder``, which is a URI or an absolute path."""
    where, path = fs.FileSystem.from_uri(folder)
    where.create_dir(path, recursive=True)
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def create(uri: str):
    where, path = fs.FileSystem.from_uri(uri)
    return where.open_output_stream(path, compression=None)


def open_at_random(uri: str):
    where, path = fs.FileSystem.from_uri(uri)
    return where.open_input_file(path)
