"""Binary files that tasks write and read in the folder the cluster shares.

A task writes every file under a new name and reports it in the rows it
returns. Only reported files count, so a repeated or speculative task leaves at
most an unused file behind and never a half-written one in the result.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from panelbeam.session import checkpoint_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """URI of a folder, new for every call, that all executors can reach."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a new file in ``folder``; returns its URI and the open stream."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = _located(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, store.open_output_stream(path, compression=None)


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for reading from start to end."""
    store, path = _located(uri)
    return store.open_input_stream(path, compression=None)


def open_random(uri: str) -> pa.NativeFile:
    """Open a file for reads at any position."""
    store, path = _located(uri)
    return store.open_input_file(path)
