"""Writing and reading single files in storage that the whole cluster shares."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

from huddle.config import file_system, storage_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder under the session's shared storage; nothing is created yet."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def create(folder: str, prefix: str, suffix: str):
    """A new file for one task attempt: yields (its path, a stream to write).

    The name is unique, so an attempt that is lost or repeated never meets another's file;
    readers learn the names from the index of the attempts that succeeded.
    """
    path = f"{folder}/{prefix}-{uuid.uuid4().hex}{suffix}"
    system, local = file_system(path)
    system.create_dir(local.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(local, compression=None) as stream:
        yield path, stream


def open_file(path: str):
    """The file for reading at any position."""
    system, local = file_system(path)
    return system.open_input_file(local)
