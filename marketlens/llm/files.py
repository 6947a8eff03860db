"""Binary files that tasks write to and read from shared storage.

Spark writes no free-form binary files, so tasks use Arrow's file systems: local
paths, ``file:``, ``hdfs:`` and ``s3:`` addresses. Every attempt of a task writes
files of its own names and returns those names as rows; only the rows of the
attempt that Spark commits are listed, so retries and lost executors leave at
worst files that nothing refers to.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark import TaskContext


def attempt_name(prefix: str) -> str:
    """A file name that no other partition and no other attempt uses."""
    task = TaskContext.get()
    return f"{prefix}-{task.partitionId():06d}-{task.taskAttemptId()}"


def create(folder: str, name: str):
    """An output stream to a new file of ``folder``, which is created if missing."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return store.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str):
    """A file of ``folder`` that can be read at any offset."""
    store, path = fs.FileSystem.from_uri(folder)
    return store.open_input_file(f"{path}/{name}")
