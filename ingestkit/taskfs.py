"""File-system access from inside Spark tasks (archive moves, footer reads).

Paths are Hadoop-style (``file:/...``, ``s3a://...``, plain local paths); tasks open them with
``pyarrow.fs``, which has local, S3, GCS and HDFS implementations.
"""

from __future__ import annotations


def task_filesystem(path: str):
    """(filesystem, path inside it) for a Hadoop-style path."""
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        local = "/" + path[len("file:"):].lstrip("/")
        return pafs.LocalFileSystem(), local
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    scheme, rest = path.split("://", 1)
    if scheme in ("s3a", "s3n"):
        scheme = "s3"
    fs, p = pafs.FileSystem.from_uri(f"{scheme}://{rest}")
    return fs, p
