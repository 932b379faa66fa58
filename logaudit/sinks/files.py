"""File access for tasks, which have no Hadoop client of their own."""

from __future__ import annotations

from functools import lru_cache

from pyarrow.fs import FileSystem, LocalFileSystem


@lru_cache(maxsize=64)
def _store(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{authority}/")


def locate(path: str) -> tuple[FileSystem, str]:
    """The file system of a path as Spark lists it, and the name of the file there.

    Names are taken as they are, so blanks and percent signs need no escaping. A
    path without a scheme is a local one. Other stores are opened through
    ``pyarrow.fs``, which needs its own access to them.
    """
    scheme, _, rest = path.partition(":/")
    if not rest or "/" in scheme:
        return LocalFileSystem(), path
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, name = rest.removeprefix("/").partition("/")
    files, root = _store(scheme, authority)
    return files, f"{root.rstrip('/')}/{name}"
