"""File and folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

# Number of concurrent renames. They are I/O-bound, so this is independent of the core count.
PARALLEL_RENAMES = 8

_temporary_folders: set[str] = set()


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so that the catalog resolves it to the same location."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def strip_scheme_and_authority(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path without its scheme and authority."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def uri_to_path(uri: str) -> str:
    """Convert a percent-encoded file URI from Spark to the form returned by ``strip_scheme_and_authority``."""
    return unquote(urlsplit(uri).path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move_into(
    spark: SparkSession, source: str, target: str, contents: Mapping[str, Sequence[str]]
) -> None:
    """Move ``contents``, a mapping of folders to file paths, from ``source`` to the same relative paths in ``target``.

    A folder missing from ``target`` is moved in one rename. Existing destinations are skipped, so this is idempotent.
    """
    file_system, _ = _get_filesystem_and_path(spark, source)
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    for folder, paths in contents.items():
        for path in (
            paths if file_system.exists(path_cls(f"{target}/{folder}")) else [folder]
        ):
            destination = path_cls(f"{target}/{path}")
            if not file_system.exists(destination) and not file_system.rename(
                path_cls(f"{source}/{path}"), destination
            ):
                raise OSError(f"could not move {source}/{path} into {target}")


def swap_in(
    spark: SparkSession,
    source: str,
    target: str,
    swaps: Mapping[str, str | None],
    keep_in: str,
) -> None:
    """Idempotently replace or remove files under ``target``.

    ``swaps`` maps each path under ``target`` to its replacement under ``source``, or to None to remove it.
    The old files are deleted if ``target`` is temporary (see ``is_temporary``), and otherwise backed up in ``keep_in``.
    """
    file_system, _ = _get_filesystem_and_path(spark, target)
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    can_delete = is_temporary(spark, target)

    def delete_or_back_up(destination, path: str) -> bool:
        if can_delete:
            return file_system.delete(destination, False)
        backup = path_cls(f"{keep_in}/{path}")
        return (
            not file_system.exists(backup)
            and file_system.mkdirs(backup.getParent())
            and file_system.rename(destination, backup)
        )

    def swap_file(path: str) -> None:
        destination = path_cls(f"{target}/{path}")
        replacement = swaps[path] and path_cls(f"{source}/{swaps[path]}")
        if replacement and not file_system.exists(replacement):
            return
        if file_system.exists(destination) and not delete_or_back_up(destination, path):
            raise OSError(f"could not take {path} out of {target}")
        if replacement and not file_system.rename(replacement, destination):
            raise OSError(f"could not move {path} into {target}")

    with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
        list(pool.map(swap_file, swaps))


def is_temporary(spark: SparkSession, folder: str) -> bool:
    """Return whether this exact folder was created by ``make_temporary_folder`` in this application."""
    return qualify_path(spark, folder) in _temporary_folders


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    _temporary_folders.add(file_system.makeQualified(hadoop_path).toString())
    return folder


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Immediately delete a folder created by ``make_temporary_folder`` in this application. Other paths are ignored."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if file_system.cancelDeleteOnExit(hadoop_path):
        _temporary_folders.discard(file_system.makeQualified(hadoop_path).toString())
        file_system.delete(hadoop_path, True)


def list_folder_numbers(spark: SparkSession, parent: str, label: str) -> list[int]:
    """Return the numbers of the ``label=<number>`` folders in ``parent``, in ascending order."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, parent)
    if not file_system.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(f"{label}=*")
    names = (
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path, glob_filter)
    )
    matches = (re.fullmatch(rf"{label}=(\d+)", name) for name in names)
    return sorted(int(match[1]) for match in matches if match)


@contextmanager
def drafting(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging path under ``parent``, hidden from readers. Anything left there is deleted on block exit."""
    staging_folder = f"{parent}/.draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, staging_folder)
    try:
        yield f"{staging_folder}/rows"
    finally:
        file_system.delete(hadoop_path, True)


def publish_folder(spark: SparkSession, draft: str, folder: str) -> None:
    """Rename the completed staging folder ``draft`` to ``folder``, failing if ``folder`` already exists.

    ``folder`` therefore appears atomically, however many writes produced it, and a restarted job can
    treat its existence as a completion marker. Like streaming checkpoints, this requires a file
    system with atomic renames and a single writer at a time.
    """
    file_system, target = _get_filesystem_and_path(spark, folder)
    if file_system.exists(target):
        raise FileExistsError(f"{folder} has already been published")
    if not file_system.rename(_hadoop_path(spark, draft), target):
        raise OSError(f"could not publish {folder}")


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging path and, if the block succeeds, rename it to ``folder`` with ``publish_folder``."""
    with drafting(spark, posixpath.dirname(folder.rstrip("/"))) as staging_path:
        yield staging_path
        publish_folder(spark, staging_path, folder)
