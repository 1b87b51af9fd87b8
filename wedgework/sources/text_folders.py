"""Publish text or Parquet folders so that partial output is never mistaken for complete output.

A folder is written to a staging path (``draft``) and then renamed. Object stores rename by copying
one file at a time, so a killed run can leave a partial copy. Two marker files make that safe:

``_ORIGIN``
    A manifest written to the staging folder. It records the source of the files, their total size
    and the staging location.
``_SUCCESS``
    Written last, at the final path, once the folder's size matches the manifest.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.numbers import WIDE_INTEGER_TYPE, total
from wedgework.sources.files import HadoopPath

ORIGIN, SUCCESS = "_ORIGIN", "_SUCCESS"


def publish(
    folder: HadoopPath,
    write_fn: Callable[[HadoopPath], None],
    origin: str | None = None,
) -> None:
    """Call ``write_fn`` on a staging path, then rename it to ``folder``, which must not exist yet.

    The exception is a partially copied folder with the same ``origin``, left by an interrupted run.
    In that case the copy is resumed from its staging folder.
    """
    if (
        origin is not None
        and _read_origin(folder) == origin
        and is_path_available(folder)
    ):
        draft = folder / f"../{_read_manifest(folder)['draft']}"
        for name in set(draft.names()) - set(folder.names()):
            (draft / name).copy_to(folder / name)
    else:
        with folder.published() as draft:
            write_fn(draft)
            manifest = {"origin": origin, "bytes": draft.size(), "draft": draft.name}
            (draft / ORIGIN).write_text(json.dumps(manifest))
    _require_expected_size(folder)
    (folder / SUCCESS).write_text("")


def write_lines(lines: DataFrame, draft: HadoopPath) -> None:
    """Write text files to the staging folder."""
    _writer_without_success_marker(lines).text(str(draft))


def write_parquet(df: DataFrame, draft: HadoopPath) -> None:
    """Write Parquet files to the staging folder."""
    _writer_without_success_marker(df).parquet(str(draft))


def is_path_available(folder: HadoopPath) -> bool:
    """Return whether the path is absent or was left by an interrupted :func:`publish`."""
    return not folder.exists() or (
        (folder / ORIGIN).exists() and not (folder / SUCCESS).exists()
    )


def require_path_available(folder: HadoopPath) -> None:
    if not is_path_available(folder):
        folder.require_absent()


def require_complete(folder: HadoopPath, origin: str | None = None) -> None:
    """Raise if a published folder is incomplete or does not match ``origin``, when given."""
    if origin is None and not (folder / ORIGIN).exists():
        return
    if not ((folder / ORIGIN).exists() and (folder / SUCCESS).exists()):
        raise FileExistsError(f"{folder} exists, but is not a finished folder")
    if origin is not None and _read_origin(folder) != origin:
        raise FileExistsError(
            f"{folder} was made from {_read_origin(folder)}, not from {origin}"
        )
    _require_expected_size(folder)


def fingerprint_input(spark: SparkSession, path: str) -> str:
    """Return the path with a digest of its file names, sizes and mtimes. No contents are read."""
    files = spark.read.format("binaryFile").load(path)
    hashes = F.xxhash64("path", "length", "modificationTime").cast(WIDE_INTEGER_TYPE)
    count, digest = files.agg(F.count("*"), total(hashes)).first()
    return (
        f"{HadoopPath(spark, path)} ({count} files, digest {int(digest) % 2**64:016x})"
    )


def _writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer with Spark's own ``_SUCCESS`` marker disabled."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


def _read_manifest(folder: HadoopPath) -> dict:
    return (
        json.loads((folder / ORIGIN).read_text()) if (folder / ORIGIN).exists() else {}
    )


def _read_origin(folder: HadoopPath) -> str | None:
    return _read_manifest(folder).get("origin")


def _require_expected_size(folder: HadoopPath) -> None:
    actual = folder.size() - (folder / ORIGIN).size()
    expected = _read_manifest(folder)["bytes"]
    if actual != expected:
        raise FileExistsError(
            f"{folder} is not a finished folder: {actual} of {expected} bytes"
        )
