"""Direct file I/O for manifests, model weights and byte-for-byte copies.

Tables use Spark's readers and writers. These helpers handle all other files, also work on
executors, and accept the same paths as Spark: ``hdfs://``, ``s3a://``, ``gs://``, ``file:``.
Paths without a scheme refer to a local or mounted filesystem.
"""

import hashlib
import itertools
import json
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cache
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from nearlake.errors import OutputExistsError

BLOCK_BYTES = 8 << 20

_WRITE_BUFFER_BYTES = 1 << 16
_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?P<host>//[^/]*)?(?P<path>/.*)?", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@cache
def _get_filesystem(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{host}/")


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve `path` to a filesystem and a path within it."""
    uri = _URI_PATTERN.fullmatch(path)
    if uri is None or uri["scheme"] == "file":
        return fs.LocalFileSystem(), os.path.abspath(uri["path"] if uri else path)
    filesystem, root = _get_filesystem(uri["scheme"], uri["host"] or "//")
    return filesystem, root.rstrip("/") + (uri["path"] or "").rstrip("/")


def absolute(path: str) -> str:
    """Return the absolute path within its filesystem, without the scheme."""
    return resolve_filesystem(path)[1]


def join(folder: str, *parts: str) -> str:
    return "/".join([folder.rstrip("/"), *parts])


def parent(path: str) -> str:
    return path.rpartition("/")[0] or "."


def relative(path: str, folder: str) -> str:
    return path.removeprefix(join(folder, ""))


def slug(name: str) -> str:
    """Convert any text to a readable folder name, with a hash suffix to avoid collisions."""
    prefix = re.sub("[^A-Za-z0-9]+", "-", name)[:40]
    return f"{prefix}-{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def is_hidden(name: str) -> bool:
    """Return whether Spark would skip the file (markers, checksums, uncommitted task output)."""
    return any(segment.startswith((".", "_")) for segment in name.split("/"))


def exists(path: str) -> bool:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def find_unused_name(folder: str, stem: str, extension: str = "") -> str:
    """Return an unused name in `folder`, adding a numeric suffix if an earlier attempt took it."""
    stems = itertools.chain(
        [stem], (f"{stem}-{attempt}" for attempt in itertools.count(2))
    )
    return next(s + extension for s in stems if not exists(join(folder, s + extension)))


def entries(folder: str, recursive: bool = False) -> dict[str, fs.FileInfo]:
    """List files and subfolders, keyed and sorted by relative path. Empty if `folder` is missing."""
    filesystem, fs_path = resolve_filesystem(folder)
    file_infos = filesystem.get_file_info(fs.FileSelector(fs_path, True, recursive))
    return {
        info.path[len(fs_path) :].lstrip("/"): info
        for info in sorted(file_infos, key=lambda info: info.path)
    }


def files(folder: str) -> dict[str, fs.FileInfo]:
    """Recursively list the files under `folder`, keyed by relative path."""
    return {
        name: info
        for name, info in entries(folder, recursive=True).items()
        if info.is_file
    }


def list_data_files(folder: str) -> dict[str, fs.FileInfo]:
    """List a table's data files, keyed by full path. `folder` may also be a single file."""
    filesystem, fs_path = resolve_filesystem(folder)
    if (info := filesystem.get_file_info(fs_path)).is_file:
        return {folder: info}
    return {
        join(folder, name): info
        for name, info in files(folder).items()
        if not is_hidden(name)
    }


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def read_bytes(path: str) -> bytes:
    with open_file(path) as source:
        return source.read()


def read_blocks(path: str) -> Iterator[bytes]:
    with open_file(path) as source:
        block_bytes = min(BLOCK_BYTES, source.size())
        while block := source.read(block_bytes):
            yield block


def read_json(path: str) -> Any:
    return json.loads(read_bytes(path).decode("utf-8"))


def read_parquet(path: str) -> pa.Table:
    with open_file(path) as source:
        return pq.ParquetFile(source).read()


def digest(blocks: Iterable[bytes]) -> dict[str, Any]:
    """Compute the ``size`` and ``sha256`` that manifests record to verify a file's content."""
    size, checksum = 0, hashlib.sha256()
    for block in blocks:
        size += len(block)
        checksum.update(block)
    return {"size": size, "sha256": checksum.hexdigest()}


def write_blocks(path: str, blocks: Iterable[bytes]) -> dict[str, Any]:
    """Write a file and return its `digest`.

    The write is atomic, so task retries are safe.
    """
    filesystem, fs_path = resolve_filesystem(path)
    temp_path = join(parent(fs_path), f".draft-{uuid.uuid4().hex}")
    filesystem.create_dir(parent(fs_path))

    def write_and_yield_blocks() -> Iterator[bytes]:
        with filesystem.open_output_stream(
            temp_path, None, _WRITE_BUFFER_BYTES
        ) as target:
            for block in blocks:
                target.write(block)
                yield block

    file_digest = digest(write_and_yield_blocks())
    filesystem.move(temp_path, fs_path)
    return file_digest


def _write_new(path: str, blocks: Iterable[bytes]) -> dict[str, Any]:
    if exists(path):
        raise OutputExistsError(f"{path} already exists")
    return write_blocks(path, blocks)


def write_bytes(path: str, content: bytes) -> dict[str, Any]:
    """Write a new file and return its `digest`. Raise if the file already exists."""
    return _write_new(path, [content])


def write_json(path: str, value: Any) -> dict[str, Any]:
    """Stream `value` to a new JSON file, sorting keys for deterministic output."""
    chunks = json.JSONEncoder(sort_keys=True, indent=1, allow_nan=False).iterencode(
        value
    )
    return _write_new(path, map(str.encode, itertools.chain(chunks, "\n")))


def write_parquet(path: str, table: pa.Table) -> dict[str, Any]:
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, compression="zstd", use_dictionary=False)
    return write_bytes(path, buffer.getvalue().to_pybytes())
