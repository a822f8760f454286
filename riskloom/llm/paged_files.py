"""Arrays of 64-bit words stored by id in a shared folder. Tasks write them in full and read them page by page."""

import re
import uuid
from itertools import pairwise

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from riskloom.llm.arrays import mix64, find_run_offsets
from riskloom.sources.folders import (
    join_path,
    resolve_hadoop_path,
    generate_folder_path,
)

PAGE_WORDS = 512
CACHE_BYTES = 64 << 20


def create_array_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subfolder of the shared folder and return its fully qualified, Arrow-compatible URI."""
    file_system, path = resolve_hadoop_path(spark, generate_folder_path(spark, purpose))
    file_system.mkdirs(path)
    return re.sub(r"^s3[an]:", "s3:", file_system.makeQualified(path).toString())


def write_array(folder: str, array_id: int, words: np.ndarray) -> None:
    """Write an array atomically, so that failed or duplicate task attempts are safe."""
    file_system, path = _resolve_filesystem(folder)
    temp_path = join_path(path, f"_attempt-{uuid.uuid4().hex}")
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(
            np.pad(words, (0, -len(words) % PAGE_WORDS)).astype("<u8").tobytes()
        )
    file_system.move(temp_path, _array_file_path(path, array_id))


class PagedArrayReader:
    """Random-access reader for a folder's arrays, backed by a direct-mapped page cache of at most ``cache_bytes``."""

    def __init__(self, folder: str, cache_bytes: int = CACHE_BYTES):
        self._file_system, self._path = _resolve_filesystem(folder)
        self._frames = np.empty(
            (max(cache_bytes // (8 * PAGE_WORDS), 1), PAGE_WORDS), np.uint64
        )
        self._held = np.full(len(self._frames), -1)
        self.pages_read = 0

    def read(self, array_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word at each (array id, offset) pair. Each page is fetched at most once per call."""
        pages, offsets_in_page = np.divmod(offsets, PAGE_WORDS)
        cache_keys = array_ids << 32 | pages
        frames = (
            (mix64(array_ids.view(np.uint64)) >> 32).view(np.int64) + pages
        ) % len(self._frames)
        words = self._frames[frames, offsets_in_page]
        cache_misses = np.flatnonzero(self._held[frames] != cache_keys)
        cache_misses = cache_misses[np.argsort(cache_keys[cache_misses])]
        for array_misses in _split_into_runs(cache_misses, array_ids):
            with self._file_system.open_input_file(
                _array_file_path(self._path, array_ids[array_misses[0]])
            ) as file:
                for page_misses in _split_into_runs(array_misses, pages):
                    first_miss = page_misses[0]
                    page = np.frombuffer(
                        file.read_at(
                            8 * PAGE_WORDS, 8 * PAGE_WORDS * int(pages[first_miss])
                        ),
                        "<u8",
                    )
                    words[page_misses] = page[offsets_in_page[page_misses]]
                    self._frames[frames[first_miss]], self._held[frames[first_miss]] = (
                        page,
                        cache_keys[first_miss],
                    )
                    self.pages_read += 1
        return words


def _split_into_runs(positions: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    return [
        positions[start:end]
        for start, end in pairwise(find_run_offsets(values[positions]))
    ]


def _array_file_path(path: str, array_id: int) -> str:
    return join_path(path, f"array-{array_id}.bin")


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder)
