"""Divide archives into input splits and bin-pack the splits into partitions.

A payload can look like a record, so a task cannot find its first record by scanning for a header. Instead, the writer
stores a sparse index of record offsets in a small sidecar file next to each archive. Planning needs only the directory
listing; each task then advances both ends of its split to the next indexed record.
"""

from bisect import bisect_left
from collections.abc import Iterable
from typing import NamedTuple

from pyarrow import fs

OFFSETS_SUFFIX = ".offsets"

# Minimum distance in bytes between indexed records.
OFFSET_SPACING = 2**18


class Split(NamedTuple):
    """A byte range within an archive. ``size`` is the total file size in bytes."""

    path: str
    start: int
    end: int
    size: int

    def at_records(self, filesystem: fs.FileSystem) -> tuple[int, int]:
        """Return both ends aligned to the next indexed record. Adjacent splits agree on their shared boundary."""
        if (self.start, self.end) == (0, self.size):
            return self.start, self.end
        with filesystem.open_input_stream(self.path + OFFSETS_SUFFIX) as file:
            offsets = [
                0,
                *[min(int(line), self.size) for line in file.read().split()],
                self.size,
            ]
        return (
            offsets[bisect_left(offsets, self.start)],
            offsets[bisect_left(offsets, self.end)],
        )


def write_offsets(filesystem: fs.FileSystem, path: str, offsets: Iterable[int]) -> None:
    """Write the sidecar index for the archive at ``path``, one record offset per line. Offsets must be ascending."""
    with filesystem.open_output_stream(path + OFFSETS_SUFFIX) as file:
        file.write("".join(f"{offset}\n" for offset in offsets).encode())


def split_archive(archive: fs.FileInfo, split_bytes: int) -> list[Split]:
    size = archive.size
    return [
        Split(archive.path, pos, min(pos + split_bytes, size), size)
        for pos in range(0, size, max(1, split_bytes))
    ]


def bin_pack_splits(splits: Iterable[Split], partition_bytes: int) -> list[list[Split]]:
    """Pack splits into partitions of up to ``partition_bytes``, largest first.

    An oversized split gets its own partition. Always returns at least one partition, which may be empty.
    """
    partitions = [[]]
    remaining_bytes = partition_bytes
    for split in sorted(splits, key=lambda split: (split.start - split.end, split)):
        if partitions[-1] and split.end - split.start > remaining_bytes:
            partitions.append([])
            remaining_bytes = partition_bytes
        partitions[-1].append(split)
        remaining_bytes -= split.end - split.start
    return partitions
