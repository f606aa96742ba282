"""A table of distinct text chunks and their token ids, of bounded size."""

from __future__ import annotations

from collections.abc import Callable

TABLE_BYTES = 48 << 20
ENTRY_BYTES = 180  # what a short chunk, its ids and their dictionary entry take


class ChunkTable:
    """Segments each distinct chunk once and joins the ids back by position.

    ``segment`` turns distinct chunks into their ids, packed as little-endian unsigned 32-bit
    integers. The table is emptied between texts once it exceeds its size.
    """

    def __init__(self, segment: Callable[[list[str]], list[bytes]], max_bytes: int = TABLE_BYTES):
        self.segment = segment
        self.max_bytes = max_bytes
        self.held = 0
        self.table: dict[str, bytes] = {}

    def ids(self, chunks: list[str]) -> bytes:
        """The ids of all chunks, in order."""
        if self.held > self.max_bytes:
            self.table.clear()
            self.held = 0
        new = [chunk for chunk in set(chunks) if chunk not in self.table]
        if new:
            self.table.update(zip(new, self.segment(new), strict=True))
            self.held += ENTRY_BYTES * len(new) + 3 * sum(map(len, new))
        return b"".join(map(self.table.__getitem__, chunks))
