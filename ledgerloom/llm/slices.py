"""Dividing a batch of rows by size: rows vary from nothing to whole books."""

from __future__ import annotations

from collections.abc import Iterator


def slices(sizes: list[int], most: int) -> Iterator[slice]:
    """Consecutive rows of up to `most` bytes together; a longer row comes alone."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most:
            yield slice(start, i)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield slice(start, len(sizes))
