"""Double-array tries over byte strings, walked from many text positions at once.

A node is a slot. The child of slot ``s`` by byte ``b`` is slot ``base[s] + b``,
if ``check`` of that slot says ``s``. ``accept`` holds the position of the string
that ends in a slot, or -1.

Tries are stored as rows of a Parquet table on shared storage, so a worker can
read as many as it needs while it holds one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq
from pyarrow import fs

ROOT = 0
STORED = "first long, base binary, check binary, accept binary"


@dataclass
class Trie:
    """A set of distinct byte strings, numbered from ``first`` in the order given."""

    first: int
    base: np.ndarray
    check: np.ndarray
    accept: np.ndarray

    @classmethod
    def build(cls, strings: Sequence[bytes], first: int = 0) -> Trie:
        parents, symbols, ends = _nodes(strings)
        slots, base, check = _place(parents, symbols)
        accept = np.full(len(base), -1, np.int32)
        accept[slots[ends]] = np.arange(len(strings))
        return cls(first, base, check, accept)

    def row(self) -> dict[str, int | bytes]:
        """The trie as a row of a table with the columns ``STORED``."""
        return {"first": self.first} | {c: getattr(self, c).tobytes() for c in ("base", "check", "accept")}

    def follow(self, string: bytes, slot: int = ROOT) -> int:
        """The slot that ``string`` leads to, or -1."""
        for byte in string:
            to = self.base[slot] + byte
            if self.check[to] != slot:
                return -1
            slot = to
        return int(slot)

    def find(self, data: np.ndarray, at: np.ndarray, ends: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """For every span of ``data``, the number of the string that it completes from its slot, or -1.

        All spans advance together, one byte a step.
        """
        found = np.full(len(at), -1, np.int64)
        active = np.flatnonzero(slots >= 0)
        at, ends, slots = at[active], ends[active], slots[active]
        while len(active):
            done = at == ends
            if done.any():
                ended = self.accept[slots[done]]
                found[active[done]] = np.where(ended < 0, -1, self.first + ended.astype(np.int64))
                active, at, ends, slots = active[~done], at[~done], ends[~done], slots[~done]
            to = self.base[slots] + data[at]
            there = self.check[to] == slots
            active, at, ends, slots = active[there], at[there] + 1, ends[there], to[there]
        return found


class StoredTries:
    """Yields the tries of a stored table one after the other; a single one is kept."""

    def __init__(self, folder: str):
        self.folder = folder
        self.only: Trie | None = None

    def __iter__(self) -> Iterator[Trie]:
        if self.only is not None:
            yield self.only
            return
        system, path = fs.FileSystem.from_uri(self.folder)
        read, trie = 0, None
        for file in sorted(f.path for f in system.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")):
            with system.open_input_file(file) as stored:
                for batch in pq.ParquetFile(stored).iter_batches(batch_size=1):
                    row = batch.to_pylist()[0]
                    trie = Trie(row["first"], *(np.frombuffer(row[c], np.int32) for c in ("base", "check", "accept")))
                    read += 1
                    yield trie
        self.only = trie if read == 1 else None


def _nodes(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent and byte of every node but the root, level by level, and the node where each string ends."""
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([len(s) for s in strings], np.int64)
    firsts = np.cumsum(sizes) - sizes
    node = np.zeros(len(strings), np.int64)
    parents, symbols, count, depth = [], [], 1, 0
    active = np.flatnonzero(sizes > 0)
    while len(active):
        edge = node[active] * 256 + data[firsts[active] + depth]
        new, which = np.unique(edge, return_inverse=True)
        parents.append(new // 256)
        symbols.append(new % 256)
        node[active] = count + which
        count += len(new)
        depth += 1
        active = active[sizes[active] > depth]
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(parents or empty), np.concatenate(symbols or empty), node


def _place(parents: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Give every node a slot such that no two parents claim the same one."""
    n = len(parents) + 1
    order = np.argsort(parents, kind="stable")
    parents, symbols = parents[order], symbols[order]
    owners, first, fans = np.unique(parents, return_index=True, return_counts=True)
    forks, lines = np.flatnonzero(fans > 1), np.flatnonzero(fans == 1)
    forks = forks[np.argsort(-fans[forks], kind="stable")]  # wide ones first, while there is room
    taken = np.zeros(1024 + 2 * int(fans[forks].sum()), bool)
    taken[ROOT] = True
    bases = np.zeros(len(owners), np.int64)
    random = np.random.default_rng(0)
    while len(forks):
        # Try random places for as many nodes at once as would fill a tenth of the slots.
        tried = max(1, int(np.searchsorted(np.cumsum(fans[forks]), len(taken) // 10)))
        trying = forks[:tried]
        width = fans[trying]
        starts = np.cumsum(width) - width
        children = np.repeat(first[trying] - starts, width) + np.arange(width.sum())
        base = random.integers(1, len(taken) - 256, len(trying))
        wanted = np.repeat(base, width) + symbols[children]
        claimant = np.repeat(np.arange(len(trying)), width)
        claimed = np.zeros(len(taken), np.int64)
        claimed[wanted] = claimant
        placed = np.logical_and.reduceat(~taken[wanted] & (claimed[wanted] == claimant), starts)
        taken[wanted[placed[claimant]]] = True
        bases[trying[placed]] = base[placed]
        forks = np.concatenate([trying[~placed], forks[tried:]])
        if placed.mean() < 0.2:
            taken = np.append(taken, np.zeros(len(taken) // 4, bool))
    # A single child fits any free slot.
    free = np.flatnonzero(~taken[256:]) + 256
    missing = max(0, len(lines) - len(free))
    free = np.append(free, np.arange(len(taken), len(taken) + missing)) if missing else free
    bases[lines] = free[: len(lines)] - symbols[first[lines]]

    of_owner = np.repeat(np.arange(len(owners)), fans)
    slots = np.full(n, ROOT, np.int64)
    slots[order + 1] = bases[of_owner] + symbols
    length = max(len(taken), int(slots.max()) + 1) + 256  # any byte added to any base stays inside
    base, check = np.zeros(length, np.int32), np.full(length, -1, np.int32)
    base[slots[owners]] = bases
    check[slots[order + 1]] = slots[parents]
    return slots, base, check
