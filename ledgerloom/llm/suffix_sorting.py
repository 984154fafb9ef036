"""Sorting all suffixes of many byte strings by induction, with their common prefixes.

A suffix is small if it is less than the one that follows it in the text, else
large.  Small ones right after a large one, about a third of all, are ranked first:
by their bytes up to the next of their kind, then recursively by the ranks that
follow, twice as many each time.  From them all large suffixes are induced in
ascending order and from those all small ones in descending order: a suffix that
comes up hands on the one before it, under its first byte.

What is handed on waits in a priority queue, as tuples of place and common prefix
with the suffix queued before.  Each turn takes a whole byte's tuples.  The
queue writes them to disk once they exceed its memory, so only the text itself and
the ranks of the first sample stay in memory.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Bytes are raised by one and stay below 0xF6 in UTF-8; 0 ends the text.
END, BETWEEN = 0, 0xF8
FAR = np.int32(1 << 30)


class ByteQueue:
    """(place, common prefix) tuples in the order they come, by first byte; on disk beyond ``memory`` bytes."""

    def __init__(self, memory: int):
        self.memory, self.held, self.file = memory, 0, None
        self.waiting: dict[int, list] = {}

    def put(self, byte: int, places: np.ndarray, common: np.ndarray) -> None:
        self.waiting.setdefault(byte, []).append((places, common))
        self.held += places.nbytes + common.nbytes
        if self.held > self.memory:
            self._to_disk()

    def _to_disk(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.waiting.values():
            for i, part in enumerate(parts):
                if isinstance(part[0], np.ndarray):
                    parts[i] = (self.file.tell(), len(part[0]))
                    self.file.write(np.stack(part).astype(np.int32).tobytes())
        self.held = 0

    def take(self, byte: int) -> tuple[np.ndarray, np.ndarray] | None:
        """All tuples of a byte, in order; None if there are none."""
        parts = self.waiting.pop(byte, None)
        if parts is None:
            return None
        for i, part in enumerate(parts):
            if isinstance(part[0], np.ndarray):
                self.held -= part[0].nbytes + part[1].nbytes
            else:
                self.file.seek(part[0])
                parts[i] = tuple(np.frombuffer(self.file.read(8 * part[1]), np.int32).reshape(2, -1))
        return tuple(map(np.concatenate, zip(*parts)))


def _words(text: np.ndarray) -> np.ndarray:
    """For each place, the eight bytes from there on as one number that sorts like them; a view, which takes no memory."""
    return np.ndarray((len(text) - 7,), ">u8", text, 0, (1,))


def _agreed(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Common prefixes of pairs of suffixes, up to ``most`` bytes."""
    words, found, left = _words(text), np.full(len(a), most, np.int32), np.arange(len(a))
    for at in range(0, most, 8):
        differ = words[a + at] ^ words[b + at]
        done = differ != 0
        if done.any():
            # Without the bit below the highest, the conversion can't round up to the next power of two.
            high = differ[done] & ~(differ[done] >> np.uint64(1))
            found[left[done]] = np.minimum(at + (64 - np.frexp(high.astype(np.float64))[1]) // 8, most)
            a, b, left = a[~done], b[~done], left[~done]
    return found


def _refined(rank: np.ndarray, tied: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Ranks groups of equals anew by a further key and returns what is still tied; a rank is its group's first place."""
    if key.dtype == np.uint64:
        order = np.lexsort((key, rank[tied])) if rank[tied].any() else np.argsort(key)
    else:  # two ranks fit one number
        order = np.argsort(rank[tied] << 32 | key)
    tied, key = tied[order], key[order]
    group, at = rank[tied], np.arange(len(tied))
    begins = np.r_[True, group[1:] != group[:-1]][:len(tied)]
    new = begins | np.r_[True, key[1:] != key[:-1]][:len(tied)]
    rank[tied] = group + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(begins, at, 0))
    return tied[~(new & np.r_[new[1:], True])]


def _sample_order(text: np.ndarray, sample: np.ndarray, depth: int) -> np.ndarray:
    """The sampled suffixes in order, as far as their first ``depth`` bytes tell."""
    size = np.diff(sample, append=sample[-1]) + 1
    rank, tied, at = np.zeros(len(sample), np.int64), np.arange(len(sample)), 0
    words, settled = _words(text), [np.zeros(0, np.int64)]
    while len(tied):
        # A part that ends here is above one that goes on: its last byte begins a small suffix, the other's a large one.
        rest = np.clip(size[tied] - 8 * at, 0, 8)
        key = words[np.minimum(sample[tied] + 8 * at, len(words) - 1)].astype(np.uint64)
        key = np.where(rest == 8, key, key | np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.minimum(rest, 7) * 8).astype(np.uint64))
        tied = _refined(rank, tied, key)
        at += 1
        longer = np.zeros(len(sample), bool)
        longer[rank[tied[size[tied] > 8 * at]]] = True
        open_ = longer[rank[tied]]
        settled.append(tied[~open_])
        tied = tied[open_]
    tied, parts = np.concatenate(settled), 1
    while len(tied) and 2 * parts < depth:
        tied = _refined(rank, tied, rank[tied + parts])
        parts *= 2
    return np.argsort(rank, kind="stable")


class _Scan:
    """One pass over the sorted suffixes: each hands on its predecessor if that is of the kind ``small``."""

    def __init__(self, text, is_small, small: bool, most: int, memory: int):
        self.text, self.is_small, self.small, self.most = text, is_small, small, most
        self.queue = ByteQueue(memory)
        #: Smallest common prefix between neighbours since the last suffix that was queued under a byte.
        self.least = np.full(256, -1, np.int32)

    def hand_on(self, places: np.ndarray, common: np.ndarray) -> None:
        before = places - 1
        able = np.flatnonzero((places > 0) & (self.is_small[before] == self.small))
        byte = self.text[before[able]]
        order = np.argsort(byte, kind="stable")
        able, byte = able[order], byte[order]
        later = np.append(np.minimum.accumulate(common[::-1])[::-1], FAR)
        if len(able):
            first = np.r_[True, byte[1:] != byte[:-1]]
            spans = np.stack([np.where(first, 0, np.r_[0, able[:-1] + 1]), able + 1], axis=1).ravel()
            least = np.minimum.reduceat(np.append(common, FAR), spans)[::2]
            edges = np.flatnonzero(first)
            least[edges] = np.minimum(least[edges], self.least[byte[edges]])
            told = np.minimum(least + 1, self.most).astype(np.int32)
            ends = np.append(edges[1:], len(able))
            for b, lo, hi in zip(byte[edges].tolist(), edges.tolist(), ends.tolist()):
                self.queue.put(b, before[able[lo:hi]], told[lo:hi])
        self.least = np.minimum(self.least, later[0])
        if len(able):
            self.least[byte[edges]] = later[able[ends - 1] + 1]

    def take_all(self, byte: int):
        """Everything queued under a byte, also what its own suffixes hand on meanwhile."""
        found = []
        while (part := self.queue.take(byte)) is not None:
            found.append(part)
            self.hand_on(*part)
        return tuple(map(np.concatenate, zip(*found))) if found else None


def repeated_starts(strings: list[bytes], width: int, memory: int = 256_000_000) -> list[np.ndarray]:
    """For each string of UTF-8 bytes, whether the ``width`` bytes from each place on also start anywhere else."""
    if not strings:
        return []
    raised = np.frombuffer(b"".join(s + b"\xf7" for s in strings), np.uint8) + np.uint8(1)
    text = np.concatenate([raised, np.zeros(width + 16, np.uint8)])
    n = len(raised) + 1
    # Whether a suffix is small shows where its run of equal bytes ends.
    ends = np.flatnonzero(text[:n - 1] != text[1:n])
    is_small = np.append(np.repeat(text[ends] < text[ends + 1], np.diff(ends, prepend=-1)), True)
    sample = np.flatnonzero(is_small[1:] & ~is_small[:-1]) + 1
    ordered = sample[_sample_order(text, sample, width)].astype(np.int32)
    common = np.append(np.int32(0), _agreed(text, ordered[:-1], ordered[1:], width))
    edges = np.searchsorted(text[ordered], np.arange(257))
    repeated = np.zeros(n, bool)

    def mark(places, common):
        shared = common >= width
        repeated[places[shared]] = True
        repeated[places[np.flatnonzero(shared) - 1]] = True

    def seam(a, b):
        return _agreed(text, np.array([a]), np.array([b]), width)[0]

    used = np.flatnonzero(np.bincount(text[:n], minlength=256)).tolist()
    up, large = _Scan(text, is_small, False, width, memory), ByteQueue(memory)
    for byte in used:
        found = up.take_all(byte)
        if found:
            large.put(byte, *found)
        own, shared = ordered[edges[byte]:edges[byte + 1]], common[edges[byte]:edges[byte + 1]].copy()
        if len(own):
            shared[0] = seam(found[0][-1], own[0]) if found else 0
            up.hand_on(own, shared)
    down = _Scan(text, is_small, True, width, memory)
    for byte in reversed(used):
        found = down.take_all(byte)
        if found:
            mark(*found)
        others = large.take(byte)
        if others:
            places, shared = others
            joint = seam(places[-1], found[0][-1]) if found else 0
            turned = np.append(np.int32(joint), shared[:0:-1]).astype(np.int32)
            mark(places, shared)
            if joint >= width:
                repeated[[places[-1], found[0][-1]]] = True
            down.hand_on(places[::-1], turned)
    starts = np.cumsum([0, *(len(s) + 1 for s in strings)])
    return [repeated[at:at + max(0, len(s) - width + 1)] for at, s in zip(starts.tolist(), strings)]
