"""A run-length compressed Burrows-Wheeler index over many short strings.

Rows are the suffixes of all strings in sorted order. Their preceding bytes
form long runs when strings repeat, so the index stores runs: where each
begins, its byte, and where its first row leads. Walking all strings backwards
through the runs gives, at every position, the rows that match it.
"""

from __future__ import annotations

import numpy as np


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.concatenate([[0], np.cumsum(sorted_keys[1:] != sorted_keys[:-1])])
    return ranks


class RunIndex:
    """Finds, for each position of the strings, the smallest owner of the same next ``length`` bytes.

    ``data`` holds the strings one after another, ``sizes`` their lengths and
    ``owners`` a number for each. Owners are sampled once per match interval:
    runs end where the next ``length`` bytes change.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int):
        self.length, self.sizes, count = length, sizes, len(sizes)
        ends = np.cumsum(sizes + 1) - 1  # each string is followed by an end mark, the smallest symbol
        used = np.flatnonzero(np.bincount(data, minlength=256))
        bits = int(len(used)).bit_length()
        code = np.zeros(256, np.int64)
        code[used] = np.arange(1, len(used) + 1)
        symbols = np.zeros(len(data) + count, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[ends] = False
        symbols[inside] = code[data]
        left = np.repeat(ends, sizes + 1) - np.arange(len(symbols))  # bytes up to the end mark

        def ahead(values: np.ndarray, step: int) -> np.ndarray:
            if not step:
                return np.zeros_like(values)
            moved = np.zeros_like(values)
            moved[:-step] = values[step:]
            moved[left < step] = 0
            return moved

        # Ranks of the next bytes, over twice as many each time; as many symbols as fit start in one number.
        keys, reach, longest, same = symbols, 1, int(sizes.max(initial=0)), None
        for reach in range(2, min(63 // bits, length) + 1):
            keys = (keys << bits) | ahead(symbols, reach - 1)
        while True:
            if reach >= longest:
                rows = np.argsort(keys, kind="stable")  # equal suffixes by string
                break
            ranks = _ranks(keys) + 1
            if same is None and reach * 2 >= length:
                same = ranks * (len(symbols) + 2) + ahead(ranks, length - reach)
            keys, reach = ranks * (len(symbols) + 2) + ahead(ranks, reach), reach * 2
        if same is None:
            same = keys

        before = np.where(rows > 0, symbols[rows - 1], 0)
        matches = same[rows]
        new_match = np.concatenate([[True], matches[1:] != matches[:-1]])
        starts = np.flatnonzero(new_match)
        owner_of_row = np.repeat(owners, sizes + 1)[rows]
        self.smallest = np.minimum.reduceat(owner_of_row, starts)
        self.run_rows = np.flatnonzero(new_match | np.concatenate([[True], before[1:] != before[:-1]]))
        self.run_match = np.cumsum(new_match)[self.run_rows] - 1
        run_bytes = before[self.run_rows]
        run_sizes = np.diff(np.append(self.run_rows, len(rows)))
        order = np.argsort(run_bytes, kind="stable")  # rows led to: by byte, then in order
        self.run_leads = np.empty(len(order), np.int64)
        self.run_leads[order] = np.cumsum(run_sizes[order]) - run_sizes[order]

    def smallest_owners(self) -> np.ndarray:
        """For each string in turn, the smallest owner at every position with ``length`` bytes left."""
        wanted = np.maximum(self.sizes - self.length + 1, 0)
        found = np.zeros(int(wanted.sum()), np.int64)
        place = np.cumsum(wanted) - 1  # of each string's last wanted position
        active = np.flatnonzero(wanted)
        rows, walked = active.copy(), 0  # the end marks are the first rows, in order of the strings
        while len(active):
            run = np.searchsorted(self.run_rows, rows, "right") - 1
            if walked >= self.length:
                found[place[active] - (walked - self.length)] = self.smallest[self.run_match[run]]
            more = self.sizes[active] > walked
            rows = (self.run_leads[run] + rows - self.run_rows[run])[more]
            active, walked = active[more], walked + 1
        return found
