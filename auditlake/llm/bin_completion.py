"""Packing lengths into as few bins as possible, by bin completion.

Lengths are given as counts, so the work depends on how many different lengths there are and not on
how many items. Each step takes the longest length left and fills the rest of its bin. Only
undominated fillings count: those to which nothing can be added and in which nothing can be swapped
for something longer. The filling with least waste comes first, which makes the first solution a
best-fit one; the search then looks for better solutions and leaves every branch whose waste
already rules out fewer bins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

Pattern = tuple[tuple[int, ...], int]  # the lengths of a bin, longest first, and how many bins are like it

MOST_STEPS = 4_000


def least_bins(counts: Counter[int], size: int) -> int:
    """A lower bound: long items need bins of their own, and short ones the room that these leave."""
    best = 0
    for short in range(size // 2 + 1):
        full = sum(n for length, n in counts.items() if length > size - short)
        half = {length: n for length, n in counts.items() if size // 2 < length <= size - short}
        rest = sum(length * n for length, n in counts.items() if short <= length <= size // 2)
        room = sum((size - length) * n for length, n in half.items())
        best = max(best, full + sum(half.values()) - (min(0, room - rest) // size))
    return best


def _longest_needed(available: dict[int, int], room: int) -> list[int | None]:
    """For each sum up to ``room``: the least length such that items no longer than it can add up to the sum, or None."""
    needed: list[int | None] = [0, *[None] * room]
    sums, within = 1, (1 << room + 1) - 1  # bit n is set if items add up to n
    for length in sorted(available):
        before, copies, step = sums, available[length], 1
        while copies:
            step = min(step, copies)
            sums |= sums << step * length & within
            copies -= step
            step *= 2
        new = sums & ~before
        while new:
            needed[new.bit_length() - 1] = length
            new ^= 1 << new.bit_length() - 1
        if sums == within:
            break
    return needed


def fillings(counts: Counter[int], room: int) -> Iterator[tuple[int, tuple[int, ...]]]:
    """All fillings of ``room`` with their waste: least waste first, and of those the ones with the longest items."""
    available = {length: min(n, room // length) for length, n in counts.items() if n and length <= room}
    lengths = sorted(available, reverse=True)
    needed = _longest_needed(available, room)

    def runs(rest: int, start: int) -> Iterator[tuple[int, int, int]]:
        """How many copies of which length can come next, so that shorter items can add up to what is left."""
        for i in range(start, len(lengths)):
            length = lengths[i]
            for copies in range(min(available[length], rest // length), 0, -1):
                left = rest - copies * length
                if needed[left] is not None and needed[left] < length:
                    yield i, copies, left

    for waste in range(room + 1):
        if needed[room - waste] is None:
            continue
        if waste == room:
            yield waste, ()
            return
        chosen: list[tuple[int, int]] = []
        stack = [runs(room - waste, 0)]
        while stack:
            i, copies, left = next(stack[-1], (0, 0, 0))
            del chosen[len(stack) - 1 :]
            if not copies:
                stack.pop()
                continue
            chosen.append((lengths[i], copies))
            if left:
                stack.append(runs(left, i + 1))
            else:
                yield waste, tuple(length for length, copies in chosen for _ in range(copies))


def is_dominated(filling: tuple[int, ...], waste: int, counts: Counter[int]) -> bool:
    """Whether an item of ``counts`` could be added, or take the place of a shorter one."""
    used = Counter(filling)
    return any(counts[longer] > used[longer] for length in (0, *used) for longer in range(length + 1, length + waste + 1))


def pack(counts: Counter[int], size: int) -> list[Pattern]:
    """Patterns that together hold all items. The search ends at the lower bound or after ``MOST_STEPS`` steps."""
    total, bound = sum(length * n for length, n in counts.items()), least_bins(counts, size)
    left = Counter({length: n for length, n in counts.items() if n})
    best: list[Pattern] = []
    fewest = None
    path: list[Pattern] = []
    wasted = [0]

    def repeated(longest: int, waste: int, filling: tuple[int, ...]) -> tuple[int, Pattern]:
        pattern = (longest, *filling)
        times = min(left[length] // n for length, n in Counter(pattern).items())
        return waste * times, (pattern, times)

    def options() -> Iterator[tuple[int, Pattern | None]]:
        """Ways to fill the next bin. Dominated ones come as None, so that passing them over counts as a step."""
        longest = max(left)
        others = left - Counter([longest])
        # Most bins are filled only once, so nothing but the first filling is kept until another is asked for.
        yield repeated(longest, *next(fillings(others, size - longest)))
        others = left - Counter([longest])
        for waste, filling in islice(fillings(others, size - longest), 1, None):
            yield (0, None) if is_dominated(filling, waste, others) else repeated(longest, waste, filling)

    def undo() -> None:
        pattern, times = path.pop()
        wasted.pop()
        for length in pattern:
            left[length] += times

    stack = [options()] if left else []
    steps = 0
    while stack and (fewest is None or fewest > bound and steps < MOST_STEPS):
        steps += 1
        option = next(stack[-1], None)
        if option is None:
            stack.pop()
            if path:
                undo()
            continue
        waste, pattern = option
        if pattern is None or fewest is not None and total + wasted[-1] + waste > (fewest - 1) * size:
            continue
        for length in pattern[0]:
            left[length] -= pattern[1]
            if not left[length]:
                del left[length]
        path.append(pattern)
        wasted.append(wasted[-1] + waste)
        if left:
            stack.append(options())
            continue
        bins = sum(times for _, times in path)
        if fewest is None or bins < fewest:
            best, fewest = list(path), bins
        undo()
    return best
