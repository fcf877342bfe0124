"""Sort the suffixes of many strings column by column.

All strings grow from their ends by one symbol a round. The suffix that starts with the new symbol
belongs where its symbol and the place of the rest of the string say, so each round is one merge
of new entries into a sorted list, and no suffix is ever compared as a whole. The symbols before
the sorted suffixes are the Burrows-Wheeler transform of the collection; each round also updates
how many symbols neighbours in the list have in common.
"""

from __future__ import annotations

import numpy as np

#: Bytes that make up one symbol. Every string is read from each of the first SYMBOL places.
SYMBOL = 16
_BLOCK = 64


def _range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of values[first : last + 1] for each pair; first <= last."""
    result = values[first]
    wide = np.flatnonzero(first < last)
    if not len(wide):
        return result
    first, last = first[wide], last[wide]
    padded = np.append(values, np.full(-len(values) % _BLOCK + _BLOCK, np.iinfo(values.dtype).max, values.dtype))
    blocks = np.append(padded.reshape(-1, _BLOCK).min(axis=1), np.iinfo(values.dtype).max).astype(values.dtype)

    def least(array: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Over [start, stop), or the largest value where that is empty."""
        found = np.full(len(start), np.iinfo(array.dtype).max, array.dtype)
        some = np.flatnonzero(start < stop)
        some = some[np.argsort(-start[some])]  # from the end, so that reduceat reads nothing between the ranges
        if len(some):
            found[some] = np.minimum.reduceat(array, np.column_stack([start[some], stop[some]]).ravel())[::2]
        return found

    stop = last + 1
    left, right = -(-first // _BLOCK), stop // _BLOCK
    inside = left <= right
    ends = least(padded, first, np.where(inside, left * _BLOCK, stop))
    starts = least(padded, np.where(inside, right * _BLOCK, stop), stop)
    middle = least(blocks, np.where(inside, left, 0), np.where(inside, right, 0))
    result[wide] = np.minimum(np.minimum(ends, starts), middle)
    return result


def symbols(text: np.ndarray) -> np.ndarray:
    """A number for the SYMBOL bytes at each place of a text; equal bytes have equal numbers."""
    padded = np.append(text, np.zeros(SYMBOL, np.uint8))
    codes, width = padded.astype(np.int64), 1
    while width < SYMBOL:
        pairs = codes[:-width] << 32 | codes[width:]
        # numbers of up to 3 bytes need no ranking
        codes = padded[:-1].astype(np.int64) << 8 | padded[1:] if width == 1 else np.unique(pairs, return_inverse=True)[1]
        width *= 2
    return codes[: len(text)]


def repeated_windows(texts: list[bytes], counts: np.ndarray, window: int) -> np.ndarray:
    """Which windows of some distinct texts occur more than once in all of them.

    ``counts`` says how often each text occurs. Returns a mark for each place of the joined texts,
    true where a repeated window begins. ``window`` is a multiple of SYMBOL.
    """
    text = np.frombuffer(b"".join(texts), np.uint8)
    codes = symbols(text)
    sizes = np.array([len(one) for one in texts])
    begins = np.cumsum(sizes) - sizes
    shift = np.arange(SYMBOL)
    lengths = ((sizes[:, None] - shift) // SYMBOL).ravel()  # symbols of each string
    origin = (begins[:, None] + shift).ravel()
    weight = np.repeat(counts, SYMBOL)

    first = np.empty(0, np.int32)  # a suffix's first symbol,
    tail = np.empty(0, np.int32)  # the place of the rest in the list,
    common = np.empty(0, np.int32)  # the symbols in common with the suffix before it,
    entry = np.empty(0, np.int32)  # and its number in order of insertion
    inserted: list[tuple[np.ndarray, np.ndarray]] = []  # where suffixes begin in the text, how often it occurs
    latest = np.full(len(lengths), -1, np.int32)
    for done in range(int(lengths.max(initial=0))):
        active = np.flatnonzero(lengths > done)
        begin = origin[active] + SYMBOL * (lengths[active] - 1 - done)
        key = codes[begin] << 32 | latest[active] + 1
        order = np.argsort(key)
        active, begin, key = active[order], begin[order], key[order]
        new = np.searchsorted(first.astype(np.int64) << 32 | tail + 1, key, "right") + np.arange(len(key))
        added = np.zeros(len(first) + len(new) + 1, bool)
        added[new] = True
        old = np.flatnonzero(~added[:-1])
        moved = np.append(old, -1).astype(np.int32)  # the last one is for suffixes without a rest
        merged = []
        numbers = np.arange(len(first), len(first) + len(new))
        for had, more in ((first, key >> 32), (tail, latest[active]), (common, 0), (entry, numbers)):
            both = np.empty(len(first) + len(new), np.int32)
            both[old], both[new] = had, more
            merged.append(both)
        first, tail, shared, entry = merged
        inserted.append((begin, weight[active]))
        # what new suffixes have in common with their neighbours follows from the rests
        touched = np.flatnonzero(added[1:-1] | added[:-2]) + 1
        low, high = tail[touched - 1], tail[touched]
        alike = first[touched - 1] == first[touched]
        longer = alike & (low >= 0)
        shared[touched] = alike
        shared[touched[longer]] += _range_minima(common, low[longer] + 1, high[longer])
        common, tail = shared, moved[tail]
        latest[active] = new

    if not inserted:
        return np.zeros(len(text), bool)
    place, times = (np.concatenate(parts)[entry] for parts in zip(*inserted, strict=True))
    joined = common >= window // SYMBOL
    group = np.cumsum(~joined)
    enough = np.bincount(group, times)[group] > 1
    marks = np.zeros(len(text), bool)
    ends = np.repeat(begins + sizes, sizes)
    marks[place[enough]] = True
    return marks & (np.arange(len(text)) + window <= ends)
