"""Token ids of whole texts by way of their distinct space-separated parts.

Byte-level tokenizers split a text before they merge, and never join a
letter with the space after it. So each part between two single spaces, with
the space before it, can be encoded alone. A task encodes each distinct part
once and keeps it for the texts that follow.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A part that is empty or begins with white space continues the run before it.
_CONTINUES = r"^(?:$|[\x09-\x0d\x1c-\x20\x{85}\p{Z}])"


class KnownPieces:
    """The ids of distinct strings, encoded on first sight; starts anew when ``most`` are held.

    ``encode`` returns the ids of all given strings in a row, and how many each has.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 600_000) -> None:
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.strings = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)

    def find(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``ids, start, size``: string ``i`` has ``size[i]`` ids from ``start[i]``."""
        strings = strings.cast(pa.large_string())
        if len(self.strings) > self.most:
            self._clear()
        at = pc.index_in(strings, value_set=self.strings)
        unknown = pc.is_null(at)
        at = at.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        new = strings.filter(unknown).dictionary_encode()
        if len(new):
            at[unknown.to_numpy(zero_copy_only=False)] = len(self.strings) + new.indices.to_numpy()
            ids, sizes = self.encode(new.dictionary.to_pylist())
            self.ids, self.sizes = np.concatenate((self.ids, ids.astype(np.uint32))), np.concatenate((self.sizes, sizes))
            self.strings = pa.concat_arrays([self.strings, new.dictionary])
        return self.ids, (np.cumsum(self.sizes) - self.sizes)[at], self.sizes[at]


def gather_runs(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Several runs of ``values``, one after another."""
    shift = start - (np.cumsum(size) - size)
    return values[np.arange(size.sum()) + np.repeat(shift, size)]


def encode_texts(texts: pa.Array, known: KnownPieces, encode_whole: Callable[[str], list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in order, and where each text's ids begin (one entry more than texts).

    Texts with runs of white space that a split at single spaces would tear
    are encoded whole.
    """
    texts = texts.fill_null("")
    parts = pc.split_pattern(texts, " ")
    counts = pc.list_value_length(parts).to_numpy()
    coded = parts.flatten().dictionary_encode()
    codes, names = coded.indices.to_numpy(), coded.dictionary
    first = np.cumsum(counts) - counts
    torn = pc.match_substring_regex(names, _CONTINUES).to_numpy(zero_copy_only=False)[codes]
    whole = np.add.reduceat(torn, first) > 0 if len(texts) else np.zeros(0, dtype=bool)
    lead = names.take(pa.array(codes[first]))
    spaced = pc.binary_join_element_wise(pa.scalar(" ", names.type), names, pa.scalar("", names.type))
    ids, begin, size = known.find(pa.concat_arrays([spaced, lead]))
    at = codes.astype(np.int64)
    at[first] = len(names) + np.arange(len(texts))
    begin, size = begin[at], size[at]
    size[np.repeat(whole, counts)] = 0
    if not whole.any():
        return gather_runs(ids, begin, size), np.concatenate(([0], np.cumsum(size)))[np.append(first, len(size))]
    own = [np.asarray(encode_whole(t.as_py()), dtype=np.uint32) for t in texts.filter(pa.array(whole))]
    size[first[whole]] = [len(x) for x in own]
    begin[first[whole]] = len(ids) + np.cumsum([len(x) for x in own]) - [len(x) for x in own]
    return (gather_runs(np.concatenate((ids, *own)), begin, size),
            np.concatenate(([0], np.cumsum(size)))[np.append(first, len(size))])
