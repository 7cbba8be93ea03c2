"""Token ids of many texts, found word by word.

Tokenizers treat most texts as words that do not influence each other, and few
words make up most of a corpus.  So the words of a batch are told apart with
Arrow, only those that are new go to the tokenizer, and the ids of all texts
are gathered from the ids of the distinct words in one numpy step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of words and ids that a task remembers; beyond them it forgets the half not used for longest.
REMEMBERED_BYTES = 16 << 20
#: Bytes of text that are handled at once; a longer text is handled alone.
BATCH_BYTES = 2 << 20

#: White space, and the sign that SentencePiece writes for a blank.
_SPACE = r"[\s\v\x{85}\x{2581}\p{Z}]"
#: A blank at either end of a text or next to other white space.
_RUN = f"^ |{_SPACE} | {_SPACE}| $"


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one run after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def batches_of(column: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) for consecutive rows of bounded size; a null is an empty text."""
    column = pc.fill_null(column, "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(column):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + batch_bytes, side="right")))
        yield row, column.slice(row, end - row)
        row = end


def packed(found: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Some lists of ids as one row of ids and the lists' sizes."""
    found = list(found)
    sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    return np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(sizes.sum())), sizes


class WordIds:
    """Encodes texts with ``encode_new``, which gives the ids of some distinct words and how many each has.

    Words are parted by blanks.  Where ``keeps_space`` is set, white space
    becomes tokens too, and a text with runs of it counts as a single word.
    """

    def __init__(self, encode_new: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], keeps_space: bool = True) -> None:
        self.encode_new, self.keeps_space = encode_new, keeps_space
        self.names = pa.array([], pa.string())
        self.ids = np.zeros(0, dtype=np.int32)
        self.sizes, self.used = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.time = 0

    def places(self, names: pa.Array) -> np.ndarray:
        """Where distinct words stand among the remembered ones, after encoding those that are new."""
        place = pc.fill_null(pc.index_in(names, value_set=self.names), -1).to_numpy(zero_copy_only=False)
        new = place < 0
        if new.any():
            place = place.copy()
            added = names.filter(pa.array(new))
            ids, sizes = self.encode_new(added)  # which may itself add words
            place[new] = len(self.names) + np.arange(len(added))
            self.names = pa.concat_arrays([self.names, added])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
            self.used = np.concatenate([self.used, np.zeros(len(self.sizes) - len(self.used), dtype=np.int64)])
        self.used[place] = self.time
        return place

    def gather(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in these places, and their sizes."""
        sizes = self.sizes[place]
        return self.ids[runs((np.cumsum(self.sizes) - self.sizes)[place], sizes)], sizes

    def forget(self) -> None:
        size = pc.binary_length(self.names).to_numpy(zero_copy_only=False) + 4 * self.sizes + 20
        if size.sum() > REMEMBERED_BYTES:
            latest = np.argsort(-self.used, kind="stable")
            kept = np.sort(latest[np.cumsum(size[latest]) <= REMEMBERED_BYTES // 2])
            self.ids, self.sizes = self.gather(kept)
            self.names, self.used = self.names.take(pa.array(kept)), self.used[kept]

    def words_of(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """All words, and the first word and the number of words of each text."""
        first, count = np.zeros(len(texts), dtype=np.int64), np.ones(len(texts), dtype=np.int64)
        whole = np.zeros(len(texts), dtype=bool)
        if self.keeps_space:
            whole = pc.match_substring_regex(texts, _RUN).to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        offsets = lists.offsets.to_numpy()
        first[~whole], count[~whole] = offsets[:-1], np.diff(offsets)
        first[whole] = len(lists.values) + np.arange(whole.sum())
        return pa.concat_arrays([lists.values, texts.filter(pa.array(whole))]), first, count

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's begin."""
        self.time += 1
        words, first, count = self.words_of(texts)
        coded = words.dictionary_encode()
        place = self.places(coded.dictionary)
        ids, sizes = self.gather(place[coded.indices.to_numpy()[runs(first, count)]])
        self.forget()
        pa.default_memory_pool().release_unused()  # workers stay, and later stages need the memory
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids, ends[np.concatenate([[0], np.cumsum(count)])]
