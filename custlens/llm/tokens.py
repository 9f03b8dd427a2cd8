"""Fast encoding of many texts with the tokenizers library.

Texts are cut into pieces where no token can reach across: before white space,
and after a word's letters if an ASCII sign or digit follows. Pieces are found
and hashed with numpy, and only those not seen before are given to the
tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from custlens.llm.text import EXACT, FOLDED, text_chunks, word_hashes

#: Pieces and ids that a task remembers before it starts afresh.
REMEMBERED, REMEMBERED_IDS = 400_000, 4_000_000

#: Pieces given to the tokenizer in one call, whose results are large objects.
AT_ONCE = 4_096

_SPACE, _LETTER, _OTHER_SPACE = (np.zeros(256, dtype=bool) for _ in range(3))
_SPACE[[10, 32]] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_OTHER_SPACE[[9, 11, 12, 13, 28, 29, 30, 31]] = True


def _other_spaces(data: np.ndarray) -> np.ndarray:
    """Places of white space other than spaces and line breaks."""
    ahead = np.concatenate([data, np.zeros(2, np.uint8)])
    found = [np.flatnonzero(_OTHER_SPACE[data])]
    at = np.flatnonzero(data == 0xC2)
    found.append(at[np.isin(ahead[at + 1], [0x85, 0xA0])])
    at = np.flatnonzero((data >= 0xE1) & (data <= 0xE3))
    points = (data[at] & 15).astype(np.int32) << 12 | (ahead[at + 1] & 63).astype(np.int32) << 6 | ahead[at + 2] & 63
    spaces = [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    return np.concatenate([*found, at[np.isin(points, spaces)]])


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin; each ends where the next one begins.
    Texts with other white space are one piece."""
    if not len(data):
        return np.empty(0, dtype=np.int64)
    texts = np.unique(offsets[:-1][np.diff(offsets) > 0])
    border = np.zeros(len(data) + 1, dtype=bool)
    border[texts] = True
    border[-1] = True
    space = _SPACE[data]
    before = np.concatenate([[True], space[:-1]])
    starts = border[:-1] | (space & ~before)

    # Latin letters beyond ASCII are the byte C3 and one more, but for two signs.
    letter = _LETTER[data]
    accented = np.flatnonzero(data[:-1] == 0xC3)
    accented = accented[(data[accented + 1] != 0x97) & (data[accented + 1] != 0xB7)]
    letter[accented] = letter[accented + 1] = True
    words = np.flatnonzero(letter & (before | border[:-1]))
    stops = np.flatnonzero(np.append(~letter, True) | border)
    ends = stops[np.searchsorted(stops, words, side="right")]
    ends = ends[~border[ends]]
    starts[ends[data[ends] < 128]] = True

    whole = np.unique(np.searchsorted(texts, _other_spaces(data), side="right")) - 1
    ends_of_texts = np.append(texts[1:], len(data))
    for text in whole.tolist():
        starts[texts[text] + 1:ends_of_texts[text]] = False
    return np.flatnonzero(starts)


class TextEncoder:
    """Encodes whole texts, each distinct piece once.

    The ids are those of ``encode(text, add_special_tokens=False)``; strings
    that look like special tokens are ordinary text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        #: The smallest unsigned type that holds every id.
        self.dtype = np.dtype("u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "u4")
        #: Pieces that differ only in the case of A-Z are one to a tokenizer in lower case.
        self.values = FOLDED if '"Lowercase"' in self.tokenizer.to_str().partition('"pre_tokenizer"')[0] else EXACT
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, dtype=np.uint64)  # hashes of known pieces, in order
        self.starts = self.lengths = np.empty(0, dtype=np.int64)  # their places in ids
        self.ids = np.empty(0, dtype=self.dtype)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = [self.ids]
        lengths = np.empty(len(pieces), dtype=np.int64)
        for at in range(0, len(pieces), AT_ONCE):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces[at:at + AT_ONCE], add_special_tokens=False)]
            lengths[at:at + len(ids)] = [len(i) for i in ids]
            found.append(np.array([i for own in ids for i in own], dtype=self.dtype))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        places = np.searchsorted(self.keys, keys)
        self.keys, self.starts, self.lengths = (np.insert(old, places, new) for old, new in (
            (self.keys, keys), (self.starts, starts), (self.lengths, lengths)))
        self.ids = np.concatenate(found)

    def encode_chunk(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text of a chunk, given as by ``text_chunks``."""
        if len(self.keys) > REMEMBERED or len(self.ids) > REMEMBERED_IDS:
            self._forget()
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        keys, first, places = np.unique(word_hashes(data, starts, ends, self.values), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            self._learn(keys[new], [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        known = np.searchsorted(self.keys, keys)[places]
        lengths = self.lengths[known]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[known] - upto[:-1], lengths) + np.arange(upto[-1])]
        cuts = upto[np.searchsorted(starts, offsets)].tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        return [ids for _, _, data, offsets in text_chunks(pa.array(texts, pa.string())) for ids in self.encode_chunk(data, offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per Python process. It uses
    one thread, as a task has one core and more threads would hold more memory."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)
