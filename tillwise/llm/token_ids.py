"""Token ids of many texts in a task, each distinct word encoded by the tokenizer once.

Byte-pair tokenizers treat the words of a text independently, so the ids of a text are the
ids of its words in a row. Words repeat far more often than texts; a bounded table from word
to ids makes the tokenizer work on new words only, and Arrow splits the texts, looks the
words up and puts the ids together. The results equal those of encoding whole texts; texts
in which a cut could change the result go to the tokenizer whole.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# One tokenizer thread: the tasks of an executor already use its cores.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Texts are cut before spaces, around line ends, and before the full stop or comma that ends
# a word. That is safe unless white space follows white space, or the text has unusual white
# space, the start of a special token's string, or the character that marks the cuts.
UNSAFE = (
    r"[ \n][ \n]|<\||[\x00-\x09\x0b-\x1f\x7f-\xa0\x{1680}\x{180e}\x{2000}-\x{200f}"
    r"\x{2028}-\x{202f}\x{205f}-\x{2064}\x{3000}\x{feff}]"
)
CUT = "\0"

# Distinct words kept per Python worker; the table is emptied when it would grow beyond.
MAX_WORDS = 1_500_000

# Texts split at a time.
ROWS = 5_000


class WordTable:
    """A growing table from words to their ids; subclasses say how to encode new words."""

    def __init__(self, max_words: int):
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())

    def _new_ids(self, words: pa.Array) -> pa.Array:
        """Ids of each word, as little-endian unsigned 32-bit integers."""
        raise NotImplementedError

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words."""
        at = pc.index_in(words, value_set=self.words)
        if len(self.words) + at.null_count > self.max_words:
            self._forget()
            at = pa.nulls(len(words), pa.int32())
        if at.null_count:
            new = words.filter(at.is_null())
            places = np.cumsum(at.is_null().to_numpy(zero_copy_only=False)) - 1 + len(self.words)
            at = pc.coalesce(at, pa.array(places, pa.int32()))
            self.ids = pa.concat_arrays([self.ids, self._new_ids(new)])
            self.words = pa.concat_arrays([self.words, new])
        return self.ids.take(at)

    def joined(self, cut: pa.ListArray) -> Iterator[bytes]:
        """The ids of each text that was cut into words."""
        words = cut.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        bounds = np.frombuffer(ids.buffers()[1], dtype=np.int64)[: len(ids) + 1]
        at = bounds[cut.offsets.to_numpy() - cut.offsets[0].as_py()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        for a, b in zip(at, at[1:]):
            yield bytes(data[a:b])


class WordEncoder(WordTable):
    """Encodes arrays of texts with one tokenizer."""

    def __init__(self, tokenizer_file: str, max_words: int = MAX_WORDS):
        from tokenizers import Tokenizer

        super().__init__(max_words)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # A tokenizer that ignores case or spaces has fewer words to learn.
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.drops_spaces = not self.tokenizer.encode(" ", add_special_tokens=False).ids and (
            self.tokenizer.encode(" a", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        )

    def _new_ids(self, texts: pa.Array) -> pa.Array:
        """The tokenizer's ids of each text."""
        parts = [pa.array([], pa.large_binary())]
        for i in range(0, len(texts), 10_000):
            found = self.tokenizer.encode_batch_fast(texts.slice(i, 10_000).to_pylist(), add_special_tokens=False)
            ids = pa.array([x.ids for x in found], pa.large_list(pa.uint32()))
            bounds = pa.py_buffer(4 * ids.offsets.to_numpy())
            data = pa.py_buffer(np.ascontiguousarray(ids.values.to_numpy(), dtype="<u4"))
            parts.append(pa.Array.from_buffers(pa.large_binary(), len(ids), [None, bounds, data]))
        return pa.concat_arrays(parts)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null is an empty text."""
        for i in range(0, len(texts), ROWS):
            yield from self._encode(pc.fill_null(texts.slice(i, ROWS).cast(pa.large_string()), ""))

    def _encode(self, texts: pa.Array) -> Iterator[bytes]:
        unsafe = pc.match_substring_regex(texts, UNSAFE)
        whole = self._new_ids(texts.filter(unsafe))
        plain = pc.if_else(unsafe, "", texts)
        plain = pc.ascii_lower(plain) if self.lowers else plain
        plain = pc.replace_substring_regex(plain, r"(\pL)([.,][ \n])", rf"\1{CUT}\2")
        plain = pc.replace_substring(plain, "\n", f"{CUT}\n{CUT}")
        cut = pc.split_pattern(pc.replace_substring(plain, " ", CUT if self.drops_spaces else f"{CUT} "), CUT)
        others = iter(whole)
        for ids, alone in zip(self.joined(cut), unsafe.to_pylist()):
            yield next(others).as_py() if alone else ids


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; it outlives a task."""
    return WordEncoder(tokenizer_file)
