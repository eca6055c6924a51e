"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library
that treats words apart (it drops white space and lower-cases).

The same words come back all the time, so each worker remembers the ids of the
words it has met and only new ones go through the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetzones.llm.remembered import remembered

#: Words a worker remembers before it starts afresh.
REMEMBERED = 1_200_000
#: What may follow a letter or digit without changing its word's ids.
_TAIL = b".,;:!?%&$*#"
_LETTER_LAST = re.compile(rb"[a-z0-9]\Z|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]\Z").search
#: Bytes of text whose new words are looked up together.
BLOCK = 1 << 23
#: New words that go through the tokenizer as one text; it takes far more memory than they do.
TOGETHER = 1 << 14


def _retyped(texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """The same bytes as texts or as binary values; they needn't be valid UTF-8."""
    return pa.Array.from_buffers(kind, len(texts), texts.buffers(), offset=texts.offset)


class WordEncoder:
    """Turns UTF-8 texts into ids, four little-endian bytes for each."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.ids: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        """Take a word with punctuation behind it apart, as the tokenizer would,
        since the rest is often known."""
        parted = []
        for word in words:
            body = word.rstrip(_TAIL)
            if body != word and _LETTER_LAST(body):
                parted.append((word, body, word[len(body):]))
        plain = words.difference(w for w, _, _ in parted).union(b for _, b, _ in parted).union(t for _, _, t in parted)
        unknown = list(plain.difference(self.ids))
        for at in range(0, len(unknown), TOGETHER):
            self._encode(unknown[at:at + TOGETHER])
        self.ids.update((word, self.ids[body] + self.ids[tail]) for word, body, tail in parted)

    def _encode(self, words: list[bytes]) -> None:
        """One text of all the words costs far less than many short ones."""
        text = b" ".join(words).decode("utf-8", "replace")
        found = self.tokenizer.encode(text, add_special_tokens=False)
        first = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(found))[::2]
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == ord(" "))
        cuts = [0, *(4 * np.searchsorted(first, spaces)).tolist(), 4 * len(found)]
        ids = np.array(found.ids, "<u4").tobytes()
        self.ids.update(zip(words, map(ids.__getitem__, map(slice, cuts, cuts[1:]))))

    def _block(self, texts: list[bytes]) -> Iterator[bytes]:
        # special tokens are only such in their own spelling
        lowered = pa.array([t if b"<|" in t else t.lower() for t in texts], pa.large_binary())
        words = pc.ascii_split_whitespace(_retyped(lowered, pa.large_string()))
        # each different word is looked up once, however often the block holds it
        coded = words.values.dictionary_encode()
        different = _retyped(coded.dictionary, pa.large_binary()).to_pylist()
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        ids = list(map(self.ids.get, different))
        # white space at either end leaves an empty word
        if new := {word for word, known in zip(different, ids) if known is None and word}:
            self._learn(new)
        ids = [self.ids.get(word, b"") if known is None else known for word, known in zip(different, ids)]
        joined = pa.array(ids, pa.large_binary()).take(coded.indices)
        _, ends, data = joined.buffers()
        cuts = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        yield from (data[begin:end].to_pybytes() for begin, end in zip(cuts, cuts[1:]))

    def __call__(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """The ids of each text; none for null."""
        block, size = [], 0
        for text in texts:
            block.append(text or b"")
            size += len(block[-1])
            if size >= BLOCK:
                yield from self._block(block)
                block, size = [], 0
        yield from self._block(block)


def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition, made on first use."""
    return remembered(("encoder", hash(definition)), lambda: WordEncoder(definition))


def read_definition(path: str | None = None) -> str:
    """The text of a tokenizer file (``word_bpe_49k.json`` in ``TOKENIZER_DIR``
    by default), to be sent to the executors along with the code."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
