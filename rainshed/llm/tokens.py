"""Encode texts as token ids using a ``tokenizers`` tokenizer file."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rainshed.llm.words import Words

ID_TYPE = np.dtype("<u4")

# The cache slots and id buffer together use about 100 MB per worker.
_CACHE_SLOT_BITS = 22
_CACHE_IDS = 2**23
_SLOT_DTYPE = np.dtype([("word", np.uint64), ("start", np.int32), ("count", np.int32)])
_SEPARATOR = " \x01 "
_RUN_WORDS = 24
_PROBE_TEXT = " It's 42,\tnot\n\n'seven' --  Éé .\x0b.\x0c x\r\ny "


class TokenEncoder:
    """Encodes texts exactly as the tokenizer does, without special tokens, padding or truncation.

    A tokenizer that discards whitespace gives a word the same ids regardless of context. For such
    tokenizers the encoder caches the ids of recent words, which is several times faster. Send it
    to the executors with ``broadcast_per_worker`` so that the cache is reused across tasks.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the ``len(texts) + 1`` offsets delimiting texts."""
        if self._tokenizer is None:
            self._load()
        if not self._by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        words = Words(texts)
        starts, counts = self._remembered(words)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        indices = np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
        return self._ids[indices], offsets[words.bounds]

    def _load(self) -> None:
        # A task has one core, so the library's own threads would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        settings = json.loads(self.tokenizer_json) | {
            "truncation": None,
            "padding": None,
        }
        self._tokenizer = Tokenizer.from_str(json.dumps(settings))
        full_text = self._encode_each([_PROBE_TEXT])
        per_word = self._encode_each(_PROBE_TEXT.split())
        self._by_word = np.array_equal(full_text[0], per_word[0]) and all(
            token["content"].split() == [token["content"]]
            for token in settings["added_tokens"]
        )
        if self._by_word and hasattr(self._tokenizer.model, "_resize_cache"):
            # The model only sees our cache misses, so its own cache would be pure overhead.
            self._tokenizer.model._resize_cache(0)
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(2**_CACHE_SLOT_BITS, _SLOT_DTYPE)
        self._ids, self._used = np.empty(_CACHE_IDS, ID_TYPE), 0

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.cumsum(
            [0, *map(len, ids)]
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_each``, but join words for speed if a separator token can delimit them."""
        separator, _ = self._encode_each([_SEPARATOR])
        if len(separator) == 1:
            chunks = (
                words[i : i + _RUN_WORDS] for i in range(0, len(words), _RUN_WORDS)
            )
            ids, _ = self._encode_each(
                [_SEPARATOR.join([*chunk, ""]) for chunk in chunks]
            )
            ends = np.flatnonzero(ids == separator[0])
            if len(ends) == len(words):
                return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        return self._encode_each(words)

    def _remembered(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's offset and token count in the cache, encoding any cache misses.

        One hash selects the cache slot and a second hash detects collisions.
        """
        if self._used > 0.9 * _CACHE_IDS:
            self._forget()
        slots = (words.hashes(seed=1) >> (64 - _CACHE_SLOT_BITS)).astype(np.intp)
        hashes = words.hashes()
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["word"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]

        new_words = [
            word.decode(errors="replace") for word in words.spelled(unique_misses)
        ]
        ids, offsets = self._encode_words(new_words)
        new_entries = np.empty(len(unique_misses), _SLOT_DTYPE)
        new_entries["word"], new_entries["count"] = hashes[unique_misses], np.diff(
            offsets
        )
        new_entries["start"] = self._store(ids) + offsets[:-1]
        self._slots[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        return entries["start"], entries["count"]

    def _store(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return start
