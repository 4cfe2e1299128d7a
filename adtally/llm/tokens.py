"""Encode full texts as token ids with a pretrained tokenizer."""

import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer

from adtally.llm.texts import Words, lookup_indices
from adtally.llm.workers import broadcast_model

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Size limit of each worker's cache of encoded words. Frequent words are seen first, so nothing is ever evicted.
MEMO_BYTES = 24 * 2**20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PARTS_PER_CALL = 256
# Matches a word of Latin-1 letters with optional trailing punctuation.
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:;?]*)$"
# Covers whitespace variants and every letter and punctuation mark allowed in a plain word.
_PROBE_TEXT = " It's  two\tWords,\r\n\n3 or 45 é . " + " ".join(
    word
    for code in range(256)
    if re.match(_PLAIN_WORD_PATTERN, word := f"Word{chr(code) * 2}.")
)


class Encoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    A word-level tokenizer ignores whitespace and case, and never merges letters with trailing punctuation. If a probe
    text confirms this behavior, texts are encoded by concatenating the token ids of their parts. Each distinct part
    is then encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.known_parts = pa.array([], pa.string())
        self.known_ids = pa.array([], _TOKEN_IDS_TYPE)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # A task has one core; the library would otherwise start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def is_word_level(self) -> bool:
        return self._by_words(pa.array([_PROBE_TEXT]))[0].tolist() == self._ids(
            _PROBE_TEXT
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        if self.is_word_level:
            return self._by_words(texts)
        id_lists = pa.array(
            [self._ids(text) for text in texts.to_pylist()], _TOKEN_IDS_TYPE
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _by_words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        words = Words.between_spaces(texts)
        letters, punctuation = pc.extract_regex(
            words.vocabulary, _PLAIN_WORD_PATTERN
        ).flatten()
        # Split each word into two parts: (letters, punctuation) for a plain word, and (word, "") otherwise.
        parts = pa.concat_arrays(
            [
                pc.coalesce(pc.utf8_lower(letters), words.vocabulary),
                punctuation.fill_null(""),
            ]
        )
        distinct = parts.dictionary_encode()
        part_tokens = self._recall(distinct.dictionary).take(
            distinct.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        id_lists = pa.ListArray.from_arrays(
            part_tokens.offsets.to_numpy()[::2], part_tokens.values
        ).take(words.ids)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[words.bounds]

    def _recall(self, parts: pa.StringArray) -> pa.ListArray:
        cache_indices = lookup_indices(parts, self.known_parts)
        uncached = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_parts) + np.arange(
            len(uncached)
        )
        batches = (
            uncached[start : start + _PARTS_PER_CALL]
            for start in range(0, len(uncached), _PARTS_PER_CALL)
        )
        ids = pa.concat_arrays([self.known_ids, *map(self._ids_per_part, batches)])
        if ids.nbytes + self.known_parts.nbytes + uncached.nbytes <= MEMO_BYTES:
            self.known_parts, self.known_ids = (
                pa.concat_arrays([self.known_parts, uncached]),
                ids,
            )
        return ids.take(cache_indices)

    def _ids_per_part(self, parts: pa.StringArray) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(
            parts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


def broadcast_encoder(tokenizer_path: str | None = None) -> Broadcast:
    """Broadcast an :class:`Encoder` for a ``tokenizers`` JSON file.

    Defaults to the word-level tokenizer in ``$TOKENIZER_DIR``. The file is read on the driver, so executors do not
    need a local copy.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return broadcast_model(Encoder(path.read_text(encoding="utf-8")))
