"""Encode batches of texts as token IDs using a `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC, Lowercase, Sequence

from chaintally.llm.batches import split_words

MAX_CACHED_WORDS = 1_000_000

_WORDS_PER_CALL = 128
_WORD_SEPARATOR = "^"

# Pre-tokenizer pattern and normalizers used by word-level BPE tokenizers. Neither operates across whitespace.
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Latin letters with optional trailing commas or periods. These tokenizers encode the parts separately, ignoring case.
_PLAIN_WORD_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,]*)$"


def is_word_level_tokenizer(tokenizer_json: str) -> bool:
    """Return whether `tokenizer_json` defines a word-level tokenizer, which encodes each word independently."""
    config = json.loads(tokenizer_json)
    pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    normalizers = (config.get("normalizer") or {}).get("normalizers")
    added_tokens_are_tags = all(
        re.fullmatch(r"<\S+>", token["content"])
        for token in config.get("added_tokens", ())
    )
    return (
        pre_tokenizers[:1] == [_WORD_SPLITTER]
        and normalizers == _WORD_NORMALIZERS
        and added_tokens_are_tags
    )


class TextEncoder:
    """Encodes whole texts without special tokens. With `by_word`, each distinct word is encoded only once."""

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        if by_word:
            # Skip whitespace collapsing, since whitespace between words is dropped anyway.
            self._tokenizer.normalizer = Sequence([NFC(), Lowercase()])
        self._divider = self._ids(_WORD_SEPARATOR)
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the uint32 token IDs of each text. Null text produces an empty array."""
        if not self._by_word:
            return [
                np.frombuffer(self._ids(text or ""), np.uint32)
                for text in texts.to_pylist()
            ]
        words = split_words(texts)
        matches = pc.extract_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
        stems = pc.coalesce(
            pc.ascii_lower(pc.struct_field(matches, "stem")), words.vocabulary
        )
        punctuation = pc.struct_field(matches, "marks").fill_null("")
        part_ids = self._looked_up(pa.concat_arrays([stems, punctuation]))
        empty_bytes = pa.scalar(b"", pa.large_binary())
        ids_per_word = pc.binary_join_element_wise(
            part_ids[: len(stems)], part_ids[len(stems) :], empty_bytes
        )
        ids_per_text = pc.binary_join(
            pa.LargeListArray.from_arrays(
                words.offsets, ids_per_word.take(words.codes)
            ),
            empty_bytes,
        )
        return [np.frombuffer(ids, np.uint32) for ids in ids_per_text.to_pylist()]

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs as bytes, encoding and caching any cache misses."""
        n_cached = len(self._known) if len(self._known) <= MAX_CACHED_WORDS else 0
        dict_array = pa.concat_arrays(
            [self._known[:n_cached], words.cast(pa.large_string())]
        ).dictionary_encode()
        uncached = (
            dict_array.dictionary[n_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        id_batches = (
            self._ids_of_each(uncached[i : i + _WORDS_PER_CALL])
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        )
        new_ids = pa.array(list(chain.from_iterable(id_batches)), pa.large_binary())
        self._known, self._known_ids = dict_array.dictionary, pa.concat_arrays(
            [self._known_ids[:n_cached], new_ids]
        )
        return self._known_ids.take(dict_array.indices[n_cached:])

    def _ids_of_each(self, words: list[str]) -> list[bytes]:
        """Encode all words in a single tokenizer call by joining them with a separator.

        Fall back to one call per word if the split is ambiguous, as when a word also produces the separator's IDs.
        """
        parts = (
            self._ids(f" {_WORD_SEPARATOR} ".join(words)).split(self._divider)
            if len(self._divider) == 4
            else []
        )
        if len(parts) == len(words) and not any(len(part) % 4 for part in parts):
            return parts
        return [self._ids(word) for word in words]

    def _ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()
