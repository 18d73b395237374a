"""Encode text as token ids using a vocabulary file from the `tokenizers` library."""

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattbook.llm.arrays import lengths_to_offsets, slices
from wattbook.llm.batches import binary_array, byte_view
from wattbook.llm.words import Words, is_any_of, is_ascii_letter, is_space

WORD_CACHE_SIZE = 1_000_000
_CHUNK_BYTES = 4 << 20

# A run of Latin-1 letters is one pre-token, and is normalised letter by letter.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE_TEXT = " It's  McKay's\tÉTÉ, Größe ΟΔΟΣ.\r\n\nDon't...stop!?  x1;22:b e\u0301 \u0301a <|endoftext|> 你好。\x0bEND "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory` (default: $TOKENIZER_DIR). Only the driver needs the file."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """A serialised tokenizer, the narrowest unsigned type that fits its ids, and whether it can encode word by word."""

    definition: str
    id_type: str
    by_word: bool

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        """Load a tokenizer and check on a probe text whether per-word encoding matches full-text encoding.

        A tokenizer that folds case and drops whitespace gives a word the same ids regardless of context.
        """
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        id_type = "H" if max(tokenizer.get_vocab().values()) < 2**16 else "I"
        probe = pa.array([_PROBE_TEXT])
        has_preprocessing = None not in (tokenizer.normalizer, tokenizer.pre_tokenizer)
        by_word = has_preprocessing and _WordIdCache(tokenizer, id_type).encode(
            probe
        ).equals(_encode_full_texts(tokenizer, id_type, probe))
        return cls(tokenizer.to_str(), id_type, by_word)

    def ids(self, text: Column | str) -> Column:
        """Return a binary column of packed `id_type` token ids, without special tokens. Null text yields no ids."""

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = Tokenizer.from_str(self.definition)
            encode_uncached = partial(_encode_full_texts, tokenizer, self.id_type)
            encode_chunk = (
                _WordIdCache(tokenizer, self.id_type).encode
                if self.by_word
                else encode_uncached
            )
            for texts in batches:
                yield from (
                    encode_chunk(texts[row_slice])
                    for row_slice in slices(byte_view(texts)[1], _CHUNK_BYTES)
                )

        return F.arrow_udf(encode, "binary")(F.make_valid_utf8(text))


def _encode_full_texts(tokenizer: Tokenizer, id_type: str, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False)
        for text in texts.to_pylist()
    )
    return pa.array(
        [array(id_type, encoding.ids).tobytes() for encoding in encodings], pa.binary()
    )


class _WordIdCache:
    """Per-task cache of token ids by word, to avoid encoding the same word repeatedly."""

    def __init__(self, tokenizer: Tokenizer, id_type: str):
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._words = self._ids = pa.array([], pa.binary())
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = [
            "".join(piece for piece, _ in pre_tokenize(normalize(chr(code_point))))
            for code_point in range(256)
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self._words) > WORD_CACHE_SIZE:
            self._words, self._ids = (
                self._words[: WORD_CACHE_SIZE // 2],
                self._ids[: WORD_CACHE_SIZE // 2],
            )
        data, offsets = byte_view(texts)
        is_letter_end = is_ascii_letter(data)
        is_letter_end[1:] |= (data[:-1] == 0xC3) & ~is_any_of(data[1:], "×÷".encode())
        words = Words.cut(
            data,
            offsets,
            ~is_space(data),
            is_letter_end[:-1] & is_any_of(data[1:], b".,;:!?"),
        )

        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words.values]).dictionary_encode()
        self._words = encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._ids_of(self._words[num_cached:])]
        )
        ids, word_offsets = byte_view(self._ids.take(encoded.indices[num_cached:]))
        return binary_array(
            ids, np.diff(word_offsets[lengths_to_offsets(words.per_text)])
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Encode each word. Plain words go straight to the model, bypassing the slower normalizer and pre-tokenizer."""
        ids, offsets = [], [0]
        is_plain = _PLAIN_WORD.fullmatch
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        for word in words.view(pa.string()).to_numpy(zero_copy_only=False):
            if is_plain(word):
                ids += [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return binary_array(np.asarray(array(self._id_type, ids)), np.diff(offsets))
