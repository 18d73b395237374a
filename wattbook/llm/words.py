"""Split a batch of texts into words without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wattbook.llm.arrays import counts_per_row
from wattbook.llm.batches import binary_array, byte_view

# Whitespace means the ASCII space, tab, line feed, vertical tab, form feed and carriage return.
SPACE_PATTERN = r"[\x20\x09-\x0D]"
NOT_SPACE_PATTERN = r"[^\x20\x09-\x0D]"


def between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | between(data, 0x09, 0x0D)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return between(data | 0x20, ord("a"), ord("z"))


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data | between(data, ord("A"), ord("Z")).view(np.uint8) * np.uint8(0x20)


def first_bytes(
    offsets: np.ndarray, word_mask: np.ndarray, breaks: np.ndarray | None = None
) -> np.ndarray:
    """Return a mask of the bytes that start a word, as defined by `Words.cut`."""
    is_boundary = np.ones(len(word_mask) + 1, bool)
    is_boundary[1:-1] = ~word_mask[:-1] if breaks is None else ~word_mask[:-1] | breaks
    is_boundary[offsets] = True
    return is_boundary[:-1] & word_mask


def is_section_start(
    offsets: np.ndarray,
    word_mask: np.ndarray,
    delimiter_mask: np.ndarray,
    least: int = 1,
) -> np.ndarray:
    """Flag the words that start a text or are separated from the previous word by `least` or more delimiter bytes."""
    word_starts = np.flatnonzero(first_bytes(offsets, word_mask))
    starts_section = (
        np.bincount(
            np.searchsorted(word_starts, np.flatnonzero(delimiter_mask)),
            minlength=len(word_starts) + 1,
        )
        >= least
    )
    starts_section[np.searchsorted(word_starts, offsets)] = True
    return starts_section[:-1]


@dataclass(frozen=True)
class Words:
    """The words of a batch as a flat binary array in input order, with the word count of each text."""

    values: pa.Array
    per_text: np.ndarray

    @classmethod
    def cut(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        word_mask: np.ndarray,
        breaks: np.ndarray | None = None,
    ):
        """Extract each run of `word_mask` bytes as a word. `breaks[i]` also splits between bytes `i` and `i + 1`."""
        is_word_start = first_bytes(offsets, word_mask, breaks)
        word_bytes = data[word_mask]
        lengths = np.diff(
            np.flatnonzero(is_word_start[word_mask]), append=len(word_bytes)
        )
        return cls(
            binary_array(word_bytes, lengths), counts_per_row(is_word_start, offsets)
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the distinct words."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words and return the indices and a 64-bit hash of each distinct word."""
        word_ids, distinct_words = self.numbered()
        hashes = map(
            xxhash.xxh3_64_intdigest, distinct_words.to_numpy(zero_copy_only=False)
        )
        return word_ids, np.fromiter(hashes, np.uint64, len(distinct_words))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on whitespace, without normalising the words."""
    data, offsets = byte_view(texts)
    return Words.cut(data, offsets, ~is_space(data))


def split_lowercase_words(texts: pa.Array, punctuation: bool) -> Words:
    """Split texts into lowercase alphanumeric runs, also keeping punctuation runs if `punctuation` is set.

    Outside ASCII, the Latin-1 symbols and U+2000 to U+203F count as punctuation and everything else as a letter.
    """
    data, offsets = byte_view(pc.utf8_lower(texts))
    is_alnum = (
        is_ascii_letter(data) | between(data, ord("0"), ord("9")) | (data >= 0x80)
    )
    symbol_starts = np.flatnonzero(data == 0xC2)
    lead_byte_positions = np.flatnonzero(data == 0xE2)
    punct_starts = lead_byte_positions[data[lead_byte_positions + 1] == 0x80]
    is_alnum[
        np.concatenate(
            (
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            )
        )
    ] = False
    if punctuation:
        return Words.cut(data, offsets, ~is_space(data), is_alnum[1:] != is_alnum[:-1])
    return Words.cut(data, offsets, is_alnum)
