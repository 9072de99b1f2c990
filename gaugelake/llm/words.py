"""Vectorized word tokenization, and hashing of words and n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugelake.llm.batches import concat_ranges

# The multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_ONE = np.uint64(0xBF58476D1CE4E5B9)
_MIX_TWO = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
# Half-open code point ranges: Thai through Myanmar, Khmer, kana and CJK ideographs.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x32400),
)
_FULL_WIDTH_SYMBOL_RANGES = (
    (0xFF01, 0xFF10),
    (0xFF1A, 0xFF21),
    (0xFF3B, 0xFF41),
    (0xFF5B, 0xFF66),
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_ONE
    values = (values ^ (values >> np.uint64(27))) * _MIX_TWO
    return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` consecutive values by repeatedly doubling the covered span."""
    span = 1
    while span < length:
        step = min(span, length - span)
        hashes = hashes[:-step] * _GOLDEN + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        span += step
    return mix64(hashes)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, as byte ranges in one buffer. Text ``i`` has words ``first[i]:first[i + 1]``."""

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def spaced(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, without normalization."""
        data, offsets = concat_texts(texts)
        return cls._cut(data, offsets, np.frombuffer(data.translate(_NOT_SPACE), bool))

    @classmethod
    def ascii_folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
        data, offsets = concat_texts(texts)
        return cls._cut(
            data.lower(), offsets, np.frombuffer(data.translate(_ALPHANUMERIC), bool)
        )

    @classmethod
    def plain(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase runs of letters and digits, ignoring case, spacing and punctuation.

        In scripts written without spaces, each character is treated as a word.
        """
        data, offsets = concat_texts(pc.utf8_lower(texts))
        word_mask = np.frombuffer(bytearray(data.translate(_ALPHANUMERIC)), bool)
        raw_bytes = np.frombuffer(data, np.uint8)
        # Mask out Latin-1 symbols, general punctuation and CJK punctuation, identified by their UTF-8 bytes.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3), (0xE3, 3)):
            symbol_starts = np.flatnonzero(raw_bytes == lead_byte)
            symbol_starts = (
                symbol_starts
                if width == 2
                else symbol_starts[raw_bytes[symbol_starts + 1] == 0x80]
            )
            word_mask[(symbol_starts[:, None] + np.arange(width)).ravel()] = False
        multibyte_starts = np.flatnonzero(raw_bytes >= 0xE0)
        multibyte_starts = multibyte_starts[word_mask[multibyte_starts]]
        utf8_codes = np.ndarray(len(data) - 3, ">u4", data, strides=(1,))[
            multibyte_starts
        ]
        word_mask[
            (
                multibyte_starts[
                    _in_code_point_ranges(utf8_codes, _FULL_WIDTH_SYMBOL_RANGES), None
                ]
                + np.arange(3)
            ).ravel()
        ] = False
        words = cls._cut(data, offsets, word_mask)
        unspaced_starts = multibyte_starts[
            _in_code_point_ranges(utf8_codes, _UNSPACED_SCRIPT_RANGES)
        ]
        if not len(unspaced_starts):
            return words
        unspaced_ends = unspaced_starts + np.where(
            raw_bytes[unspaced_starts] >= 0xF0, 4, 3
        )
        starts = np.union1d(
            words.starts,
            np.concatenate([unspaced_starts, unspaced_ends[word_mask[unspaced_ends]]]),
        )
        ends = np.union1d(
            words.ends,
            np.concatenate(
                [unspaced_ends, unspaced_starts[word_mask[unspaced_starts - 1]]]
            ),
        )
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @classmethod
    def _cut(
        cls, data: bytes, offsets: np.ndarray, word_mask: np.ndarray
    ) -> TokenizedTexts:
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = np.ascontiguousarray(boundaries[::2])
        return cls(
            data,
            offsets,
            starts,
            np.ascontiguousarray(boundaries[1::2]),
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def heads(self, num_bytes: int) -> np.ndarray:
        """Return the first ``num_bytes`` bytes (at most eight) of each word, packed into an integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, num_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = self.heads(8) + lengths.astype(np.uint64) * _GOLDEN
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            chunk_counts = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, chunk_counts)
            chunk_offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
            chunks = self._load(
                self.starts[word_idx] + chunk_offsets,
                np.minimum(lengths[word_idx] - chunk_offsets, 8),
            )
            hashes[long_words] += np.add.reduceat(
                mix64(chunks + chunk_offsets.astype(np.uint64) * _GOLDEN),
                np.cumsum(chunk_counts) - chunk_counts,
            )
        return mix64(hashes)

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that lies within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - length + 1, 0))

    def _load(self, byte_offsets: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
        return (
            np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[byte_offsets]
            & _LOW_BYTE_MASKS[num_bytes]
        )


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the newline-terminated texts as one buffer, along with their offsets. Nulls are treated as empty.

    The buffer is padded with eight extra newlines, so an eight-byte load from any word stays in bounds.
    """
    empty = pa.scalar(b"", pa.large_binary())
    line_break = pa.scalar(b"\n", pa.large_binary())
    lines = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, line_break
    )
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(lines).to_numpy())]
    ).astype(np.int64)
    return (
        b"".join([lines.buffers()[2][: offsets[-1]] if len(lines) else b"", b"\n" * 8]),
        offsets,
    )


def _in_code_point_ranges(
    utf8_codes: np.ndarray, ranges: tuple[tuple[int, int], ...]
) -> np.ndarray:
    """Check whether each character, given as the four bytes starting at its lead byte, falls in ``ranges``.

    No decoding is needed because UTF-8 byte order matches code point order.
    """
    boundaries = [
        int.from_bytes(chr(code_point).encode().ljust(4, b"\0"), "big")
        for bounds in ranges
        for code_point in bounds
    ]
    return np.searchsorted(boundaries, utf8_codes, "right") % 2 == 1
