"""Fuzzy-matching keys for 64-bit fingerprints, based on the binary Golay code (23, 12, 7).

It is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one codeword. Two
words within distance 2 are both within distance 1 of a third word, and so within distance 4 of its
codeword. Each word has one or six codewords within distance 4, and the two share at least one.
"""

from __future__ import annotations

from itertools import combinations

MAX_DISTANCE = 2

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_RADIUS = 4

# The (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndrome(word: int) -> int:
    while word >> _CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << (word.bit_length() - _CHECK_BITS - 1)
    return word


class GolayKeys:
    """Generates keys by syndrome decoding. A codeword's index is its 12 most significant bits."""

    def __init__(self) -> None:
        self._checks = [
            _compute_syndrome(index << _CHECK_BITS) for index in range(1 << _INDEX_BITS)
        ]
        self._index_errors = [[] for _ in range(1 << _CHECK_BITS)]
        for weight in range(_RADIUS + 1):
            for bits in combinations(range(_WORD_BITS), weight):
                error = sum(1 << bit for bit in bits)
                self._index_errors[self._syndrome(error)].append(error >> _CHECK_BITS)

    def _syndrome(self, word: int) -> int:
        index, check_bits = divmod(word, 1 << _CHECK_BITS)
        return self._checks[index] ^ check_bits

    def nearby(self, word: int) -> list[int]:
        """Return the indices of all codewords within Hamming distance 4 of a 23-bit word."""
        return [
            word >> _CHECK_BITS ^ error
            for error in self._index_errors[self._syndrome(word)]
        ]

    def __call__(self, fingerprint: int) -> list[int]:
        """Return 3 to 18 blocking keys. Fingerprints within `MAX_DISTANCE` bits share at least one.

        Two bit errors leave at least one of the three segments unchanged. Each key therefore pairs
        one exact segment with a codeword near the next segment, which may contain both errors.
        """
        segments = [
            fingerprint >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
        ]
        return [
            (segment_index << _WORD_BITS | segment) << _INDEX_BITS | codeword_index
            for segment_index, segment in enumerate(segments)
            for codeword_index in self.nearby(
                segments[(segment_index + 1) % len(segments)]
            )
        ]
