"""Word-level hashing of text, and edit distance search over the hash sequences."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import regex

_SEPARATOR, _LETTER, _OWN_WORD = 0, 1, 2
_CHARACTER_CLASSES = {
    _LETTER: r"[\p{L}\p{M}\p{N}]+",
    # Scripts that are written without spaces.
    _OWN_WORD: r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+",
}
_HASH_BASE = 0x9E3779B97F4A7C15


def character_classes() -> np.ndarray:
    """Classify every code point as a separator, a word character or a single-character word."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    classes = np.full(len(all_chars), _SEPARATOR, dtype=np.uint8)
    for char_class, pattern in _CHARACTER_CLASSES.items():
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes


class WordHasher:
    """Tokenizes texts into 64-bit word hashes, ignoring case, punctuation and whitespace."""

    def __init__(self, classes: np.ndarray) -> None:
        self._classes = classes
        self._powers = self._inverse_powers = np.empty(0, dtype=np.uint64)

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of word hashes and the ``len(texts) + 1`` text offsets into it."""
        casefolded = [f"{text.casefold()}\n" for text in texts]
        code_points = np.frombuffer(
            "".join(casefolded).encode("utf-32-le"), dtype="<u4"
        )
        char_classes = self._classes.take(code_points)
        in_word = char_classes != _SEPARATOR
        is_letter = char_classes == _LETTER
        is_word_start = in_word.copy()
        is_word_start[1:] &= ~(is_letter[1:] & is_letter[:-1])
        starts = np.flatnonzero(is_word_start)

        # Polynomial hash: weight characters by position, sum per word, then rebase to position 0.
        self._reserve(len(code_points))
        sums = np.add.reduceat(
            code_points * in_word * self._powers[: len(code_points)], starts
        )
        hashes = sums * self._inverse_powers[starts] * np.uint64(_HASH_BASE)
        hashes ^= hashes >> np.uint64(32)
        return hashes, np.searchsorted(starts, np.cumsum([0, *map(len, casefolded)]))

    def _reserve(self, length: int) -> None:
        if length > len(self._powers):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(length + length // 4, base, dtype=np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
            )


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edit distance, start, end) of the best match in ``text`` for a non-empty ``pattern``.

    Ties go to the match that ends first. Returns None if the distance exceeds ``max_edits``.
    """
    pattern_words = set(pattern)
    if sum(word in pattern_words for word in text) < len(pattern) - max_edits:
        return None
    edits, end = min(
        (edits, end) for end, edits in enumerate(_iter_edit_distances(pattern, text))
    )
    if edits > max_edits:
        return None
    length = list(_iter_edit_distances(pattern[::-1], text[:end][::-1])).index(edits)
    return edits, end - length, end


def _iter_edit_distances(pattern: Sequence[int], text: Sequence[int]) -> Iterator[int]:
    """Yield, per prefix of ``text``, the minimum edit distance from ``pattern`` to its suffixes.

    Uses the bit-parallel dynamic programming algorithm (Myers, 1999). ``v_pos`` and ``v_neg`` mark
    the rows where the current column's vertical delta is +1 and -1.
    """
    match_masks: dict[int, int] = {}
    for row, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    v_pos = all_rows_mask
    v_neg = 0
    distance = len(pattern)
    yield distance
    for word in text:
        match_or_neg = match_masks.get(word, 0) | v_neg
        diag_zero = (((match_or_neg & v_pos) + v_pos) ^ v_pos) | match_or_neg
        h_pos = v_neg | ~(v_pos | diag_zero)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_mask) - bool(h_neg & last_row_mask)
        v_neg = h_pos << 1 & diag_zero & all_rows_mask
        v_pos = (h_neg << 1 | ~(h_pos << 1 | diag_zero)) & all_rows_mask
        yield distance
