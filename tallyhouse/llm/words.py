"""Word normalization for matching text regardless of case, punctuation and whitespace."""

import sys
import unicodedata
from functools import cache

import numpy as np

SPACE = ord(" ")


def to_normalized_code_points(text: str) -> np.ndarray:
    """Return the code points of the text's lowercased words, with one space before, between and after them.

    A word is a run of letters, marks and digits in any script. Text with no words yields a single space.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_word_char = _word_character_mask().take(code_points)
    keep_mask = np.concatenate([[True], is_word_char[1:] | is_word_char[:-1]])
    return np.where(is_word_char, code_points, np.uint32(SPACE))[keep_mask]


def to_words(code_points: np.ndarray) -> list[str]:
    return code_points.astype("<u4").tobytes().decode("utf-32-le").split()


@cache
def _word_character_mask() -> np.ndarray:
    return np.fromiter(
        (
            unicodedata.category(chr(code))[0] in "LMN"
            for code in range(sys.maxunicode + 1)
        ),
        bool,
    )
