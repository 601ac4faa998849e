"""Split text into the pre-tokens that byte-level BPE encodes independently."""

import functools
import re
import sys
from collections.abc import Callable
from itertools import accumulate, pairwise

import regex
import tiktoken

# Standard byte-level BPE pre-tokens: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@functools.cache
def pre_tokeniser() -> Callable[[str], list[str]]:
    """Return a function that splits text into `SPLIT_PATTERN` matches exactly as tiktoken does."""
    pattern = regex.compile(SPLIT_PATTERN)
    newer_chars = get_newer_unicode_chars()
    translation_table = dict.fromkeys(map(ord, newer_chars), "#")
    # A single range for all supplementary planes matches much faster than many small ranges.
    bmp_chars = "".join(
        character for character in newer_chars if ord(character) < 0x10000
    )
    candidate_pattern = re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")

    def pre_tokenise(text: str) -> list[str]:
        if text.isascii() or translation_table.keys().isdisjoint(
            map(ord, candidate_pattern.findall(text))
        ):
            # Releasing the GIL for every match would cost more than the matching itself.
            return pattern.findall(text, concurrent=False)
        lengths = map(len, pattern.findall(text.translate(translation_table)))
        return [
            text[start:stop] for start, stop in pairwise(accumulate(lengths, initial=0))
        ]

    return pre_tokenise


def get_newer_unicode_chars() -> str:
    """Return the `regex` letters and digits that tiktoken's older Unicode data treats as symbols."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    letters_and_digits = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    symbol_encoding = tiktoken.Encoding(
        "only_signs",
        pat_str=r"[^\p{L}\p{N}]",
        mergeable_ranks={bytes([byte]): byte for byte in range(256)},
        special_tokens={},
    )
    return symbol_encoding.decode(symbol_encoding.encode_ordinary(letters_and_digits))
