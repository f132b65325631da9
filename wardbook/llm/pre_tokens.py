"""Pre-tokenization for GPT-2-style vocabularies, using Unicode 16.0 character classes."""

import re

import regex

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum number of characters the pattern inspects past the end of a match.
LOOKAHEAD = 3

# Code points that became letters or digits after Unicode 16.0. tiktoken treats them as symbols.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHAR_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
)
# The leading broad range rejects most characters with a single comparison.
_NEWER_CHAR_REGEX = re.compile(
    f"[{_NEWER_CHAR_RANGES[0]}-{_NEWER_CHAR_RANGES[-1]}](?<=[{_NEWER_CHAR_RANGES}])"
)
_COMPAT_SPLIT_REGEX = regex.compile(
    re.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--[{_NEWER_CHAR_RANGES}]]",
        SPLIT_PATTERN,
    ),
    regex.V1,
)
# Fast path: gives the same result for text without the newer code points.
_DEFAULT_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)


def pre_tokenize(text: str) -> list[str]:
    """Split ``text`` into matches of ``SPLIT_PATTERN``, which concatenate back to the full text."""
    return (
        _COMPAT_SPLIT_REGEX if _NEWER_CHAR_REGEX.search(text) else _DEFAULT_SPLIT_REGEX
    ).findall(text, concurrent=False)


def pre_token_span(text: str, start: int) -> tuple[int, int]:
    """Return the start and end offsets of the pre-token that begins at ``start``."""
    return _COMPAT_SPLIT_REGEX.match(text, start).span()
