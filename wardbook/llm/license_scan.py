"""Detect license notices by conditional compression and verify them with a word-level diff.

A block that contains a template compresses better with that template as a Zstandard dictionary.
Templates are ranked by bytes saved, and the candidates are aligned with the block to get the
exact word differences. Case, punctuation and line breaks are ignored.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wardbook.llm.batches import SliceFunction, map_text_batches
from wardbook.llm.license_templates import LICENSE_KEYWORDS, standard_templates

# A template becomes a candidate if it saves this fraction of its own length. A verbatim copy saves about half,
# and a short one among similar words about a tenth. A false positive only costs an extra diff.
MIN_COMPRESSION_GAIN = 0.05

# Zstandard skips entropy coding for inputs of a few dozen bytes, so a dictionary could make a short block larger.
# Every block gets this random padding, which matches nothing and keeps the coding the same for all sizes.
_FILLER = "".join(
    random.Random(0).choices(string.ascii_lowercase + string.digits, k=300)
).encode()
_WORD_PATTERN = re.compile(r"[^\W_]+")
_NOTICES_SCHEMA = (
    "notices array<struct<start: long, end: long, license: string, saved_bytes: int, matched_words: int,"
    " missing: array<string>, added: array<string>>>"
)


class _Notice(NamedTuple):
    start: int
    end: int
    license: str
    saved_bytes: int
    matched_words: int
    missing: list[str]
    added: list[str]

    @property
    def strength(self) -> int:
        return self.matched_words - len(self.missing) - len(self.added)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    tolerance: float = 0.1,
) -> DataFrame:
    """Return each ``doc_id`` with its ``notices`` in text order. ``templates`` holds (license, text) pairs.

    Each notice has a ``start`` and exclusive ``end`` in code points, the ``license``, the ``saved_bytes``,
    the number of ``matched_words``, the template words that are ``missing`` and the words that were
    ``added`` in the text. The number of differences must be below ``tolerance`` times the template's
    word count, so short notices must match exactly. Overlapping notices are resolved by matched words
    minus differences, then by bytes saved. Null or empty text has no notices.

    Only texts that contain a keyword from ``cues`` are sent from the JVM to Python. No shuffle is needed.
    """
    tokenized_templates = [
        (name, _split_words(template))
        for name, template in templates or standard_templates()
    ]
    cues = tuple(keyword.lower() for keyword in cues)
    if undetectable := [
        name
        for name, words in tokenized_templates
        if not any(word.startswith(cues) for word in words)
    ]:
        raise ValueError(
            f"a template of {undetectable[0]} has none of the cues, so it could never be found"
        )

    def init_task() -> SliceFunction:
        scanner = _LicenseScanner(tokenized_templates, cues, tolerance)
        return lambda texts: [
            [
                scanner.notices(text.decode(errors="replace")) if text else []
                for text in texts
            ]
        ]

    has_keyword = col("text").rlike("(?iu)" + "|".join(map(re.escape, cues)))
    return map_text_batches(
        docs.select("doc_id", when(has_keyword, col("text")).alias("text")),
        init_task,
        _NOTICES_SCHEMA,
    )


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with fixed parameters, so that size differences come only from the dictionary."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=17,
        hash_log=12,
        chain_log=12,
        search_log=4,
        min_match=5,
    )
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


class _LicenseScanner:
    """Per-task license scanner with one compressor per template."""

    def __init__(
        self,
        templates: Sequence[tuple[str, list[str]]],
        cues: tuple[str, ...],
        tolerance: float,
    ):
        template_texts = [f" {' '.join(words)} ".encode() for _, words in templates]
        self.templates = templates
        self.cues = cues
        self.tolerance = tolerance
        self.unaided = _build_compressor(bytes(8))
        self.aided = [_build_compressor(text + bytes(8)) for text in template_texts]
        self.least_savings = [
            MIN_COMPRESSION_GAIN * len(text) for text in template_texts
        ]
        self.longest = max(int(len(words) * (1 + tolerance)) for _, words in templates)
        # Upper bound on the distance, in words, from any word of a notice to a keyword.
        self.reach = max(
            next_pos - pos + int(len(words) * tolerance)
            for _, words in templates
            for pos, next_pos in pairwise([0, *self._cue_places(words), len(words)])
        )

    def notices(self, text: str) -> list[_Notice]:
        words = _split_words(text)
        matches, blocks = [], list(self._blocks(words))
        while blocks:
            start, end = blocks.pop()
            if self._cue_places(words[start:end]) and (
                notice := self._best_notice(words[start:end])
            ):
                matches.append(
                    notice._replace(start=start + notice.start, end=start + notice.end)
                )
                blocks += [(start, matches[-1].start), (matches[-1].end, end)]

        covered_positions, selected = set(), []
        for notice in sorted(
            matches,
            key=lambda match: (-match.strength, -match.saved_bytes, match.start),
        ):
            if covered_positions.isdisjoint(range(notice.start, notice.end)):
                covered_positions.update(range(notice.start, notice.end))
                selected.append(notice)
        spans = {
            pos: word.span()
            for pos, word in enumerate(_WORD_PATTERN.finditer(text))
            if pos in covered_positions
        }
        return sorted(
            match._replace(start=spans[match.start][0], end=spans[match.end - 1][1])
            for match in selected
        )

    def _cue_places(self, words: Sequence[str]) -> list[int]:
        return [pos for pos, word in enumerate(words) if word.startswith(self.cues)]

    def _blocks(self, words: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Yield word spans around keywords. Long spans are split into blocks overlapping by the max notice length."""
        spans = []
        for pos in self._cue_places(words):
            if not spans or pos - self.reach > spans[-1][1]:
                spans.append([max(pos - self.reach, 0), pos])
            spans[-1][1] = min(pos + self.reach + 1, len(words))
        for span_start, span_end in spans:
            for start in range(
                span_start, max(span_end - self.longest, span_start + 1), self.longest
            ):
                yield start, min(start + 2 * self.longest, span_end)

    def _best_notice(self, words: list[str]) -> _Notice | None:
        block = f" {' '.join(words)} ".encode() + _FILLER
        baseline_size = len(self.unaided.compress(block))
        savings = [
            baseline_size - len(compressor.compress(block)) for compressor in self.aided
        ]
        candidates = [
            idx
            for idx, saving in enumerate(savings)
            if saving >= self.least_savings[idx]
        ]
        matcher = SequenceMatcher(None, b=words, autojunk=False)
        best = None
        for idx in sorted(candidates, key=lambda candidate: -savings[candidate]):
            name, template_words = self.templates[idx]
            if best and best.strength >= len(template_words):
                continue
            start, end, missing, added = _diff_template(matcher, template_words)
            notice = _Notice(
                start,
                end,
                name,
                savings[idx],
                len(template_words) - len(missing),
                missing,
                added,
            )
            within_tolerance = len(missing) + len(added) < max(
                self.tolerance * len(template_words), 1
            )
            if within_tolerance and (not best or notice.strength > best.strength):
                best = notice
        return best


def _diff_template(
    matcher: SequenceMatcher, template_words: list[str]
) -> tuple[int, int, list[str], list[str]]:
    """Return (start, end, missing words, added words) for the template's best alignment with the matcher's block."""
    matcher.set_seq1(template_words)
    best_score, best_run, score, run = 0, [], 0, []
    for match in matcher.get_matching_blocks()[:-1]:
        score -= match.b - run[-1].b - run[-1].size if run else 0
        score, run = (
            (score + match.size, [*run, match]) if score >= 0 else (match.size, [match])
        )
        if score >= best_score:
            best_score, best_run = score, run
    start, end = (
        (best_run[0].b, best_run[-1].b + best_run[-1].size) if best_run else (0, 0)
    )
    alignment = {
        match.a + offset: match.b + offset
        for match in best_run
        for offset in range(match.size)
    }
    missing = [word for pos, word in enumerate(template_words) if pos not in alignment]
    return (
        start,
        end,
        missing,
        [
            matcher.b[pos]
            for pos in sorted(set(range(start, end)) - set(alignment.values()))
        ],
    )
