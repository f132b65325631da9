"""Count the byte-pair encoding (BPE) tokens in each text without materializing them."""

import json
import re
from itertools import filterfalse
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wardbook.llm.batches import BoundedCache, SliceFunction, map_text_batches
from wardbook.llm.merging import MergeRules, merge_pairs, build_merge_rules

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` using the BPE tokenizer in a ``tokenizers`` JSON file.

    A pre-token's count is its number of initial symbols minus the merges applied. No BOS or EOS token is
    added, and a special token that appears in a text counts as one token. A null or empty text has
    zero bytes and zero tokens. There is no shuffle, and only the tokenizer file's content is broadcast.
    """
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    _validate_plain_bpe(config)
    model = config["model"]
    vocabulary = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    merges = [
        (vocabulary[a], vocabulary[b], rank, vocabulary[a + b])
        for rank, (a, b) in enumerate(pairs)
    ]
    alphabet = {
        symbol: token_id
        for symbol, token_id in vocabulary.items()
        if len(symbol.removesuffix(word_suffix)) == 1
    }
    special_tokens = [token["content"] for token in config["added_tokens"]]
    splitter_json = json.dumps(
        config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
    )
    rules_bc = docs.sparkSession.sparkContext.broadcast(
        build_merge_rules(merges, max(vocabulary.values()) + 1)
    )

    def init_task() -> SliceFunction:
        counter = _TokenCounter(
            Tokenizer.from_str(splitter_json),
            special_tokens,
            alphabet,
            word_suffix,
            rules_bc.value,
        )
        return lambda texts: [list(map(len, texts)), counter.count(texts)]

    return map_text_batches(docs, init_task, "n_bytes long, n_tokens long")


def _validate_plain_bpe(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    token_options = (
        *_UNSUPPORTED_TOKEN_OPTIONS,
        *["normalized"] * bool(config["normalizer"]),
    )
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in token_options
        if any(token[option] for token in added_tokens)
    ]
    if model.get("type", "BPE") != "BPE" or unsupported:
        raise ValueError(
            f"only plain BPE can be counted, not {model.get('type')} with the options {unsupported}"
        )


class _TokenCounter:
    """A per-task token counter. ``splitter`` has no vocabulary; it only supplies the normalizer and pre-tokenizer."""

    def __init__(
        self,
        splitter: Tokenizer,
        special_tokens: list[str],
        alphabet: dict,
        word_suffix: str,
        rules: MergeRules,
    ):
        self.normalizer = splitter.normalizer
        self.pre_tokenizer = splitter.pre_tokenizer
        self.special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self.alphabet = alphabet
        self.word_end = word_suffix
        self.rules = rules
        self.word_counts, self.piece_counts = BoundedCache(
            self._count_stretch
        ), BoundedCache(self._count_piece)
        special_has_whitespace = any(
            len(token.split()) != 1 for token in special_tokens
        )
        self.drops_spaces = not special_has_whitespace and self._pieces(
            "a \t\n\v\f\rb c"
        ) == ["a", "b", "c"]

    def count(self, texts: list[bytes]) -> list[int]:
        """Count the tokens in each text. If whitespace is only a delimiter, sum the per-word counts, which are mostly cached."""
        if not self.drops_spaces:
            return list(map(self._count_stretch, texts))
        word_lists = list(map(bytes.split, texts))
        uncached = filterfalse(self.word_counts.__contains__, set().union(*word_lists))
        self._learn(
            [
                word.decode(errors="replace")
                for word in uncached
                if len(word) <= BoundedCache.LONGEST_KEY
            ]
        )
        counts = [sum(map(self.word_counts.__getitem__, words)) for words in word_lists]
        self.word_counts.make_room()
        return counts

    def _learn(self, words: list[str]) -> None:
        """Cache token counts for new words with one pre-tokenizer call. Skipped words are counted individually later."""
        words = list(filterfalse(self.special.search, filter(str.isprintable, words)))
        joined = self._normalized(" ".join(words))
        end_offsets = np.cumsum([len(word) + 1 for word in joined.split(" ")])
        if len(end_offsets) == len(words):
            pre_tokens = self.pre_tokenizer.pre_tokenize_str(joined)
            word_indices = np.searchsorted(
                end_offsets, [start for _, (start, _) in pre_tokens], "right"
            )
            counts = np.bincount(
                word_indices,
                [self.piece_counts[pre_token] for pre_token, _ in pre_tokens],
                len(words),
            )
            self.word_counts.update(
                zip(map(str.encode, words), counts.astype(int).tolist())
            )

    def _count_stretch(self, text: bytes) -> int:
        segments = self.special.split(text.decode(errors="replace"))
        counts = [
            self.piece_counts[pre_token]
            for segment in segments
            if segment
            for pre_token in self._pieces(segment)
        ]
        return sum(counts) + len(segments) - 1

    def _normalized(self, text: str) -> str:
        return text if self.normalizer is None else self.normalizer.normalize_str(text)

    def _pieces(self, text: str) -> list[str]:
        text = self._normalized(text)
        if self.pre_tokenizer is None:
            return [text]
        return [pre_token for pre_token, _ in self.pre_tokenizer.pre_tokenize_str(text)]

    def _count_piece(self, pre_token: str) -> int:
        char_ids = map(
            self.alphabet.get, [*pre_token[:-1], pre_token[-1:] + self.word_end]
        )
        symbols = [symbol for symbol in char_ids if symbol is not None]
        return len(symbols) - merge_pairs(symbols, self.rules)
