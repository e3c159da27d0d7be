"""Conversion of byte-level BPE definitions from the tokenizers library to tiktoken.

The tokenizers library tracks byte offsets and builds a string for every token, which costs several times as much
as the merges themselves. tiktoken only applies the merges, which is enough for counting tokens.
"""

from __future__ import annotations

import json
from itertools import pairwise
from typing import Any

import tokenizers

# The ByteLevel pre-tokenizer's split regex. Branches without a lookahead are grouped so they match in a single pass.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


def build_tiktoken_arguments(definition: bytes) -> dict[str, Any] | None:
    """Return ``tiktoken.Encoding`` arguments that reproduce the definition's tokenization, or None if unsupported.

    tiktoken merges any adjacent pair that forms a token, while the tokenizers library merges only the listed pairs.
    They are equivalent if every token has one merge rule and each token's bytes merge back into that single token.
    Token IDs follow merge order and may differ from those in the definition.
    """
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    config = json.loads(tokenizer.to_str())
    byte_decoder = _build_byte_decoder()
    if not (_is_plain_byte_bpe(config) and _are_literal_tokens(config["added_tokens"])):
        return None
    tokens = [*byte_decoder, *map("".join, config["model"]["merges"])]
    uses_byte_alphabet = (
        set("".join(tokens)) <= byte_decoder.keys() <= config["model"]["vocab"].keys()
    )
    if not uses_byte_alphabet or len(set(tokens)) < len(tokens):
        return None
    if any(len(tokenizer.model.tokenize(token)) != 1 for token in tokens):
        return None
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return {
        "name": "byte_bpe",
        "pat_str": _SPLIT_PATTERN,
        "mergeable_ranks": {
            bytes(map(byte_decoder.get, token)): rank
            for rank, token in enumerate(tokens)
        },
        "special_tokens": {
            token: rank for rank, token in enumerate(added_tokens, len(tokens))
        },
    }


def _is_plain_byte_bpe(config: dict[str, Any]) -> bool:
    """Return whether the tokenizer only applies the standard split pattern and BPE merges, with no extra steps."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"]
    post_processor = config["post_processor"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer is not None
        and pre_tokenizer["type"] == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and (post_processor is None or post_processor["type"] == "ByteLevel")
    )


def _are_literal_tokens(added_tokens: list[dict[str, Any]]) -> bool:
    """Return whether the added tokens match in one pass regardless of context, and none is a prefix of another."""
    contents = sorted(token["content"] for token in added_tokens)
    return (
        len({token["normalized"] for token in added_tokens}) <= 1
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        and not any(
            current.startswith(previous) for previous, current in pairwise(contents)
        )
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map ByteLevel characters to bytes. Printable bytes keep their code point; the rest are numbered from 256."""
    characters = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    printable = [ord(character) for character in characters if ord(character) < 256]
    return dict(
        zip(
            characters,
            [*printable, *sorted(set(range(256)) - set(printable))],
            strict=True,
        )
    )
