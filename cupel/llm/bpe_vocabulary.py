"""Read a byte-level BPE vocabulary from the JSON format of the tokenizers library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

DEFAULT_FILE = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. `merges` and `ids` are ordered by rank (see `TrieEncoder`). `spellings` maps ids to bytes."""

    merges: list[tuple[int, int]]
    ids: list[int]
    spellings: list[bytes]
    added: dict[str, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read the vocabulary at `path`, which defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
    spec = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
            encoding="utf-8"
        )
    )
    _require_plain_byte_level(spec)
    alphabet = _build_byte_alphabet()
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]
    tokens = [*alphabet, *(left + right for left, right in pairs)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    merges = [(ranks[left], ranks[right]) for left, right in pairs]
    if len(ranks) < len(tokens) or any(
        max(pair) >= rank for rank, pair in enumerate(merges, len(alphabet))
    ):
        raise ValueError(
            "each token must come from one merge, after those of its parts"
        )
    ids = spec["model"]["vocab"]
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    token_bytes = {
        token_id: bytes(map(ranks.get, token))
        for token, token_id in ids.items()
        if token not in added
    }
    token_bytes |= {token_id: token.encode() for token, token_id in added.items()}
    return Vocabulary(
        merges=merges,
        ids=[ids[token] for token in tokens],
        spellings=[
            token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)
        ],
        added=added,
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


def _require_plain_byte_level(spec: dict) -> None:
    splitter = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_ok = not any(
        token["single_word"] or token["lstrip"] or token["rstrip"]
        for token in spec["added_tokens"]
    )
    splitter_ok = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    if (
        spec.get("normalizer")
        or model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError("only plain BPE without a normalizer is supported")
    if not splitter_ok or not added_ok:
        raise ValueError(
            "only byte-level splitting without a prefix space, and plain added tokens, are supported"
        )
