"""Load public tokenizer files once on the driver for use in executor tasks."""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from importlib.metadata import version
from itertools import pairwise
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_BYTES = 4

Encoder = Callable[[str], bytes]

# The byte-level BPE pre-tokenizer pattern, minus the lookahead that attaches the last character of
# a whitespace run to what follows. Splitting there first allows a linear-time regex engine.
_PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_INNER_WHITESPACE_RUN = re.compile(rf"{_WHITE_SPACE}{_WHITE_SPACE}++(?!\Z)")


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file and the name of the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> Vocabulary:
        """Read a `.json` or `.model` file from `directory`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries:
            raise ValueError(f"{filename} is neither a .json nor a .model tokenizer")
        return cls(libraries[path.suffix], path.read_bytes())

    def version_digest(self) -> str:
        """Return a SHA-256 digest of the library name, library version and file contents."""
        release = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def encoder(self) -> Encoder:
        """Build a text-to-token-id encoder with no special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: pack_ids(model.encode(text))
        if _is_plain_byte_bpe(spec := json.loads(self.content)):
            return _build_tiktoken_encoder(spec)
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: pack_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Check whether a tokenizer is byte-level BPE with no extra options and ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[key]
            for token in spec["added_tokens"]
            for key in ("lstrip", "rstrip", "single_word")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        options
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))


def _build_tiktoken_encoder(spec: dict) -> Encoder:
    """Build a much faster tiktoken encoder that matches `tokenizers` on plain byte-level BPE."""
    # The tokenizer file represents non-printable bytes as characters starting at U+0100.
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = dict(enumerate(unprintable, 0x100))
    model = spec["model"]
    merged_tokens = {"".join(pair).replace(" ", "") for pair in model["merges"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if len(token) == 1 or token in merged_tokens
    }
    bpe = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKEN, mergeable_ranks=ranks, special_tokens={}
    )
    added_tokens = {
        token["content"]: pack_ids([token["id"]]) for token in spec["added_tokens"]
    }
    added_pattern = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )
    added_regex = re.compile(f"({added_pattern or '(?!)'})")

    def encode_plain(text: str) -> bytes:
        bounds = [
            0,
            *(run.end() - 1 for run in _INNER_WHITESPACE_RUN.finditer(text)),
            len(text),
        ]
        parts = (text[start:end] for start, end in pairwise(bounds))
        encoded = (bpe.encode_to_numpy(part, disallowed_special=()) for part in parts)
        return b"".join(ids.astype("<u4", copy=False).tobytes() for ids in encoded)

    return lambda text: b"".join(
        added_tokens.get(p) or encode_plain(p) for p in added_regex.split(text)
    )
