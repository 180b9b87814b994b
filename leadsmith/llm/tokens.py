"""Encode texts as token ids using a tokenizer file."""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from leadsmith.llm.texts import unflatten_bytes, flatten_bytes

_MAX_CACHE_BYTES = 64 * 1024 * 1024
_BYTES_PER_ENTRY = 160
_BETWEEN, _BEFORE = 1, 2
# Latin, Greek or Cyrillic letters with an optional leading space: byte-level BPE treats these as one pre-token.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ϵЀ-ҁ]+")
# Byte-level vocabularies map the unprintable bytes, in order, to characters starting at U+0100.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    affects_splitting = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _PLAIN_WORD_PATTERN.fullmatch(token["content"])
        for token in config["added_tokens"]
    )
    return is_plain and not config.get("normalizer") and not any(affects_splitting)


def _build_safe_split_table(added_tokens: list[dict]) -> np.ndarray:
    """Build a lookup table of whether plain byte-level BPE always splits between or before two adjacent bytes.

    The table is indexed by (second byte, first byte). No token extends past the end of a word, or
    back beyond the whitespace character before it.
    """
    table = np.zeros((256, 256), np.uint8)
    token_bytes = [token["content"].encode() for token in added_tokens]
    alphanumerics = {byte for byte in range(128) if chr(byte).isalnum()}
    delimiters = set(range(128)) - alphanumerics - set(b"".join(token_bytes))
    table[np.ix_(list(delimiters), list(alphanumerics))] = _BETWEEN
    table[
        np.ix_(
            list(alphanumerics - {content[0] for content in token_bytes}),
            list(delimiters & set(b" \n")),
        )
    ] = _BEFORE
    return table


class TextEncoder:
    """Caching encoder that produces the same ids as running the tokenizer on full texts.

    When it cannot affect the ids, texts are split into words first, so a task encodes each distinct
    word only once. The tokenizer file is read at construction; executors do not need access to it.
    """

    def __init__(self, tokenizer_file: str):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        self.by_words = _is_plain_byte_level(config)
        self.safe_cuts = (
            _build_safe_split_table(config["added_tokens"]).ravel() * self.by_words
        )
        self.tokenizer = None
        self.known = {}
        self.known_bytes = 0

    def _learn(self, segments: list[bytes]) -> None:
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
        tokenize = self.tokenizer.model.tokenize
        for segment in segments:
            text = segment.decode(errors="replace")
            if self.by_words and _PLAIN_WORD_PATTERN.fullmatch(text):
                ids = [
                    token.id
                    for token in tokenize(
                        codecs.charmap_decode(segment, "strict", _BYTE_TO_UNICODE)[0]
                    )
                ]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.known[segment] = array("I", ids).tobytes()
            self.known_bytes += _BYTES_PER_ENTRY + len(segment) + 4 * len(ids)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian uint32 values, and each text's offsets into them."""
        data, text_offsets = flatten_bytes(texts)
        split_types = self.safe_cuts[
            np.ndarray(len(data) + 2, "<u2", b" " + data + b"  ", strides=1)
        ]
        is_split = (split_types[:-1] == _BETWEEN) | (split_types[1:] == _BEFORE)
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        dict_encoded = unflatten_bytes(data, split_offsets).dictionary_encode()

        segments = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.known_bytes > _MAX_CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        self._learn([segment for segment in segments if segment not in self.known])
        ids, offsets = flatten_bytes(
            pa.array(map(self.known.get, segments), pa.large_binary()).take(
                dict_encoded.indices
            )
        )
        return (
            np.frombuffer(ids, np.uint32).astype("<u4", copy=False),
            offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
        )
