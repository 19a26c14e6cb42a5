"""Tokenization with the `tokenizers` library, encoding each distinct word once per batch."""

from __future__ import annotations

import json
import os
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blotter.llm import ragged
from blotter.llm.words import classify_bytes, split_texts, utf8_bytes

# A tokenizer pipeline that lowercases, drops whitespace and splits letters from punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters, then optional ASCII punctuation. Rules out combining accents and contractions.
_PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"
_SINGLE_PRE_TOKEN = r"^[a-zß-öø-ÿ]+$"
_BYTES_PER_CALL = 256 << 10
_IDS = pa.list_(pa.int32())


class WordEncoder:
    """Batch encoder with the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    If the tokenizer's pipeline guarantees that a word's ids are independent of context and case,
    only distinct words are encoded. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _is_wordwise(json.loads(definition))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._wordwise:
            return self._encode_each(texts)
        return ragged.flat_map_distinct(
            pc.ascii_split_whitespace(texts), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, reusing the ids of `word` for variants like `Word`, `word,` and `WORD!`."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        data, offsets = utf8_bytes(pc.if_else(is_plain, pc.utf8_lower(words), words))
        is_punct = classify_bytes(data, punctuation.__contains__).view(bool)
        in_plain_word = np.repeat(
            is_plain.to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        parts = split_texts(
            data, offsets, in_plain_word & is_punct & ~np.roll(is_punct, 1)
        )
        return ragged.flat_map_distinct(parts, self._encode_parts)

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Encode parts, passing single pre-tokens (lowercase letters) directly to the model."""
        is_pre_token = pc.match_substring_regex(parts, _SINGLE_PRE_TOKEN).to_numpy(
            zero_copy_only=False
        )
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        byte_level_map = {
            codepoint: pre_tokenize(chr(codepoint))[0][0]
            for codepoint in range(ord("ß"), 256)
        }
        pre_tokens = parts.filter(is_pre_token).to_pylist()
        tokenize = self._tokenizer.model.tokenize
        translated = (
            part if part.isascii() else part.translate(byte_level_map)
            for part in pre_tokens
        )
        ids = pa.array(
            ([token.id for token in tokenize(part)] for part in translated), _IDS
        )
        all_ids = pa.concat_arrays(
            [self._encode_each(parts.filter(~is_pre_token)), ids]
        )
        return all_ids.take(np.argsort(np.argsort(is_pre_token, kind="stable")))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], _IDS)]
        for row_slice in ragged.bounded_slices(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            batch = texts[row_slice].to_pylist()
            results = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            encoded.append(pa.array([result.ids for result in results], _IDS))
        return pa.concat_arrays(encoded)


def _is_wordwise(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORDWISE_SPLITTERS
        and not config["model"].get("dropout")
        and all(map(_is_word_safe_token, config["added_tokens"]))
    )


def _is_word_safe_token(token: dict) -> bool:
    """Check that an added token like `<|end|>` cannot span words or occur inside a plain word."""
    content = token["content"]
    return (
        not token["normalized"]
        and content.split() == [content]
        and content[0] in punctuation
        and any(letter in content for letter in ascii_lowercase)
    )
