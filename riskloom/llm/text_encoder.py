"""Batch text encoding with the tokenizers library, using a per-task cache to avoid re-encoding repeated segments.

Byte-level BPE pre-tokenizes text with a fixed regex, then merges bytes within each pre-token. Text can therefore be
split wherever that regex is guaranteed to split it, and within a word between two bytes never adjacent in any token.
"""

import json
import os
import re
from itertools import chain, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.arrays import to_list_array, get_list_offsets
from riskloom.llm.piece_model import SegmentCache
from riskloom.llm.words import from_utf8_buffers, to_utf8_buffers

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Per-task cache capacity, in bytes of segment text.
CACHE_BYTES = 4 << 20

# Letters encoded as one or two UTF-8 bytes. Other scripts fall back to the library's pre-tokenizer, word by word.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x800))))
_PLAIN_WORD = f"^ ?[{_LETTERS}]+$"

# Byte-level vocabularies map printable bytes to themselves and all others to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))

# This byte never occurs in valid UTF-8, so it is never merged and can delimit many words in one encode call.
_SEPARATOR = 0xFF
_WORD_BATCH_SIZE = 64


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as a JSON string. Defaults to ``DEFAULT_TOKENIZER_FILE`` under ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        # Each Spark task runs on a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(tokenizer_json)
        self._cutter = _TextSplitter(config) if _is_byte_level_bpe(config) else None
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges_only = Tokenizer(self._tokenizer.model)
        self._cache = SegmentCache(CACHE_BYTES)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets delimiting each text."""
        data, offsets = to_utf8_buffers(texts)
        segment_offsets = (
            self._cutter.edges(texts) if self._cutter else np.unique(offsets)
        )
        ids = self._cache.resolve(
            from_utf8_buffers(data, segment_offsets),
            self._of_segments if self._cutter else self._of_texts,
        )
        return (
            ids.flatten().to_numpy(),
            get_list_offsets(ids)[np.searchsorted(segment_offsets, offsets)],
        )

    def _of_texts(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    def _of_segments(self, segments: list[str]) -> pa.ListArray:
        """Encode segments, skipping pre-tokenization for plain words.

        The regex would not split them and costs twice as much as the BPE merges.
        """
        segment_array = pa.array(segments, pa.string())
        is_plain = np.asarray(pc.match_substring_regex(segment_array, _PLAIN_WORD))
        ids = [
            self._of_texts(segment_array.filter(~is_plain).to_pylist()),
            self._of_words(segment_array.filter(is_plain)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _of_words(self, words: pa.StringArray) -> pa.ListArray:
        data, offsets = to_utf8_buffers(words)
        mapped_text = (
            _BYTE_TO_UNICODE.take(np.insert(data, offsets[1:], _SEPARATOR))
            .tobytes()
            .decode("utf-16-le")
        )
        batch_offsets = [
            *(offsets + np.arange(len(offsets)))[::_WORD_BATCH_SIZE].tolist(),
            len(mapped_text),
        ]
        encodings = self._merges_only.encode_batch_fast(
            [mapped_text[start:end] for start, end in pairwise(batch_offsets)]
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        ends = np.flatnonzero(ids == self._merges_only.token_to_id(chr(_SEPARATOR)))
        return to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


def _is_byte_level_bpe(config: dict[str, Any]) -> bool:
    """Return whether this is standard byte-level BPE, where a segment encodes the same alone as in context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = map(
        model.get,
        ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"),
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and "merges" in model
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(unsupported_options)
        )
        and all(chr(code_point) in model["vocab"] for code_point in _BYTE_TO_UNICODE)
        and "".join(model["vocab"]).count(chr(_SEPARATOR)) == 1
    )


class _TextSplitter:
    """Finds safe split points for a byte-level BPE tokenizer. Lookup tables are indexed by uint16 byte pairs."""

    def __init__(self, config: dict[str, Any]):
        # Like tokens, the contractions in the pre-tokenizer regex must not be split.
        tokens = "\0".join([*config["model"]["vocab"], "ll", "re", "ve"])
        raw = tokens.translate(
            {
                code_point: byte
                for byte, code_point in enumerate(_BYTE_TO_UNICODE.tolist())
            }
        )
        self._in_token = np.zeros(1 << 16, bool)
        self._in_token[
            _byte_pairs(np.frombuffer(raw.encode("latin-1", "replace"), np.uint8))
        ] = True
        starts_letter = np.zeros((256, 256), bool)
        for letter in _LETTERS:
            starts_letter[tuple(letter.encode())] = True
        self._starts_letter = starts_letter.ravel()
        self._added = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )

    def edges(self, texts: pa.StringArray) -> np.ndarray:
        """Return the byte offsets of text boundaries and split points. Texts containing an added token are not split."""
        data, offsets = to_utf8_buffers(texts)
        pairs = _byte_pairs(data)
        starts_letter = self._starts_letter.take(pairs)
        ends_letter = starts_letter & (data < 0x80)
        ends_letter[1:] |= starts_letter[:-1] & (data[:-1] >= 0x80)
        is_control_space = data - ord("\t") <= 4
        is_space = is_control_space | (data == ord(" "))
        is_punct_or_digit = (data > ord(" ")) & (data < 0x7F) & ~starts_letter
        # All non-ASCII whitespace has lead byte C2 or E1 to E3. The lookahead must not cross into the next text.
        is_non_space = starts_letter | (data > ord(" ")) & (data != 0xC2) & (
            data - 0xE1 > 2
        )
        is_non_space[offsets[offsets < len(data)]] = False

        split_mask = np.zeros(len(data) + 1, bool)
        is_unmergeable = starts_letter[1:] & ~self._in_token.take(pairs[:-1])
        split_mask[1:-1] = ends_letter[:-1] & (
            is_space[1:] | is_punct_or_digit[1:] | is_unmergeable
        )
        split_mask[1:-1] |= (is_control_space | is_punct_or_digit & (data != ord("'")))[
            :-1
        ] & starts_letter[1:]
        split_mask[:-2] |= is_space[:-1] & is_non_space[1:]
        if self._added:
            for row in np.flatnonzero(pc.match_substring_regex(texts, self._added)):
                split_mask[offsets[row] : offsets[row + 1]] = False
        split_mask[offsets] = True
        return np.flatnonzero(split_mask)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each byte and the next into a uint16, padding the last pair with 0."""
    pairs = data.astype(np.uint16) << 8
    pairs[:-1] |= data[1:]
    return pairs
