"""Encode full texts as token ids, using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus occur many times. Texts are therefore pre-split at boundaries where the
tokenizer would split anyway, and each worker caches the token ids of the words it has seen.
"""

import json
import os
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyshelf.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    byte_lookup_table,
    chunked_udf,
    flatten_bytes,
    numbers,
)
from tallyshelf.llm.words import split_at_boundaries

# Operators return token ids as little-endian unsigned 32-bit integers.
OUTPUT_ID_DTYPE = "<u4"
WORD_CACHE_SIZE = 700_000
WORDS_PER_CALL = 1024
# The pre-tokenization regex used by CLIP-family tokenizers.
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LETTER = byte_lookup_table(string.ascii_letters.encode())
_PUNCTUATION = byte_lookup_table(string.punctuation.encode())
# Lead bytes of UTF-8 characters that cannot be whitespace.
_NON_SPACE_LEAD_BYTE = byte_lookup_table(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes each text as its token ids followed by ``end_id``, packed as ``dtype`` integers.

    Null text is treated as empty. Special-token strings in the input are encoded as ordinary text,
    and invalid UTF-8 is replaced with U+FFFD. Only the driver needs the tokenizer file.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.id_count = max(end_id, *tokenizer.get_vocab().values()) + 1
        self.dtype = "<u2" if self.id_count <= 1 << 16 else "<u4"
        self._by_word = _supports_word_splitting(json.loads(tokenizer.to_str()))
        # Workers reuse broadcast values, so the word cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def __call__(self, text: Column | str) -> Column:
        return chunked_udf(self.encode, "binary")(F.make_valid_utf8(text))

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._by_word:
            data, bounds = flatten_bytes(texts)
            words = split_at_boundaries(data, bounds, _safe_split_points(data, bounds))
            packed, byte_offsets = flatten_bytes(
                self._recall(words.vocabulary).take(words.uses)
            )
            byte_offsets = byte_offsets[words.bounds]
        else:
            full_texts = numbers(texts.cast(pa.binary()).fill_null(b""))
            packed, byte_offsets = flatten_bytes(
                pa.array(self._tokenize(full_texts), pa.binary())
            )
        ids = packed.view(self.dtype)
        bounds = byte_offsets // ids.itemsize
        return to_binary_array(
            np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))
        )

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        _, cache = self._shared.value
        words = numbers(vocabulary)
        packed = np.fromiter(map(cache.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(packed, None))
        packed[misses] = self._tokenize(words[misses])
        if len(cache) < WORD_CACHE_SIZE:
            cache.update(
                entry
                for entry in zip(words[misses], packed[misses])
                if len(entry[0]) <= 32
            )
        return pa.array(packed, pa.binary())

    def _tokenize(self, texts: np.ndarray) -> np.ndarray:
        # Disable tokenizer threading, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, _ = self._shared.value
        tokenizer.encode_special_tokens = True
        ids, lengths = [], []
        for start in range(0, len(texts), WORDS_PER_CALL):
            batch = [text.decode() for text in texts[start : start + WORDS_PER_CALL]]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return numbers(
            to_binary_array(np.array(ids, self.dtype), lengths_to_bounds(lengths))
        )


def _safe_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the last space or newline before a word, and punctuation after a letter."""
    is_split = np.zeros(len(data), bool)
    is_split[:-1] = (
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    ) & _NON_SPACE_LEAD_BYTE[data[1:]]
    # Ignore the lookahead at a text's last byte, since the next byte belongs to another text.
    is_split[bounds[bounds > 0] - 1] = False
    before_punctuation = np.flatnonzero(_PUNCTUATION[data[1:]])
    is_split[before_punctuation[_LETTER[data[before_punctuation]]] + 1] = True
    return is_split


def _supports_word_splitting(config: dict) -> bool:
    """Return whether the tokenizer is known never to emit tokens across ``_safe_split_points``."""

    def get_steps(stage: str, list_key: str) -> list[dict]:
        stage_config = config[stage] or {list_key: []}
        return stage_config.get(list_key, [stage_config])

    def preserves_split_points(step: dict) -> bool:
        collapse_whitespace = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        return step["type"] in ("NFC", "Lowercase") or step == collapse_whitespace

    def is_plain_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_word_splitter(step: dict) -> bool:
        if step["type"] == "Split":
            rule = step["pattern"], step["behavior"], step["invert"]
            return rule == ({"Regex": WORD_SPLIT_PATTERN}, "Removed", True)
        return is_plain_byte_level(step) and step["use_regex"]

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and is_word_splitter(pre_tokenizers[0])
        and all(map(is_plain_byte_level, pre_tokenizers[1:]))
        and all(map(preserves_split_points, get_steps("normalizer", "normalizers")))
        and all(token["special"] for token in config["added_tokens"])
    )
