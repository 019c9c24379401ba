"""A byte-level BPE tokenizer that is loaded once and broadcast to the executors."""

import json
import os
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization pattern that splits text into words before BPE merges are applied.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "use_regex": True,
    "add_prefix_space": False,
}
_LONG_RUN_THRESHOLD = 4096


class ByteTokenizer:
    """Encode text using a ``tokenizers`` file, treating special token strings as ordinary text.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. Only the
    vocabulary is broadcast, so executors do not need access to the file. Encoding uses
    ``tiktoken``, which produces the same ids four times as fast but cannot handle very long words;
    texts containing them fall back to ``tokenizers``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = file.read_text(encoding="utf-8")
        ranks = _build_token_ranks(json.loads(definition))
        encoding = tiktoken.Encoding(
            file.stem,
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._definition = spark.sparkContext.broadcast(definition)
        self._encoding = spark.sparkContext.broadcast(encoding)
        self._widths = spark.sparkContext.broadcast(_widths(ranks))
        self._general: tokenizers.Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for the full text."""
        if not _has_long_run(text):
            return self._encoding.value.encode_to_numpy(text, disallowed_special=())
        if self._general is None:
            self._general = tokenizers.Tokenizer.from_str(self._definition.value)
        self._general.encode_special_tokens = True
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets, in code points.

        A character split across tokens is included in the span of each.
        """
        chars_started, chars_spanned = self._widths.value
        ends = np.cumsum(chars_started[ids])
        return ends - chars_spanned[ids], ends


def _build_token_ranks(definition: dict) -> dict[bytes, int]:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.items() >= _BYTE_LEVEL_PRETOKENIZER.items()
    if model["type"] != "BPE" or definition["normalizer"] or not is_byte_level:
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"]["".join(pair)] for pair in pairs]
    if merged_ids != sorted(merged_ids):
        raise ValueError("The tokenizer's ids must follow the order of its merges")

    # The file stores printable bytes as is and maps the rest to code points starting at 256.
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + index: byte for index, byte in enumerate(unprintable)}
    special_ids = {token["id"] for token in definition["added_tokens"]}
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank not in special_ids
    }


def _widths(ranks: dict[bytes, int]) -> np.ndarray:
    """For each token id, count the characters that start in the token and those it overlaps."""
    continuation_bytes = bytes(range(0x80, 0xC0))
    widths = [(0, 0)] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        chars_started = len(token.translate(None, continuation_bytes))
        widths[rank] = chars_started, chars_started + (token[0] in continuation_bytes)
    return np.array(widths, np.int32).T.copy()


def _has_long_run(text: str) -> bool:
    chunks = (
        text[end - _LONG_RUN_THRESHOLD : end]
        for end in range(_LONG_RUN_THRESHOLD, len(text), _LONG_RUN_THRESHOLD)
    )
    return any(len(chunk.split(maxsplit=1)) < 2 for chunk in chunks)
