"""Count tokens with a tokenizer compiled into finite-state transducers.

Counts match the ``tokenizers`` library without materialising any tokens. The library is only used for operations
that depend on the Unicode version: classifying characters and normalising text that may contain combining marks.
No shuffle is required.
"""

import json
import re
import sys
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from wearwatch.llm.arrays import (
    sizes_to_offsets,
    map_slices,
    segment_sums,
    slice_by_size,
)
from wearwatch.llm.transducers import (
    LETTER,
    MARK,
    NAMED_CHARACTERS,
    NUMBER,
    SPACE,
    SPLIT_PATTERN,
    Merger,
    Merges,
    Splitter,
)
from wearwatch.llm.words import to_code_points, to_strings
from wearwatch.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_SLICE_BYTES = 2 << 20
# Chunk long texts just before whitespace, since neither pre-tokens nor normalisation cross that boundary.
_PART = re.compile(r"(?s).{1,65536}[^ \t-\r]*")
_UNCLASSIFIED = 255
# Text without these characters is already in NFC and lowercases identically in every Unicode version.
_NON_LATIN_PATTERN = re.compile("[^\x00-ɏ]")


class CompiledTokenizer:
    """A token counter compiled from the definition of a lowercasing BPE tokenizer with an end-of-word suffix."""

    def __init__(self, config: dict):
        _require_supported(config)
        self._splitter = Splitter()
        self._merger = Merger(Merges.of(_decode_merge_pairs(config["model"])))
        empty_model_config = config | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._unicode = Tokenizer.from_str(json.dumps(empty_model_config))
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._kinds = np.full(sys.maxunicode + 1, _UNCLASSIFIED, np.uint8)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. A special token counts as one and acts as a pre-token boundary."""
        plain_texts, n_special = zip(
            *(self._special.subn(" ", text) for text in to_strings(texts)), strict=True
        )
        by_text = [_PART.findall(text) or [""] for text in plain_texts]
        chunks = [chunk for group in by_text for chunk in group]
        sizes = np.array([len(chunk) + 1 for chunk in chunks])
        counts = np.concatenate(
            [
                self._count_plain(chunks[batch])
                for batch in slice_by_size(sizes, _SLICE_BYTES)
            ]
        )
        return pa.array(
            segment_sums(
                counts, sizes_to_offsets([len(group) for group in by_text]), np.int64
            )
            + n_special
        )

    def _count_plain(self, texts: list[str]) -> np.ndarray:
        normalised = [f"{self._normalised(text)} " for text in texts]
        code_points = to_code_points("".join(normalised))
        char_classes = self._classified(code_points)
        non_space = np.flatnonzero(char_classes != SPACE)
        starts = np.flatnonzero(
            self._splitter.piece_starts(char_classes).take(non_space)
        )

        buffers = [
            None,
            pa.py_buffer(4 * np.append(starts, len(non_space))),
            pa.py_buffer(code_points.take(non_space)),
        ]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        distinct = (
            pretoken.decode("utf-32-le").encode()
            for pretoken in pretokens.dictionary.to_pylist()
        )
        counts = np.array(self._merger.count(distinct), np.int64).take(
            pretokens.indices.to_numpy()
        )
        offsets = np.searchsorted(
            non_space.take(starts), sizes_to_offsets([len(text) for text in normalised])
        )
        return segment_sums(counts, offsets, np.int64)

    def _normalised(self, text: str) -> str:
        if text.isascii() or not _NON_LATIN_PATTERN.search(text):
            return text.lower()
        return self._unicode.normalizer.normalize_str(text)

    def _classified(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        unclassified = np.unique(code_points[char_classes == _UNCLASSIFIED]).tolist()
        self._kinds[unclassified] = [
            self._kind(chr(code_point)) for code_point in unclassified
        ]
        return self._kinds.take(code_points) if unclassified else char_classes

    def _kind(self, character: str) -> int:
        pre_tokenize = self._unicode.pre_tokenizer.pre_tokenize_str
        if character in NAMED_CHARACTERS:
            return NAMED_CHARACTERS[character]
        if not pre_tokenize(character):
            return SPACE
        if len(pre_tokenize(f"a{character}")) == 1:
            return LETTER
        return MARK if len(pre_tokenize(f"!{character}")) == 1 else NUMBER


def count_tokens(documents: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` with no BOS, EOS or padding tokens added.

    The tokenizer JSON file is read on the driver, and ``ValueError`` is raised if ``CompiledTokenizer`` does not
    support it. Null or empty text has zero tokens. Duplicate rows get the same count, empty input stays empty, and
    an existing ``n_tokens`` column is replaced.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    _require_supported(json.loads(tokenizer_json))
    broadcast_json = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = None
        for texts in batches:
            tokenizer = tokenizer or CompiledTokenizer(json.loads(broadcast_json.value))
            yield map_slices(tokenizer.count, texts, _SLICE_BYTES)

    return documents.withColumn(
        "n_tokens", arrow_udf(count_batch_tokens, "long")("text")
    )


def _require_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    expected_split = {
        "type": "Split",
        "pattern": {"Regex": SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    is_supported = (
        (config["normalizer"] or {}).get("normalizers")
        == [{"type": "NFC"}, collapse_whitespace, {"type": "Lowercase"}]
        and [pre_tokenizer["type"] for pre_tokenizer in pre_tokenizers]
        == ["Split", "ByteLevel"]
        and pre_tokenizers[0] == expected_split
        and not _any_set(pre_tokenizers[1], "add_prefix_space", "use_regex")
        and model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not _any_set(model, "dropout", "continuing_subword_prefix", "ignore_merges")
        and not any(
            _any_set(token, "single_word", "normalized")
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only lower-casing, byte-level BPE tokenizers that mark word ends can be compiled"
        )


def _any_set(options: dict, *names: str) -> bool:
    return any(options.get(name) for name in names)


def _decode_merge_pairs(model: dict) -> list[tuple[str, str]]:
    """Decode byte-level merge pairs, where printable bytes map to themselves and the rest to code points from 256."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    suffix = model["end_of_word_suffix"]

    def decode_token(token: str) -> str:
        data = token.removesuffix(suffix).translate(byte_decoder)
        return data[:-1] + chr(ord(data[-1]) + 256) if token.endswith(suffix) else data

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return [(decode_token(left), decode_token(right)) for left, right in pairs]
