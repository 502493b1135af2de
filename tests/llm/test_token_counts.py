"""Tests that token counts from the compiled transducers exactly match the tokenizers library."""

import json
import os
import random
import re
from itertools import pairwise, product
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_DOCUMENTS
from tests.support import collect_tuples
from wearwatch.llm import queries, token_counts
from wearwatch.llm.token_counts import CompiledTokenizer, count_tokens
from wearwatch.llm.transducers import Merger, Merges

FRAGMENTS = [
    *"'''srevlmdtaL1!- \n\x1c\x85 ́ΣİßǅⅧ½語😀",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def compiled(path):
    return CompiledTokenizer(json.loads(path.read_text("utf-8")))


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_sample_counts_match_library(spark, sample_dir, sample_texts, library_count):
    counts = [
        (doc_id, len(text.encode()), library_count(text))
        for doc_id, text in sample_texts.items()
    ]

    assert sorted(collect_tuples(queries.token_totals(spark, sample_dir))) == sorted(
        (*row, row[2] > 2048) for row in counts
    )


def test_handles_edge_cases_and_empty_input(
    odd_documents, no_documents, path, library_count
):
    counts = collect_tuples(count_tokens(odd_documents, path), "text", "n_tokens")

    assert counts == [(text, library_count(text)) for _, text, _ in EDGE_CASE_DOCUMENTS]
    assert count_tokens(no_documents, path).collect() == []


def test_counts_match_library_for_contractions_combining_marks_and_special_tokens(
    compiled, library_count
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]

    assert compiled.count(pa.array(texts)).to_pylist() == list(
        map(library_count, texts)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_counts_match_library_for_arbitrary_unicode(compiled, library_count, texts):
    assert compiled.count(pa.array(texts)).to_pylist() == list(
        map(library_count, texts)
    )


@pytest.mark.parametrize("seed", range(5))
def test_merger_matches_naive_bpe_across_state_table_resets(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", chr(ord("a") + 256), chr(ord("b") + 256)]
    pairs = []
    while len(pairs) < 30:
        left, right = rng.choices(tokens[: 6 + len(pairs) // 2], k=2)
        if left.isascii() and left + right not in tokens:
            pairs.append((left, right))
            tokens.append(left + right)

    def count_bpe_tokens(piece):
        symbols = [*map(chr, piece[:-1]), chr(piece[-1] + 256)]
        while candidates := [
            (pairs.index(pair), pos)
            for pos, pair in enumerate(pairwise(symbols))
            if pair in pairs
        ]:
            _, pos = min(candidates)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return len(symbols)

    pieces = [
        bytes(piece)
        for length in range(1, 10)
        for piece in product(b"ab", repeat=length)
    ]
    assert Merger(Merges.of(pairs), max_states=20).count(pieces) == list(
        map(count_bpe_tokens, pieces)
    )


def test_rejects_unsupported_tokenizer(no_documents, path):
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(no_documents, path.with_name("byte_bpe_50k.json"))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *" \t\x0b\x0c\r"])).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_are_independent_of_chunk_size(compiled, library_count, texts):
    small_chunk_pattern = re.compile(
        re.sub(r"\{1,\d+\}", "{1,2}", token_counts._PART.pattern)
    )

    with mock.patch.multiple(token_counts, _PART=small_chunk_pattern, _SLICE_BYTES=8):
        assert compiled.count(pa.array(texts)).to_pylist() == list(
            map(library_count, texts)
        )
