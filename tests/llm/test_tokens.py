"""Tests for token counts and byte-level BPE against the reference tokenizer libraries."""

import base64
import functools
import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakesmith.llm import queries
from lakesmith.llm.bpe import (
    ChunkingConfig,
    decode_ids,
    encode_documents,
    encode_in_chunks,
)
from lakesmith.llm.merges import merge_pairs
from lakesmith.llm.pre_tokens import SPLIT_PATTERN, get_newer_unicode_chars
from lakesmith.llm.token_counts import (
    batch_by_size,
    count_tokens,
    split_at_safe_boundaries,
)
from lakesmith.llm.vocabularies import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    odd_corpus,
    collect_and_check_passthrough,
    generate_text,
    load_sample_corpus,
)
from tests.support import to_multiset, data_dir, get_physical_plan

FRAGMENTS = [
    *"'''sltdrve  \n\t1.é日",
    "  ",
    "'ll",
    "word",
    " word",
    "<|endoftext|>",
    "́",
    "▁",
]


def ranks_path():
    return vocabulary_path(queries.ENCODING_RANKS)


@functools.cache
def ranks() -> dict[bytes, int]:
    lines = map(bytes.split, ranks_path().read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@functools.cache
def library_encoder(pattern: str = SPLIT_PATTERN):
    options = {"pat_str": pattern, "mergeable_ranks": ranks(), "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def make_reference_token_counter(name: str):
    path = str(vocabulary_path(name))
    if name.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        encode = functools.partial(
            Tokenizer.from_file(path).encode, add_special_tokens=False
        )
    return lambda text: len(encode(text))


def tricky_rows() -> list[tuple]:
    """Build rows with every type of pre-token on both sides of every type of split boundary."""
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(5, 90))) for _ in range(200)]
    return make_document_rows([*texts, *EDGE_CASE_TEXTS])


def new_letter_rows() -> list[tuple]:
    """Build rows where contractions are pre-tokens only if newer Unicode letters are recognized."""
    texts = [
        f"a{letter}'s 😀 1{letter}'ll " for letter in get_newer_unicode_chars()[::400]
    ]
    return make_document_rows([*texts, "".join(texts)])


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, name):
    rows = odd_corpus() + tricky_rows()
    reference_counter = make_reference_token_counter(name)
    counts_df = count_tokens(
        documents(spark, rows), vocabulary_path(name), 30, piece_chars=1
    )
    actual = collect_and_check_passthrough(counts_df)
    assert len(actual) == len(rows)
    for row in actual:
        text = row["text"] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (
            len(text.encode()),
            reference_counter(text),
        )
        assert row["over_limit"] == (row["n_tokens"] > 30)


def test_count_query_matches_reference_in_one_pass_without_shuffle(spark):
    reference_counter = make_reference_token_counter(queries.COUNTING_TOKENIZER)
    expected = [
        (doc_id, len(text.encode()), reference_counter(text))
        for doc_id, text, _ in load_sample_corpus()
    ]
    counts_df = queries.token_counts(spark, data_dir("sf0.001"))
    assert "Exchange" not in get_physical_plan(counts_df)
    assert get_physical_plan(counts_df).count("token_count(") == 1
    assert to_multiset(counts_df) == to_multiset(
        (*row, row[2] > 2048) for row in expected
    )


def test_long_texts_are_split_into_batches_of_similar_byte_size():
    text = generate_text(0, 5000)
    chunks = list(split_at_safe_boundaries(text, 100, drop_space=False))
    batch_sizes = [
        len("".join(batch).encode())
        for _, batch in batch_by_size(enumerate(chunks), 2000)
    ]
    assert "".join(chunks) == text
    assert sum(batch_sizes) == len(text.encode())
    assert all(2000 <= size < 2200 for size in batch_sizes[:-1])


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="not one of the kinds"):
        count_tokens(documents(spark, []), ranks_path())


@pytest.mark.parametrize(
    ("corpus", "chunking"),
    [
        (odd_corpus, ChunkingConfig()),
        (tricky_rows, ChunkingConfig(13, 12)),
        (new_letter_rows, ChunkingConfig(40, 20)),
        (list, ChunkingConfig()),
    ],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, chunking):
    rows = corpus()
    encoded_df = encode_documents(documents(spark, rows), ranks_path(), chunking)
    actual = collect_and_check_passthrough(
        encoded_df.withColumn("raw", decode_ids("token_ids", ranks_path()))
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row["token_ids"] == library_encoder()(row["text"] or "")
        assert row["raw"] == (row["text"] or "").encode()


def test_chunks_are_merged_unless_pre_token_exceeds_overlap(spark):
    texts = [generate_text(0, 300), "x" * 500]
    encoded_df = encode_in_chunks(
        documents(spark, make_document_rows(texts)),
        ranks_path(),
        ChunkingConfig(40, 20),
    )
    assert {row.doc: row.ids for row in encoded_df.collect()} == {
        0: library_encoder()(texts[0])
    }


def test_round_trip_query_hashes_match_reference(spark):
    expected = []
    for doc_id, text, _ in load_sample_corpus():
        ids = library_encoder()(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(raw).hexdigest() for raw in payloads))
        )
    assert to_multiset(
        queries.bpe_round_trip(spark, data_dir("sf0.001"))
    ) == to_multiset(expected)


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(frame):
    lead_byte_id = ranks()[b"\xc3"]
    id_lists = [
        [lead_byte_id],
        [],
        None,
        [lead_byte_id, None],
        [-1],
        [10**6],
        [lead_byte_id, lead_byte_id],
    ]
    ids_df = frame([(ids,) for ids in id_lists], "ids array<int>").coalesce(1)
    actual = [
        row[0] for row in ids_df.select(decode_ids("ids", ranks_path())).collect()
    ]
    assert actual == [b"\xc3", b"", None, None, None, None, b"\xc3\xc3"]


def test_empty_input_returns_no_counts(spark):
    path = vocabulary_path(queries.COUNTING_TOKENIZER)
    assert count_tokens(documents(spark, []), path).collect() == []


@given(st.text("aeinrst é日", min_size=1, max_size=60) | st.text(min_size=1))
def test_bpe_merges_match_tiktoken(pre_token):
    assert merge_pairs(pre_token.encode(), ranks()) == library_encoder("(?s).+")(
        pre_token
    )
