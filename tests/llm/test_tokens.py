"""Test encoding against tiktoken, token counts against tokenizers, and decoding with round trips."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm import queries
from ledgerlake.llm.byte_bpe import ByteBpe, decode, encode
from ledgerlake.llm.token_counts import TokenCounter, count_tokens
from ledgerlake.llm.vocabulary import resolve_tokenizer_path
from ledgerlake.sources.scratch import create_local_dataframe
from tests.comparison import sort_rows, get_query_plan, collect_rows
from tests.llm.brute_force import load_reference_encoding, sha256
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read_sample_rows

ENCODING = load_reference_encoding()
TOKENIZER = Tokenizer.from_file(str(resolve_tokenizer_path(queries.TOKENIZER_FILE)))
COUNTER = TokenCounter.from_tokenizer_file(
    resolve_tokenizer_path(queries.TOKENIZER_FILE)
)

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\x1c",
        "\x85",
        " ",
        "'s",
        "'LL",
        "aaa",
        "the",
        "000",
        "<|endoftext|>",
    ]
)


def count_reference_tokens(text: str | None) -> int:
    return len(TOKENIZER.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS | st.text(max_size=6)).map("".join), min_size=1))
def test_arbitrary_text_matches_reference_tokenizers(codec, texts):
    utf8_texts = [text.encode() for text in texts]
    token_ids = codec.encode(utf8_texts)
    assert token_ids.to_pylist() == [ENCODING.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == utf8_texts
    assert [COUNTER.count(text) for text in utf8_texts] == [
        count_reference_tokens(text) for text in texts
    ]


def test_unicode_splitting_matches_reference_tokenizers():
    code_points = [code for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"{chr(code)}'s" for code in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    codec = ByteBpe.from_rank_file(resolve_tokenizer_path(queries.RANK_FILE))
    token_ids = codec.encode([text.encode() for text in texts]).to_pylist()
    counter = TokenCounter.from_tokenizer_file(
        resolve_tokenizer_path(queries.TOKENIZER_FILE)
    )
    assert [
        text[0]
        for text, ids in zip(texts, token_ids, strict=True)
        if ids != ENCODING.encode_ordinary(text)
    ] == []
    assert [
        text[0]
        for text in texts
        if counter.count(text.encode()) != count_reference_tokens(text)
    ] == []


@pytest.fixture(params=[1, 10**9], ids=["together", "alone"])
def either_merge(request, monkeypatch):
    monkeypatch.setattr("ledgerlake.llm.byte_bpe.MIN_PIECES_TOGETHER", request.param)


def test_batched_and_unbatched_merges_match_reference_across_piece_lengths(
    either_merge,
):
    rng = random.Random(2)
    alphabets = ("a", "ab", "etaoin", "=-", "0123456789", " \n", "é漢😀")
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in range(1, 130)
    ]
    token_ids = ByteBpe.from_rank_file(
        resolve_tokenizer_path(queries.RANK_FILE)
    ).encode([text.encode() for text in texts])
    assert token_ids.to_pylist() == ENCODING.encode_ordinary_batch(texts)


def test_very_long_word_is_encoded_without_chunking(codec):
    word = "".join(random.Random(3).choices("etaoinshrdlu", k=300_000))
    assert codec.encode([word.encode()]).to_pylist() == [
        TOKENIZER.encode(word, add_special_tokens=False).ids
    ]


def test_long_pieces_and_rank_ties_with_alternate_vocabulary(either_merge):
    rank_file = "byte_bpe_multi_50k.tiktoken"
    texts = [
        "a" * 1025,
        "=" * 4097,
        " " * 999,
        "".join(random.Random(1).choices("etaoinшя漢", k=20_000)),
    ]
    token_ids = ByteBpe.from_rank_file(resolve_tokenizer_path(rank_file)).encode(
        [text.encode() for text in texts]
    )
    assert token_ids.to_pylist() == load_reference_encoding(
        rank_file
    ).encode_ordinary_batch(texts)


def test_cache_eviction_does_not_change_results(codec, monkeypatch):
    for module in ("byte_bpe", "token_counts"):
        monkeypatch.setattr(f"ledgerlake.llm.{module}.REMEMBERED_BYTES", 50)
    for text in map(prose, range(5)):
        assert codec.encode([text.encode()]).to_pylist() == [
            ENCODING.encode_ordinary(text)
        ]
        assert COUNTER.count(text.encode()) == count_reference_tokens(text)


def test_encodes_decodes_and_counts_edge_case_rows(spark, codec):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    tokens_df = encode(docs_df, codec)
    assert collect_rows(tokens_df) == sort_rows(
        (doc_id, ENCODING.encode_ordinary(text)) for doc_id, text in texts
    )
    assert collect_rows(decode(tokens_df, codec)) == sort_rows(
        (doc_id, text.encode()) for doc_id, text in texts
    )
    expected = sort_rows(
        (doc_id, len(text.encode()), count_reference_tokens(text))
        for doc_id, text in texts
    )
    assert collect_rows(count_tokens(docs_df, COUNTER)) == expected


def test_out_of_vocabulary_ids_decode_to_null(spark, codec):
    rows = [(1, None), (2, [64, None]), (3, [-1]), (4, [10**6]), (5, []), (6, [64, 65])]
    decoded_df = decode(
        create_local_dataframe(spark, rows, "doc_id long, token_ids array<int>"), codec
    )
    assert collect_rows(decoded_df) == [
        (1, None),
        (2, None),
        (3, None),
        (4, None),
        (5, b""),
        (6, b"ab"),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.from_tokenizer_file(resolve_tokenizer_path("word_bpe_49k.json"))


def test_token_queries_match_reference_on_sample_without_shuffle(spark, sample):
    texts = read_sample_rows("documents", "doc_id", "text")
    expected_tokens = [
        (doc_id, text, [*map(str, ENCODING.encode_ordinary(text))])
        for doc_id, text in texts
    ]
    expected_counts = [
        (doc_id, len(text.encode()), count_reference_tokens(text))
        for doc_id, text in texts
    ]
    round_trip_df = queries.token_round_trip(spark, sample)
    lengths_df = queries.token_lengths(spark, sample)
    assert collect_rows(round_trip_df) == sort_rows(
        (doc_id, len(ids), sha256(" ".join(ids)), sha256(text))
        for doc_id, text, ids in expected_tokens
    )
    assert collect_rows(lengths_df) == sort_rows(
        (*row, row[-1] > 1024) for row in expected_counts
    )
    assert "Exchange" not in get_query_plan(round_trip_df) + get_query_plan(lengths_df)
