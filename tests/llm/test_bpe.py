import random
import sys

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, explode, lit

from rostermend.llm import bpe
from rostermend.llm.transducers import BpeTransducer, StreamingDecoder
from tests.llm import corpus
from tests.llm.corpus import documents, collect_records

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xf5"


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def build_tiktoken_encoding(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=200)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.lists(st.text("abc", min_size=1, max_size=40), min_size=5, max_size=10),
)
def test_transducer_matches_tiktoken_for_any_vocabulary_and_table_size(tokens, pieces):
    vocabulary = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    reference_encode = build_tiktoken_encoding(vocabulary, ".+").encode_ordinary
    for transducer in (
        BpeTransducer(vocabulary),
        BpeTransducer(vocabulary, most_transitions=3),
    ):
        actual = [list(transducer.encode(piece.encode())) for piece in pieces]
        assert actual == [*map(reference_encode, pieces)]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=8))
def test_decoder_replaces_invalid_utf8_like_python(token_ids):
    decoded = "".join(StreamingDecoder(SINGLE_BYTE_RANKS).stream(token_ids))
    assert decoded == bytes(token_ids).decode(errors="replace")


def test_decoder_buffers_multibyte_character_until_complete():
    assert list(StreamingDecoder(SINGLE_BYTE_RANKS).stream("a€".encode())) == [
        "a",
        "",
        "",
        "€",
    ]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(1)
    alphabet = " \n\t\r'sdtle9٣éßЖ字😀\u200d\u0301\u2028\x85\x1f!-"
    texts = ["".join(rng.choices(alphabet, k=200)) for _ in range(100)]
    texts += [
        "<|endoftext|> It's   we'll \n\n x ",
        " " * 5000,
        "".join(rng.choices("tahe", k=9000)),
    ]
    rows = [*enumerate(texts), *corpus.make_edge_case_rows(1000)]
    docs = corpus.with_conflicting_columns(
        documents(spark, rows), "Token_Ids", "decoded"
    )
    actual = collect_records(bpe.decode(bpe.encode(docs, ranks), ranks))
    corpus.assert_columns_preserved(actual)
    assert collect_records(bpe.round_trip(docs, ranks)) == actual
    assert len(actual) == len(rows)
    encoding = build_tiktoken_encoding(ranks)
    for record in actual:
        assert record["token_ids"] == encoding.encode_ordinary(record["text"] or "")
        assert record["decoded"] == (record["text"] or "")


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits(spark):
    # These merges apply only if a character shares a pre-token with the preceding letter or digit.
    byte_pairs = [bytes([first, second]) for first in b"a1" for second in range(256)]
    vocabulary = SINGLE_BYTE_RANKS | {
        token: rank for rank, token in enumerate(byte_pairs, 256)
    }
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        "".join(
            f"a{character}\n1{character}\n"
            for character in characters[start : start + 1000]
        )
        for start in range(0, len(characters), 1000)
    ]
    actual = collect_records(bpe.encode(documents(spark, enumerate(texts)), vocabulary))
    reference_encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    assert len(actual) == len(texts)
    assert [
        r["doc_id"] for r in actual if r["token_ids"] != reference_encode(r["text"])
    ] == []


def test_decode_handles_null_arrays_and_unknown_token_ids(spark, ranks):
    token_arrays = array(lit([ranks[b"a"], None, -1, ranks[b"\xe2"]]), lit(None))
    decoded = bpe.decode(
        spark.range(1).select(explode(token_arrays).alias("token_ids")), ranks
    )
    assert [row.decoded for row in decoded.collect()] == ["a\ufffd\ufffd\ufffd", ""]
