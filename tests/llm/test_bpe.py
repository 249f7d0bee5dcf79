"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference implementation."""

import hashlib
import struct
from random import Random

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from crashlake.llm import bpe, queries
from crashlake.llm.corpus import read_corpus, get_vocabulary_path
from tests.llm.support import create_documents_df, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

FRAGMENTS = [
    *" \n\t'sdtaS1²é语😀!  \x85\x1c\x00",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def ours():
    return bpe.read_tokenizer(get_vocabulary_path(queries.TOKENIZER))


@pytest.fixture(scope="module")
def theirs():
    return tokenizers.Tokenizer.from_file(get_vocabulary_path(queries.TOKENIZER))


def encode_with_reference(reference_tokenizer, texts):
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def compute_reference_digests(reference_tokenizer, rows):
    for (doc_id, _), token_ids in zip(
        rows,
        encode_with_reference(reference_tokenizer, [text for _, text in rows]),
        strict=True,
    ):
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            reference_tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        yield doc_id, len(token_ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encode_matches_reference_and_round_trips(ours, theirs, texts):
    token_ids = ours.encode(pa.array(texts))
    assert token_ids.to_pylist() == encode_with_reference(theirs, texts)
    assert ours.decode(token_ids).to_pylist() == texts


def test_encode_matches_reference_for_many_words_and_long_runs_of_tied_pairs(
    ours, theirs
):
    rng = Random(1)
    code_points = [
        code_point
        for code_point in range(0, 0x110000, 23)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " ".join(
            "".join(rng.choices("aelnst", k=rng.randint(1, 40))) for _ in range(5000)
        )
    ]
    texts += [
        "a" * 50_001,
        "ab" * 999,
        " " * 777,
        "".join(
            f"a{chr(code_point)}1{chr(code_point)}'s" for code_point in code_points
        ),
    ]
    assert ours.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        theirs, texts
    )


def test_decode_matches_reference_for_arbitrary_token_ids(ours, theirs):
    rng = Random(2)
    sequences = [
        rng.choices([*range(90, 260), 50256, 60000], k=rng.randint(0, 9))
        for _ in range(2000)
    ]
    expected = [
        theirs.decode(token_ids, skip_special_tokens=False) for token_ids in sequences
    ]
    assert ours.decode(pa.array([*sequences, None, [None, -5, 64]])).to_pylist() == [
        *expected,
        "",
        "a",
    ]


def test_encodes_corpus_in_single_pass_without_shuffle(spark, theirs, small_dir):
    rows = read_corpus(spark, small_dir, "documents").select("doc_id", "text").collect()
    result_df = queries.bpe_round_trip(spark, small_dir)
    assert_same_rows(result_df.collect(), compute_reference_digests(theirs, rows))
    assert get_physical_plan(result_df).count(
        "MapInArrow"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


def test_tokenize_documents_handles_edge_cases(spark, theirs):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, "long text " * 100_000),
    ]
    result_df = queries.tokenize_documents(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(
        result_df.drop("ids").collect(), compute_reference_digests(theirs, rows)
    )
    assert queries.tokenize_documents(create_documents_df(spark, [])).collect() == []


def test_separate_encode_and_decode_steps_round_trip(spark, ours):
    encoded_df = bpe.encode(create_documents_df(spark, ["It's 😀", None]), ours)
    assert collect_sorted_rows(bpe.decode(encoded_df, ours), "doc_id", "text") == [
        (0, "It's 😀"),
        (1, ""),
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.read_tokenizer(get_vocabulary_path("word_bpe_49k.json"))
