"""Test that token files round-trip token IDs and support random access."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from cartwake.llm import addressable_codes, queries
from cartwake.llm.token_files import TokenFiles, open_token_file, write_token_files
from cartwake.llm.tokenizing import Encoder
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    token_ids_to_bytes,
    documents,
    reference_token_ids,
    read_sample_rows,
)

TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_CHARS = (
    "ab A'sé.,!7 \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\u0301Σ語\U0001f600"
)


def make_addressable_codes(values, read_sizes=None):
    data = addressable_codes.encode(np.array(values, np.uint32))

    def read(offset, size):
        if read_sizes is not None:
            read_sizes.append(size)
        return data[offset : offset + size]

    return addressable_codes.AddressableCodes(read)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))),
    st.data(),
)
def test_values_round_trip_individually_and_by_range(values, data):
    codes = make_addressable_codes(values)
    assert list(codes) == values
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert codes.between(start, stop).tolist() == values[start:stop]


def test_skewed_values_use_multiple_levels_with_bounded_lookup_reads():
    values = (
        np.random.default_rng(0)
        .zipf(1.3, 100_000)
        .clip(max=2**32 - 1)
        .astype(np.uint32)
    )
    num_levels = len(addressable_codes.find_optimal_widths(values))
    assert num_levels > 2 and len(addressable_codes.encode(values)) < 1.1 * len(values)
    read_sizes = []
    codes = make_addressable_codes(values, read_sizes)
    assert np.array_equal(codes.between(0, len(values)), values)
    for index in (0, 511, 512, int(values.argmax()), len(values) - 1):
        read_sizes.clear()
        assert codes[index] == values[index]
        assert sum(read_sizes) <= 75 * num_levels


@pytest.mark.parametrize("name", TOKENIZERS)
def test_per_word_encoding_matches_full_text_encoding(tokenizer_dir, name):
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(list(EDGE_CASE_CHARS), rng.integers(30)))
        for _ in range(5000)
    ]
    encoder = Encoder((tokenizer_dir / name).read_text())
    assert encoder.by_words
    for batch in (texts[:3000], texts[2000:], [""], []):
        ids, lengths = encoder.encode(pa.array(batch, pa.string()), 2)
        expected = reference_token_ids(tokenizer_dir / name, batch, 2)
        assert ids.tolist() == [
            token for doc_tokens in expected for token in doc_tokens
        ]
        assert lengths.tolist() == list(map(len, expected))


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str())
    text = "One, two.\nThree"
    assert not encoder.by_words
    assert encoder.encode(pa.array([text]), 0)[0].tolist() == [
        *tokenizer.encode(text).ids,
        0,
    ]


def test_edge_case_rows_are_stored_in_order_across_files(
    odd_docs, tokenizer_dir, tmp_path, many_tasks
):
    tokenizer_path = tokenizer_dir / TOKENIZERS[0]
    output_dir = tmp_path / "100% odd name"
    token_files = write_token_files(
        odd_docs, str(output_dir), str(tokenizer_path), end_id=2, file_tokens=300
    )
    rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    ids = reference_token_ids(tokenizer_path, (text for _, text in rows), 2)
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], offset, len(doc_tokens), token_ids_to_bytes(doc_tokens))
        for row, offset, doc_tokens in zip(rows, offsets, ids)
    ]
    # Simulate a lost executor leaving an orphan file that is not in the manifest.
    (output_dir / "00000000-000000-abandoned.dac").write_bytes(b"half a file")
    assert_rows_equal(token_files.documents(), expected)
    assert token_files.manifest.count() > 5

    all_tokens = [token for doc_tokens in ids for token in doc_tokens]
    valid_positions = [*range(0, len(all_tokens), 97), len(all_tokens) - 1]
    positions_df = make_dataframe(
        "position LONG",
        [(n,) for n in (*valid_positions, 0, -1, len(all_tokens), None)],
    )
    assert_rows_equal(
        token_files.tokens_at(positions_df),
        [(n, all_tokens[n]) for n in set(valid_positions)],
    )


def test_empty_input_writes_no_documents_and_existing_output_is_rejected(
    no_docs, tokenizer_dir, tmp_path
):
    args = (no_docs, str(tmp_path), str(tokenizer_dir / TOKENIZERS[0]), 2)
    assert write_token_files(*args).documents().isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_truncated_file_raises_eof_error(spark, tokenizer_dir, tmp_path):
    write_token_files(
        documents([(1, "a b")]), str(tmp_path), str(tokenizer_dir / TOKENIZERS[0]), 2
    )
    ((filename,),) = collect_rows(
        TokenFiles(spark, str(tmp_path)).manifest.select("file")
    )
    (tmp_path / filename).write_bytes((tmp_path / filename).read_bytes()[:-3])
    with pytest.raises(EOFError), open_token_file(str(tmp_path / filename)) as (
        _,
        tokens,
    ):
        tokens.between(0, len(tokens))


def test_query_matches_reference_tokenizer_on_sample_documents(
    spark, sample_dir, tokenizer_dir
):
    doc_ids, texts = zip(
        *sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    ids = reference_token_ids(tokenizer_dir / TOKENIZERS[0], texts, 2)
    checksums = (zlib.crc32(token_ids_to_bytes(doc_tokens)) for doc_tokens in ids)
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert_rows_equal(queries.stored_tokens(spark, sample_dir), expected)
