"""Tests for tokenization, token files and sequence packing."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from txnscore.llm import queries
from txnscore.llm.kernels.patterns import (
    best_fit,
    count_bins,
    fit_repeats,
    exact_fit_patterns,
    plan_bins,
)
from txnscore.llm.kernels.text import Texts
from txnscore.llm.kernels.tokens import CachingEncoder, Vocabulary
from txnscore.llm.packing import assemble_sequences, tokenize_into_pieces, pack
from txnscore.llm.token_files import SequenceReader, read_documents, write_token_files
from txnscore.sources.small import create_local_df

deterministic_settings = settings(database=None, deadline=None, derandomize=True)
edge_case_texts = st.lists(
    st.sampled_from([*"  \n\tab,.'s1é\xa0　\x1c\x85世\0", "<|endoftext|>", "'ll"])
).map("".join)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    return lambda text, end_id: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    )


def assert_contiguous(packed_pdf: pd.DataFrame, capacity: int) -> None:
    end_offsets = (
        packed_pdf.sort_values("offset")
        .groupby("sequence_id")
        .length.cumsum()
        .sort_index()
    )
    assert (
        packed_pdf.offset + packed_pdf.length == end_offsets
    ).all() and end_offsets.max() <= capacity
    assert set(packed_pdf.sequence_id) == set(range(packed_pdf.sequence_id.nunique()))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    path = queries.tokenizer_path().replace(queries.TOKENIZER_FILE, name)
    tokenizer = Tokenizer.from_file(path)
    encoder = CachingEncoder(Vocabulary.read(path))

    @deterministic_settings
    @given(st.lists(edge_case_texts, min_size=1))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


@pytest.mark.parametrize("end_id", [0, 70_000], ids=["16 bits", "32 bits"])
def test_token_files_round_trip_edge_case_rows(spark, tmp_path, encode, end_id):
    rows = [
        *make_edge_case_rows(3000),
        *((n, "!" + random_text(n, n)) for n in range(40, 0, -1)),
    ]
    output_dir = str(tmp_path / "a b%20")
    docs_df = with_conflicting_columns(documents(spark, rows), "ids")
    write_token_files(
        docs_df,
        output_dir,
        queries.tokenizer_path(),
        end_id,
        sequence_length=50,
        batch_sequences=3,
    )
    results = sorted(
        read_documents(spark, output_dir).collect(), key=lambda row: row.start
    )

    expected = Counter(
        (doc_id, encode(text, end_id).tobytes()) for doc_id, text in rows
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in results) == expected
    assert [row.doc_id for row in results] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in results] == [
        0,
        *np.cumsum([row.n_tokens for row in results])[:-1],
    ]

    sequences = SequenceReader(output_dir)
    allocated_before = pa.total_allocated_bytes()
    arrow_table = pa.Table.from_batches(sequences)
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and arrow_table.schema.field("input_ids").type.list_size == 50
    )
    ids, mask = (
        arrow_table[name].combine_chunks().flatten()
        for name in ("input_ids", "attention_mask")
    )
    assert ids.filter(mask).to_numpy().astype("<u4").tobytes() == b"".join(
        row.ids for row in results
    )


def test_empty_input_produces_no_tokens_and_overwrite_is_rejected(spark, tmp_path):
    args = (documents(spark, []), str(tmp_path), queries.tokenizer_path(), 0)
    write_token_files(*args)

    assert (
        read_documents(spark, str(tmp_path)).collect()
        == list(SequenceReader(str(tmp_path)))
        == []
    )
    assert (
        pack(
            tokenize_into_pieces(documents(spark, []), queries.tokenizer_path(), 2, 64),
            64,
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_edge_case_rows_are_split_minimally_and_assembled_losslessly(spark, encode):
    rows = [*make_edge_case_rows(3000), *((n, random_text(n, n)) for n in range(40))]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows), "length"),
        queries.tokenizer_path(),
        2,
        64,
    )
    packed_df = pack(pieces_df, 64)
    packed_pdf = packed_df.toPandas()

    expected = Counter()
    for doc_id, text in rows:
        ids = encode(text, 2)
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected[
                doc_id, piece, max(0, end - 64), ids[max(0, end - 64) : end].tobytes()
            ] += 1
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, bytes(row.ids))
            for row in packed_df.collect()
        )
        == expected
    )
    assert_contiguous(packed_pdf, 64)
    expected_sequences = (
        packed_pdf.sort_values("offset")
        .groupby("sequence_id")
        .ids.agg(b"".join)
        .to_dict()
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_packs_arbitrary_rows_with_large_capacity_and_skewed_lengths(spark):
    rows = [(n % 500, 700 if n % 3 else 1 + n * 37 % 3001) for n in range(900)]
    pieces_df = create_local_df(spark, rows, "doc_id long, length long")
    packed_df = pack(with_conflicting_columns(pieces_df, "offset", "sequence_id"), 3001)

    assert_columns_preserved(packed_df.collect(), rows)
    assert_contiguous(
        packed_df.select("sequence_id", "offset", "length").toPandas(), 3001
    )
    with pytest.raises(ValueError, match="length from 1 to 800"):
        pack(pieces_df, 800)


def test_stored_corpus_is_written_and_packed_losslessly(spark, tiny_dir, encode):
    texts = pd.read_parquet(f"{tiny_dir}/documents.parquet").sort_values("doc_id").text
    written_pdf = (
        queries.token_file_round_trip(spark, tiny_dir).toPandas().sort_values("start")
    )
    packed_pdf = queries.packed_pieces(spark, tiny_dir).toPandas()

    assert written_pdf.ids_crc32.tolist() == [
        zlib.crc32(encode(text, 0).tobytes()) for text in texts
    ]
    assert (
        packed_pdf.groupby("doc_id").length.sum().tolist()
        == written_pdf.n_tokens.tolist()
    )
    assert_contiguous(packed_pdf, 1024)
    assert packed_pdf.sequence_id.nunique() <= 1.01 * count_bins(
        best_fit(np.bincount(packed_pdf.length))
    )


@deterministic_settings
@given(st.lists(st.integers(0, 5000), min_size=1, max_size=30))
def test_bin_plan_assigns_every_item_and_pattern_fit_is_optimal(counts):
    histogram = np.array([0, *counts])
    plan = plan_bins(histogram)
    patterns = exact_fit_patterns(histogram)
    assert all(sum(pattern) <= len(counts) for pattern, _ in plan)
    assert (
        histogram
        == sum(
            n * np.bincount(pattern, minlength=len(histogram)) for pattern, n in plan
        )
    ).all()

    selected, repeats = fit_repeats(patterns, histogram.astype(float))
    matrix = (patterns[:, :, None] == np.arange(1, len(histogram))).sum(axis=1)
    gains = matrix @ (counts - repeats @ matrix[selected])
    assert (
        (repeats >= 0).all()
        and (gains <= 0.25 + 1e-6).all()
        and np.allclose(gains[selected], 0, atol=1e-6)
    )


def test_patterns_find_a_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([4, 3, 3] * 1000, minlength=11)
    assert count_bins(plan_bins(histogram)) == 1000 < count_bins(best_fit(histogram))
