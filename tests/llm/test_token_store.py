"""Tests for directly addressable codes (DAC), and for the token store against `tokenizers`."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm.addressable_codes import DacReader, compute_optimal_widths, encode
from blotter.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from blotter.llm.token_store import write_tokens
from tests.builders import make_df, collect_sorted_rows, override_conf
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_edge_case_texts,
    with_conflicting_columns,
)

TOKENIZER_FILE = get_tokenizer_path(WORD_TOKENIZER)


def open_codes(data: bytes, read_sizes: list | None = None) -> DacReader:
    def read(offset, length):
        if read_sizes is not None:
            read_sizes.append(length)
        return data[offset : offset + length]

    return DacReader(read)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), max_size=1200), st.randoms()
)
def test_dac_round_trips_values_by_position_and_range(values, rng):
    reader = open_codes(encode(np.array(values, np.uint32)))
    positions = np.arange(len(values))[::-1]
    start, stop = sorted(rng.randint(0, len(values)) for _ in range(2))
    assert reader.take(positions).tolist() == values[::-1]
    assert reader.between(start, stop).tolist() == values[start:stop]


def test_dac_compresses_skewed_ids_and_point_lookup_reads_few_bytes():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 300_000), 49_000)
    data, read_sizes = encode(ids), []
    assert len(compute_optimal_widths(ids)) > 2
    assert len(data) < 0.6 * 2 * len(ids)
    max_id_position = np.flatnonzero(ids == 49_000)[-1:]
    assert open_codes(data, read_sizes).take(max_id_position).tolist() == [49_000]
    assert sum(read_sizes) < 600
    assert (open_codes(data).take(np.arange(len(ids))) == ids).all()
    with pytest.raises(IndexError):
        open_codes(data).take(np.array([len(ids)]))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_multi_file_store_matches_tokenizers_in_doc_id_order(spark, tmp_path, name):
    rows = [(3 * n - 50, text) for n, text in enumerate(generate_edge_case_texts(2000))]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    unordered_df = make_df(
        spark, DOCUMENT_SCHEMA, random.Random(0).sample(rows, len(rows))
    )
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        store = write_tokens(
            unordered_df,
            str(tmp_path / "a store"),
            get_tokenizer_path(name),
            2,
            text_bytes_per_file=3000,
        )
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, sequences)
    ]
    assert store.manifest().count() > 16
    assert collect_sorted_rows(store.documents()) == expected

    all_tokens = [token for ids in sequences for token in ids]
    positions = [
        -1,
        *range(0, len(all_tokens), 97),
        len(all_tokens) - 1,
        len(all_tokens),
        None,
    ]
    result_df = store.tokens_at(
        make_df(spark, "position bigint", [(pos,) for pos in positions])
    )
    assert dict(result_df.collect()) == {
        pos: all_tokens[pos] for pos in positions[1:-2]
    }


def test_keeps_duplicate_doc_ids_and_drops_null_doc_ids(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (None, "lost"), (0, None)]
    df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "id", "tie", "start"
    )
    store = write_tokens(df, str(tmp_path), TOKENIZER_FILE, 2)
    actual = collect_sorted_rows(store.documents(packed=True))
    assert [row[:3] for row in actual] == [(0, 0, 1), (1, 1, 2), (1, 3, 2)]
    assert actual[0][3] == b"\x02\x00\x00\x00"


def test_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    store = write_tokens(documents(spark, ["a"]), str(tmp_path), TOKENIZER_FILE, 2)
    (token_file,) = (tmp_path / "tokens").iterdir()
    token_file.with_stem("lost-attempt").write_bytes(token_file.read_bytes())
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, ["b", "c"]), str(tmp_path), TOKENIZER_FILE, 2)
    assert store.documents().count() == 1


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert (
        write_tokens(documents(spark, []), str(tmp_path), TOKENIZER_FILE, 2)
        .documents()
        .count()
        == 0
    )
