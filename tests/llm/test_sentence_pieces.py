"""Tests for the shortest-path transducer and the decoder against the `sentencepiece` library."""

from __future__ import annotations

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from blotter.llm.piece_model import BPE, UNIGRAM, read_piece_model
from blotter.llm.piece_transducer import PieceTransducer
from blotter.llm.queries import PIECE_MODEL, get_tokenizer_path
from blotter.llm.sentence_pieces import PieceDecoder, decode_pieces, encode_pieces
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    generate_edge_case_texts,
    with_conflicting_columns,
)

MODEL_FILE = get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_FILE)


@pytest.fixture(scope="module")
def transducer():
    return PieceTransducer(read_piece_model(MODEL_FILE))


def write_synthetic_model(
    path,
    scores: dict[str, float],
    kind: int,
    byte_fallback: bool = True,
    normaliser: bytes = b"",
    user_defined: tuple[str, ...] = (),
) -> str:
    """Write a model with the given pieces. Without a `normaliser`, it only removes extra spaces."""

    def serialise_field(tag: int, content: bytes) -> bytes:
        return bytes([tag, len(content)]) + content

    def serialise_piece(text: str, score: float, piece_type: int) -> bytes:
        return serialise_field(
            10,
            serialise_field(10, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )

    pieces = [serialise_piece("<unk>", 0, 2)]
    pieces += [
        serialise_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256) if byte_fallback
    ]
    pieces += [serialise_piece(text, score, 1) for text, score in scores.items()]
    pieces += [serialise_piece(text, 0, 4) for text in user_defined]
    trainer_spec = serialise_field(18, bytes([24, kind, 152, 2, byte_fallback]))
    path.write_bytes(b"".join([*pieces, trainer_spec, normaliser]))
    return str(path)


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, library):
    texts = [*generate_edge_case_texts(3000), *(" " * n + "x" for n in range(70))]
    encoded_df = encode_pieces(documents(spark, texts), MODEL_FILE, verify=True)
    actual = collect_sorted_rows(decode_pieces(encoded_df, MODEL_FILE).drop("text"))
    for (_, ids, n_tokens, round_trip, decoded), text in zip(
        actual, texts, strict=True
    ):
        assert (ids, n_tokens) == (library.encode(text or ""), len(ids))
        assert decoded == (text or "").replace("▁", " ")
        assert round_trip == (decoded == (text or ""))


@settings(deadline=None, max_examples=60)
@given(texts=st.lists(st.text() | st.text("thein ▁\n="), min_size=1))
def test_encoding_arbitrary_texts_matches_sentencepiece(transducer, library, texts):
    assert transducer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_random_vocabulary_with_multiword_pieces_matches_sentencepiece(tmp_path, kind):
    rng = random.Random(kind)
    pieces = sorted(
        {*"abc▁", *("".join(rng.choices("abc▁", k=n % 4 + 2)) for n in range(120))}
    )
    scores = {piece: -rng.randrange(1, 1 << 14) / 1024 for piece in pieces}
    model_file = write_synthetic_model(tmp_path / "model", scores, kind)
    texts = [
        "".join(rng.choices("aaabbbccc  é", k=rng.randrange(40))) for _ in range(2000)
    ]
    actual = PieceTransducer(read_piece_model(model_file)).encode(pa.array(texts))
    assert actual.to_pylist() == SentencePieceProcessor(model_file=model_file).encode(
        texts
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(3)
    candidate_ids = [0, 1, 2, 35, 198, 172, 229, 133, 259, 272, 28705, 31999]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(1, 6)) for _ in range(1500)]
    rows = list(enumerate([*sequences, None, [], [None], [-1, 32000]]))
    decoded_df = decode_pieces(
        make_df(spark, "n int, ids array<int>", rows), MODEL_FILE
    )
    actual = collect_sorted_rows(decoded_df, "n", "decoded")
    assert [text for _, text in actual] == [
        *map(library.decode, sequences),
        "",
        "",
        " ⁇ ",
        " ⁇  ⁇ ",
    ]


def test_preserves_rows_and_overwrites_only_conflicting_columns(spark, library):
    df = with_conflicting_columns(documents(spark, ["the"]), "ids")
    expected = [(0, "the", library.encode("the"), "extra", 1)] * 2
    assert collect_sorted_rows(encode_pieces(df.union(df), MODEL_FILE)) == expected
    assert (
        decode_pieces(encode_pieces(df.limit(0), MODEL_FILE), MODEL_FILE).count() == 0
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize("pieces", ["a b ab ▁ ▁a", "a b ab"])
def test_merges_consecutive_unknown_characters_without_byte_fallback(
    tmp_path, kind, pieces
):
    rng = random.Random(kind)
    scores = {piece: -1 - n / 8 for n, piece in enumerate(pieces.split())}
    model_file = write_synthetic_model(
        tmp_path / "model", scores, kind, byte_fallback=False
    )
    texts = ["".join(rng.choices("aab é😀", k=rng.randrange(12))) for _ in range(1000)]
    actual = PieceTransducer(read_piece_model(model_file)).encode(pa.array(texts))
    assert actual.to_pylist() == SentencePieceProcessor(model_file=model_file).encode(
        texts
    )


@pytest.mark.parametrize("squeezes", [True, False])
@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc_cf"])
def test_normalisation_matches_sentencepiece(tmp_path, rules, squeezes):
    normaliser = SentencePieceNormalizer(
        rule_name=rules,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=squeezes,
    ).serialized_model_proto()
    scores = {"▁": -1, "f": -2, "i": -3, "fi": -4, "é": -5}
    model_file = write_synthetic_model(
        tmp_path / "model", scores, UNIGRAM, normaliser=normaliser
    )
    # Ligatures, width variants, combining marks, Hangul jamo, Unicode spaces and control characters.
    alphabet = (
        "aeE ﬁＡ㍿ｶﾞ¨ﷺ\u0301\u0302\u0323\u0344\u1100\u1161\u11a8\u200b\xa0\t\x00\x01"
    )
    rng = random.Random(2)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    texts += [
        *filter(None, generate_edge_case_texts()),
        "".join(map(chr, range(0xD800))),
    ]
    transducer = PieceTransducer(read_piece_model(model_file))
    processor = SentencePieceProcessor(model_file=model_file)
    for batch in texts, [""], ["\x01"], ["plain"]:
        assert transducer.encode(pa.array(batch)).to_pylist() == processor.encode(batch)


@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc_cf"])
@pytest.mark.parametrize(
    ("kind", "user_defined"),
    [
        (UNIGRAM, ("<A>", "<A>é", "ﬁ", "c", "▁<")),
        (BPE, ("<A>", "<A>é", "ﬁ", "c", "▁<", "▁▁", "▁▁▁", "aba", "bab")),
        (BPE, ("b▁a", "><")),
    ],
)
def test_encoding_user_defined_pieces_matches_sentencepiece(
    tmp_path, kind, user_defined, rules
):
    normaliser = SentencePieceNormalizer(
        rule_name=rules, add_dummy_prefix=True, escape_whitespaces=True
    ).serialized_model_proto()
    rng = random.Random(kind)
    pieces = [*"abc▁", "▁a", "▁b", "aa", "ab", "ba", "bc", "▁ab", "abb", "abc"]
    scores = {
        p: -rng.randrange(1, 1 << 14) / 1024 for p in pieces if p not in user_defined
    }
    model_file = write_synthetic_model(
        tmp_path / "model", scores, kind, True, normaliser, user_defined
    )
    fragments = [*"aaabbbc   <A>éﬁ", "<A>", "<A>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(3000)]
    actual = PieceTransducer(read_piece_model(model_file)).encode(pa.array(texts))
    assert actual.to_pylist() == SentencePieceProcessor(model_file=model_file).encode(
        texts
    )


@pytest.mark.parametrize("squeezes", [True, False])
@pytest.mark.parametrize("adds_prefix", [True, False])
def test_decoding_leading_spaces_matches_sentencepiece(tmp_path, adds_prefix, squeezes):
    normaliser = SentencePieceNormalizer(
        rule_name="identity",
        add_dummy_prefix=adds_prefix,
        escape_whitespaces=True,
        remove_extra_whitespaces=squeezes,
    ).serialized_model_proto()
    scores = {"▁": -1, "a": -2, "▁a": -3, "▁▁": -4}
    model_file = write_synthetic_model(
        tmp_path / "model", scores, UNIGRAM, False, normaliser, ("<A>",)
    )
    sequences = [
        list(ids) for length in range(5) for ids in product(range(6), repeat=length)
    ]
    actual = PieceDecoder(read_piece_model(model_file)).decode(pa.array(sequences))
    assert actual.to_pylist() == list(
        map(SentencePieceProcessor(model_file=model_file).decode, sequences)
    )


def test_rejects_word_level_model(tmp_path):
    with pytest.raises(ValueError, match="word or character pieces"):
        read_piece_model(write_synthetic_model(tmp_path / "model", {"a": -1}, kind=3))
