"""Compare prefix-table encoding, and decoding, with the SentencePiece library."""

import hashlib
import struct
from itertools import batched, product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from matinee.llm import jobs, prefix_table, sentence_pieces
from matinee.llm.corpus import read_table
from matinee.llm.piece_models import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from matinee.llm.prefix_table import NO_MATCH, PieceAutomaton
from matinee.llm.sentence_pieces import PieceCodec
from matinee.llm.token_lists import from_lists, to_lists
from matinee.llm.vocabularies import vocabulary_path
from matinee.runtime.arrays import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose

FRAGMENTS = [
    *"strvlemd \r\n\t;)7é́Σ物🎬𓀀▁\x00�",
    "the",
    "ing",
    "tion",
    "  ",
    " " * 15,
    "====",
    "<s>",
    "</s>",
    "<0x41>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)
TOKEN_IDS = st.sampled_from(
    [0, 1, 2, 3, 35, 229, 153, 132, 198, 172, 259, 264, 28705]
) | st.integers(0, 31999)


@pytest.fixture(scope="module")
def model_path():
    return vocabulary_path(jobs.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def both(model_path):
    return load_codec_and_reference(Path(model_path).read_bytes())


def load_codec_and_reference(model_proto: bytes):
    return PieceCodec(PieceModel.parse(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


def assert_round_trip(tokenizers, texts):
    codec, reference = tokenizers
    ids = codec.encode(pa.array(texts), add_end=True)
    expected = [reference.encode(text, add_eos=True) for text in texts]
    assert to_lists(ids).to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode(expected)


def make_synthetic_model(
    scores: dict[str, float],
    adds_space: bool = True,
    model_kind: int = 2,
    n_byte_pieces: int = 256,
    remove_extra_whitespaces: bool = False,
) -> bytes:
    """Return a serialized SentencePiece model with a synthetic vocabulary."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 0x80
            else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
        )

    def encode_int_field(field: int, value: int) -> bytes:
        return encode_varint(field << 3) + encode_varint(value)

    def encode_bytes_field(field: int, payload: bytes) -> bytes:
        return encode_varint(field << 3 | 2) + encode_varint(len(payload)) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_bytes_field(
            1,
            encode_bytes_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + encode_int_field(3, piece_type),
        )

    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("</s>", 0, CONTROL),
        *[(f"<0x{byte:02X}>", 0, BYTE) for byte in range(n_byte_pieces)],
    ]
    pieces += [(text, score, NORMAL) for text, score in scores.items()]
    specs = encode_bytes_field(
        2, encode_int_field(3, model_kind) + encode_int_field(35, n_byte_pieces > 0)
    )
    specs += encode_bytes_field(
        3,
        encode_int_field(3, adds_space) + encode_int_field(4, remove_extra_whitespaces),
    )
    return b"".join(encode_piece(*piece) for piece in pieces) + specs


@settings(max_examples=300)
@given(TEXTS)
def test_encode_matches_reference(both, texts):
    assert_round_trip(both, texts)


@settings(max_examples=300)
@given(st.lists(st.lists(TOKEN_IDS, max_size=12), min_size=1, max_size=5))
def test_decode_matches_reference(both, id_lists):
    codec, reference = both
    decoded = codec.decode(from_lists(pa.array(id_lists, pa.list_(pa.int32()))))
    assert decoded.to_pylist() == [
        reference.decode(ids) if ids else "" for ids in id_lists
    ]


@given(
    st.lists(
        st.binary(max_size=12) | st.just(b"\xe2\x96") | st.just(b"\x81a"),
        min_size=1,
        max_size=5,
    )
)
def test_invalid_utf8_replacement_matches_reference(both, texts):
    assert_round_trip(both, texts)


def test_unicode_characters_and_repeated_spaces_match_reference(both):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_round_trip(
        both,
        [
            "".join(f"{char}a {char}{char}" for char in batch)
            for batch in batched(characters, 64)
        ],
    )
    assert_round_trip(
        both,
        [
            (" " * n).join(affixes)
            for n in range(140)
            for affixes in product(["", "the"], repeat=2)
        ],
    )


def test_long_texts_without_word_boundaries_match_reference(both):
    unspaced = prose(Random(0), 3000).replace(" ", "")
    assert_round_trip(
        both, ["b" + "a" * 9001, "ab" * 3000, "=" * 5003, " " * 4001, unspaced]
    )


@pytest.mark.parametrize("longest", [0, 1000], ids=["one by one", "lockstep"])
@pytest.mark.parametrize("seed", range(12))
def test_handles_tied_unordered_and_unreachable_merges(monkeypatch, seed, longest):
    monkeypatch.setattr(prefix_table, "LONGEST_IN_LOCKSTEP", longest)
    monkeypatch.setattr(prefix_table, "VERDICT_BITS", 4)
    rng = Random(seed)
    pieces = [
        *"abé▁",
        *["".join(rng.choices("abé▁", k=rng.randint(2, 5))) for _ in range(80)],
    ]
    tokenizers = load_codec_and_reference(
        make_synthetic_model(
            {text: -rng.randint(1, 6) for text in pieces}, adds_space=seed % 2
        )
    )
    assert_round_trip(
        tokenizers,
        ["".join(rng.choices("aaabbéé  z", k=rng.randint(0, 60))) for _ in range(200)],
    )


@pytest.mark.parametrize(
    ("maps", "squeezes", "has_bytes", "adds_space"),
    list(product([False, True], repeat=4)),
)
def test_normalization_and_byte_fallback_options_match_reference(
    maps, squeezes, has_bytes, adds_space
):
    rng = Random(1)
    pieces = [
        *"afié▁",
        *["".join(rng.choices("afié▁", k=rng.randint(2, 4))) for _ in range(80)],
    ]
    model_proto = make_synthetic_model(
        {text: -rng.randint(1, 6) for text in pieces},
        adds_space,
        2,
        256 * has_bytes,
        squeezes,
    )
    # Concatenated protobuf messages are merged when parsed, with later values taking precedence.
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_model_proto()
    codec, reference = tokenizers = load_codec_and_reference(
        normalizer_proto * maps + model_proto
    )

    fragments = [*"aafiéA   \t\nz物ﬁａ▁\u200b\xa0", "e\u0301"]
    assert_round_trip(
        tokenizers,
        ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(300)],
    )
    assert_round_trip(tokenizers, [b"a\xff\xe2\x96 i", b"", b"\x81"])
    assert_round_trip(tokenizers, [""])
    weighted_ids = [0, 1, reference.piece_to_id("▁")] * 100 + list(
        range(len(reference))
    )
    id_lists = [rng.choices(weighted_ids, k=rng.randint(1, 5)) for _ in range(300)]
    assert codec.decode(from_lists(pa.array(id_lists))).to_pylist() == reference.decode(
        id_lists
    )


def test_automaton_finds_all_pieces_ending_at_each_byte():
    pieces = [b"a", b"ab", b"bab", b"abab", b"bb", b"babb", b"c"]
    automaton = PieceAutomaton(
        {piece: piece_id for piece_id, piece in enumerate(pieces)}, len(pieces)
    )
    state = 0
    text = bytes(Random(0).choices(b"aabbbcd", k=500))
    for end, byte in enumerate(text, 1):
        state = automaton.moves[state, byte]
        matches, piece_id = [], automaton.longest[state]
        while piece_id != NO_MATCH:
            matches, piece_id = [*matches, pieces[piece_id]], automaton.shorter[
                piece_id
            ]
        assert matches == sorted(
            filter(text[:end].endswith, pieces), key=len, reverse=True
        )


def test_job_matches_reference_on_documents_and_edge_case_texts(
    spark, small_dir, tmp_path, both
):
    texts = [
        *EDGE_CASE_TEXTS,
        *[row.text for row in read_table(spark, small_dir, "documents").collect()],
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.piece_round_trip(spark, tmp_path)
    reference = both[1]

    def compute_sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(result_df.collect()) == [
        (
            doc_id,
            len(ids),
            compute_sha256(" ".join(map(str, ids))),
            compute_sha256(reference.decode(ids)),
        )
        for doc_id, ids in enumerate(
            reference.encode([text or "" for text in texts], add_eos=True)
        )
    ]


def test_adds_bos_and_eos_ids_even_for_null_text(spark, model_path):
    encoded_df = sentence_pieces.encode(
        documents(spark, [None, "a"]), model_path, add_begin=True, add_end=True
    )
    assert sorted(encoded_df.collect()) == [(0, [1, 2]), (1, [1, 264, 2])]


def test_rejects_unknown_ids_and_unsupported_models(spark, model_path):
    assert sentence_pieces.decode(
        create_small_dataframe(spark, [(None,)], "ids array<int>"), model_path
    ).collect() == [("",)]
    with pytest.raises(Exception, match="not in the vocabulary"):
        sentence_pieces.decode(
            create_small_dataframe(spark, [([1, 32000],)], "ids array<int>"), model_path
        ).collect()
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.parse(make_synthetic_model({"a": 0}, model_kind=1))
    with pytest.raises(ValueError, match="no begin piece"):
        PieceCodec(PieceModel.parse(make_synthetic_model({"a": 0}))).encode(
            pa.array(["a"]), add_begin=True
        )
