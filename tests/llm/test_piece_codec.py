"""Compare the transducers with the sentencepiece library on the same model files."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col

from slabledger.llm.piece_codec import DEFAULT_MODEL, PieceCodec, PieceDecoder
from slabledger.llm.piece_model import PieceType, read_model
from slabledger.llm.piece_transducer import PieceTransducer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [*" \n\t▁😀\0𝔘ﬁＡ=a", "  ", "e\u0301", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def bpe_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    size = len(payload)
    length_varint = bytes([size & 127 | 128, size >> 7 & 127 | 128, size >> 14])
    return bytes([field_number << 3 | 2]) + length_varint + payload


def write_model(
    path, pieces, *, bpe=False, byte_fallback=False, rules="identity", tidy=False
):
    """Write a SentencePiece model file from an explicit vocabulary, without training."""
    vocabulary = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        *pieces,
    ]
    vocabulary += [
        (f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    path.write_bytes(
        b"".join(
            encode_protobuf_field(
                1,
                encode_protobuf_field(1, text.encode())
                + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
            )
            for text, score, piece_type in vocabulary
        )
        + encode_protobuf_field(2, bytes([0x18, 1 + bpe, 0x98, 0x02, byte_fallback]))
        + sentencepiece.SentencePieceNormalizer(
            rule_name=rules
        ).serialized_model_proto()
        + encode_protobuf_field(3, bytes([0x18, 1, 0x20, tidy, 0x28, 1]))
    )
    return path


def assert_same_as_library(model_file, texts):
    reference = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    model = read_model(model_file)
    ids = PieceTransducer(model).encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert PieceDecoder(model).decode(ids).to_pylist() == list(
        map(reference.decode, ids.to_pylist())
    )


def test_pretrained_bpe_model_matches_sentencepiece(bpe_file):
    rng = random.Random(1)
    pieces = [piece.text.replace("▁", " ") for piece in read_model(bpe_file).pieces]
    texts = [
        "".join(
            rng.choice(rng.choice([pieces, EDGE_CASE_FRAGMENTS]))
            for _ in range(rng.randrange(30))
        )
        for _ in range(3000)
    ]
    assert_same_as_library(bpe_file, [*texts, "a" * 5001, " " * 777, "=" * 1000])


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"byte_fallback": True, "rules": "nmt_nfkc", "tidy": True},
        {"bpe": True, "tidy": True},
        {"bpe": True, "byte_fallback": True},
    ],
    ids=str,
)
def test_unigram_normalization_and_arbitrary_merge_order_match_sentencepiece(
    tmp_path, options
):
    rng = random.Random(2)
    words = {
        rng.choice("▁ab") + "".join(rng.choices("abé", k=n % 4)) for n in range(90)
    }
    # Use few score levels for BPE so that merge ranks often tie. Log probabilities are exactly
    # representable in binary, so their sums have no rounding error.
    score_levels = 8 if options.get("bpe") else 4096
    words = sorted({*words, *"▁abé"})
    pieces = [
        (word, -rng.randint(1, score_levels) / 512, PieceType.NORMAL) for word in words
    ]
    model_file = write_model(tmp_path / "small.model", pieces, **options)
    fragments = [*"aaabbbé  " * 4, *EDGE_CASE_FRAGMENTS]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)]
    assert_same_as_library(model_file, texts)


def test_rejects_model_with_user_defined_pieces(tmp_path):
    model_file = write_model(
        tmp_path / "own.model", [("<mask>", 0, PieceType.USER_DEFINED)]
    )
    with pytest.raises(ValueError, match="user-defined"):
        read_model(model_file)


def test_decodes_arbitrary_and_invalid_ids(bpe_file):
    rng = random.Random(3)
    reference = sentencepiece.SentencePieceProcessor(model_file=str(bpe_file))
    sequences = [rng.choices(range(400), k=rng.randrange(1, 8)) for _ in range(2000)]
    decoder = PieceDecoder(read_model(bpe_file))
    assert decoder.decode(pa.array(sequences)).to_pylist() == reference.decode(
        sequences
    )
    edge_case_ids = pa.array(
        [None, [], [1, 2], [None], [-1], [32_000]], pa.list_(pa.int32())
    )
    assert decoder.decode(edge_case_ids).to_pylist() == [
        "",
        "",
        "",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
    ]


def test_encode_decode_round_trip_in_spark(spark, bpe_file):
    codec = PieceCodec(spark, bpe_file)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (30, "long text " * 500_000),
    ]
    encoded_df = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "ids", codec.encode("text")
    )
    decoded_rows = encoded_df.select(codec.decode(col("ids"))).collect()
    assert [text for (text,) in decoded_rows] == [text or "" for _, text in rows]
    assert (
        create_documents_df(spark, []).select(codec.encode(col("text"))).collect() == []
    )
