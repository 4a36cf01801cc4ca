"""SentencePiece encoding and decoding as column functions. Neither needs a shuffle."""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from slabledger.llm import blocks
from slabledger.llm.piece_model import PieceType, PieceModel, read_model
from slabledger.llm.piece_transducer import SPACE_SYMBOL, PieceTransducer

DEFAULT_MODEL = "piece_bpe_32k.model"

_SURROGATE_ESCAPE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceDecoder:
    """Transducer from piece ids to text, with two states: before and after a text's first piece."""

    def __init__(self, model: PieceModel):
        surfaces, initial_surfaces = [], []
        strip_leading_space = model.add_dummy_prefix or model.remove_extra_spaces
        for text, _, kind in model.pieces:
            if kind == PieceType.NORMAL:
                surfaces.append(text.replace(SPACE_SYMBOL, " ").encode())
            elif kind == PieceType.BYTE:
                surfaces.append(bytes.fromhex(text[3:5]))
            else:
                surfaces.append(
                    model.unknown_surface.encode() if kind == PieceType.UNKNOWN else b""
                )
            initial_surfaces.append(
                surfaces[-1].removeprefix(
                    b" " * (strip_leading_space and kind == PieceType.NORMAL)
                )
            )
        kinds = [piece.kind for piece in model.pieces]
        self._unknown = kinds.index(PieceType.UNKNOWN)
        self._begins_text = np.array(kinds) != PieceType.CONTROL
        if model.remove_extra_spaces:
            self._begins_text &= np.array(list(map(bool, initial_surfaces)))
        self._surfaces = pa.array([*surfaces, *initial_surfaces], pa.binary())

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each sequence of piece ids to text."""
        offsets = blocks.lengths_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
        ids = sequences.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._begins_text)), ids, self._unknown)
        candidate_ends = np.append(np.flatnonzero(self._begins_text[ids]) + 1, len(ids))
        prefix_ends = np.minimum(
            candidate_ends[np.searchsorted(candidate_ends[:-1], offsets[:-1], "right")],
            offsets[1:],
        )
        ids[blocks.concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])] += len(
            self._begins_text
        )
        surfaces = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._surfaces.take(ids)
        )
        joined = pc.binary_join(surfaces, b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                raw.decode(errors="surrogateescape") for raw in joined.to_pylist()
            )
            return pa.array(
                [_SURROGATE_ESCAPE_PATTERN.sub("�", text) for text in escaped],
                pa.string(),
            )


class PieceCodec:
    """A SentencePiece model, compiled once and broadcast. Its size is bounded by the vocabulary.

    `model_file` defaults to `DEFAULT_MODEL` in the directory set by the TOKENIZER_DIR variable.
    """

    def __init__(self, spark: SparkSession, model_file: str | Path | None = None):
        model = read_model(
            model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        blocks.add_package_to_worker_path(spark)
        self._encoder = spark.sparkContext.broadcast(PieceTransducer(model))
        self._decoder = spark.sparkContext.broadcast(PieceDecoder(model))

    def encode(self, text: Column) -> Column:
        """Encode the full text to piece ids, without control pieces. Null and '' encode to []."""
        encoder = self._encoder

        @arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for rows in blocks.split_block_ranges(pc.binary_length(texts)):
                    yield encoder.value.encode(texts[rows])
                    blocks.release_memory()

        return encode_pieces(text)

    def encode_checked(self, text: Column) -> Column:
        """Return a struct of the piece `ids` and whether they decode to the text (`round_trip`).

        This uses one Python worker per task, whereas chaining `encode` and `decode` uses two.
        """
        encoder, decoder = self._encoder, self._decoder

        @arrow_udf("ids array<int>, round_trip boolean")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for rows in blocks.split_block_ranges(pc.binary_length(texts)):
                    ids = encoder.value.encode(texts[rows])
                    round_trip = pc.equal(
                        decoder.value.decode(ids), texts[rows].fill_null("")
                    )
                    yield pa.StructArray.from_arrays(
                        [ids, round_trip], ["ids", "round_trip"]
                    )

        return encode_and_decode(text)

    def decode(self, ids: Column) -> Column:
        """Decode piece ids to normalised text. Null decodes to ''.

        Control pieces produce no output, null or out-of-range ids map to the unknown piece, and
        each invalid UTF-8 byte becomes U+FFFD. U+2581 decodes to a space.
        """
        decoder = self._decoder

        @arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for sequences in batches:
                sizes = pc.multiply(pc.list_value_length(sequences).cast(pa.int64()), 4)
                for rows in blocks.split_block_ranges(sizes):
                    yield decoder.value.decode(sequences[rows])

        return decode_pieces(ids)
