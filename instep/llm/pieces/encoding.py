"""Encode and decode columns without a shuffle, sending only the input column to the Python workers.

Text is normalised here to track its alignment with the original. The sentencepiece library only tokenizes the
normalised text, and the piece boundaries are mapped back to the original through that alignment.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor

from instep.llm.batches import iter_chunks
from instep.llm.pieces.model import NormaliserSettings, disable_normaliser
from instep.llm.pieces.normaliser import Normaliser
from instep.llm.text import to_valid_utf8


def encode_documents(
    docs: DataFrame, model: bytes, round_trip: bool = False
) -> DataFrame:
    """Add an ``encoding`` struct column with the token ``ids`` of the full text and their byte ``offsets``.

    The ids match the sentencepiece library's, without BOS or EOS. Piece ``i`` spans the UTF-8 bytes from
    ``offsets[i]`` up to ``offsets[i + 1]``. If one character produces several pieces, the last spans its bytes and
    the others have empty spans. With ``round_trip``, the struct also includes the ``decoded`` text.

    Null or empty text produces no ids. Invalid UTF-8 is replaced with U+FFFD before encoding. All rows and other
    columns are preserved, including duplicates and nulls, but an existing ``encoding`` column is replaced.
    """
    settings = NormaliserSettings.of(model)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = AlignedEncoder(model, settings)
        decoder = SentencePieceProcessor(model_proto=model)
        for chunk in iter_chunks(batches):
            ids, offsets = zip(*map(encoder, chunk.to_pylist()), strict=True)
            fields = {
                "ids": _to_int_list_array(ids),
                "offsets": _to_int_list_array(offsets),
            }
            if round_trip:
                fields["decoded"] = _decode_id_lists(decoder, fields["ids"])
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "ids array<int>, offsets array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return docs.withColumn("encoding", arrow_udf(encode, schema)(to_valid_utf8("text")))


def decode_documents(
    encoded: DataFrame, model: bytes, ids: Column | str = "encoding.ids"
) -> DataFrame:
    """Add or replace the ``decoded`` column. Null or empty ids give an empty string; unknown ids raise an error."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model)
        for chunk in iter_chunks(batches):
            yield _decode_id_lists(decoder, chunk)

    return encoded.withColumn(
        "decoded", arrow_udf(decode, "string")(array_compact(ids))
    )


def count_pieces(text: Column | str, model: bytes) -> Column:
    """Return the number of tokens in the full text, or 0 for null text."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for chunk in iter_chunks(batches):
            yield pa.array(
                [len(processor.encode(text)) for text in chunk.to_pylist()], pa.int64()
            )

    return arrow_udf(count, "long")(to_valid_utf8(text))


class AlignedEncoder:
    """Encodes UTF-8 bytes into token ids and the byte offsets of the token boundaries."""

    def __init__(self, model: bytes, settings: NormaliserSettings):
        self._normalise = Normaliser(settings)
        self._cutter = processor = SentencePieceProcessor(
            model_proto=disable_normaliser(model)
        )
        ids = range(processor.vocab_size())
        self._widths = np.array(
            [
                1 if processor.is_byte(i) else len(processor.id_to_piece(i).encode())
                for i in ids
            ]
        )

    def __call__(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        normalised = self._normalise(source)
        text = normalised.data.tobytes()
        ids = np.array(self._cutter.encode(text), np.int32)
        byte_lengths = self._widths[ids]
        if self._cutter.unk_id() in ids:
            # Without byte fallback, the unknown token can span any number of characters.
            byte_lengths = [
                len(piece.encode())
                for piece in self._cutter.encode_as_pieces(text.decode())
            ]
        return ids, normalised.origins[np.append(0, np.cumsum(byte_lengths))]


def _to_int_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays)
    )


def _decode_id_lists(decoder: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    texts = [
        (
            decoder.decode(ids.values.to_numpy().tolist())
            if ids.is_valid and len(ids)
            else ""
        )
        for ids in id_lists
    ]
    return pa.array(texts, pa.string())
