"""SentencePiece encoding and decoding, with byte offsets that map each piece back to the original text."""

from instep.llm.pieces.encoding import count_pieces, decode_documents, encode_documents
from instep.llm.pieces.model import read_model

__all__ = ["count_pieces", "decode_documents", "encode_documents", "read_model"]
