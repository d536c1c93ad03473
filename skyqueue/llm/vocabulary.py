"""Vocabulary loading for pretrained SentencePiece models."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import sentencepiece

from skyqueue.errors import ConfigurationError

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_START = "▁"


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A model's bytes and parsed vocabulary. It is serialised with each task, so executors do not need the file.

    ``pieces`` maps each non-special piece, with the word-start marker replaced by a space, to its id and score.
    ``byte_ids`` are the ids of the 256 byte pieces, or empty if the model has no byte fallback.
    """

    model: bytes
    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a local model file, defaulting to the 32,000-piece model in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            "Pass the path of a SentencePiece model, or set TOKENIZER_DIR"
        )
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    pieces = {
        processor.id_to_piece(piece_id).replace(WORD_START, " "): (
            piece_id,
            processor.get_score(piece_id),
        )
        for piece_id in range(processor.vocab_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    byte_ids = tuple(processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
    return Vocabulary(
        model, pieces, byte_ids if all(map(processor.is_byte, byte_ids)) else ()
    )
