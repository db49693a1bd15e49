"""A common interface for pretrained tokenizers.

Tokenizer files are read on the driver and shipped with the job, so executors do not need a local copy.
"""

import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

# Byte-level vocabularies represent each of these bytes as the Latin-1 character with the same value.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_BYTE_PIECE_PATTERN = re.compile("<0x([0-9A-F]{2})>")


class Encoder(NamedTuple):
    """``encode`` returns the token ids of each text with a space prepended; ``tokens`` maps ids to bytes."""

    encode: Callable[[Sequence[str]], list[list[int]]]
    tokens: list[bytes]


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a byte-level BPE ``.json`` file or a SentencePiece ``.model`` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(
        cls, name: str | os.PathLike, folder: str | os.PathLike | None = None
    ) -> "TokenizerFile":
        """Read a tokenizer file, resolving a relative ``name`` against ``folder`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(
            os.environ.get("TOKENIZER_DIR", "") if folder is None else folder, name
        )
        if path.suffix not in _ENCODER_LOADERS:
            raise ValueError(
                f"a tokenizer file must end in {' or '.join(_ENCODER_LOADERS)}, got {name}"
            )
        return cls(path.suffix, path.read_bytes())

    def open(self) -> Encoder:
        """Load a single-threaded encoder that adds no special tokens and treats any in the input as plain text."""
        return _ENCODER_LOADERS[self.suffix](self.content)


def _load_byte_level_encoder(content: bytes) -> Encoder:
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    # Non-printable bytes are mapped to consecutive code points starting at 256.
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 256)
    )
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))

    def encode(texts: Sequence[str]) -> list[list[int]]:
        prefixed_texts = [f" {text}" for text in texts]
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                prefixed_texts, add_special_tokens=False
            )
        ]

    return Encoder(
        encode,
        [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ],
    )


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)

    def piece_to_bytes(piece: str) -> bytes:
        byte_match = _BYTE_PIECE_PATTERN.fullmatch(piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    tokens = [piece_to_bytes(processor.id_to_piece(i)) for i in range(len(processor))]
    return Encoder(lambda texts: processor.encode(list(texts), num_threads=1), tokens)


_ENCODER_LOADERS = {
    ".json": _load_byte_level_encoder,
    ".model": _load_sentencepiece_encoder,
}
