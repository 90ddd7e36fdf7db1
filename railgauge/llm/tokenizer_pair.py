"""Encode the same bytes with a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

import json
import os
import re
import string
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from railgauge.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    pack_binary,
    unpack_binary,
)
from railgauge.llm.texts import Texts

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

_CACHE_BYTES = 96 * 2**20
_CACHE_ENTRY_BYTES = 110
# UTF-8 lead bytes of the non-ASCII characters that are or represent whitespace, keyed by encoded length.
_WHITESPACE_LEAD_BYTES = {2: b"\xc2", 3: b"\xe1\xe2\xe3\xef"}
_WORD_END = re.compile(
    rb"(?s)(?<![%b])(?<![%b].)[^\0- ] "
    % (_WHITESPACE_LEAD_BYTES[2], _WHITESPACE_LEAD_BYTES[3])
)
# Bytes that may be split from the preceding word. Excludes the apostrophe: a split could make it start a contraction.
_PUNCTUATION_BYTES = (string.punctuation.replace("'", "") + "\n").encode()


class Tokens(NamedTuple):
    """Token ``ids`` for a block of texts, with per-text ``offsets``."""

    offsets: np.ndarray
    ids: np.ndarray


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    """Decode each token to raw bytes. Printable bytes are stored as is, and the rest as code points from 256 up."""
    non_printable_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    codepoint_to_byte = dict(enumerate(non_printable_bytes, 256))
    tokens = map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
    return [
        (token or "").translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _decode_sentencepiece_vocab(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(len(model)))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )
        for piece_id, piece in pieces
    ]


def _build_punctuation_split_table(
    spellings: tuple[list[bytes], list[bytes]],
) -> np.ndarray:
    """Build a byte-pair lookup table: true where the second byte is punctuation that no token merges with the first."""
    can_split = np.zeros((256, 256), bool)
    can_split[ord(" ") + 1 :, list(_PUNCTUATION_BYTES)] = True
    token_bytes = np.frombuffer(b" ".join(chain(*spellings)), np.uint8)
    can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split


@dataclass(frozen=True)
class TokenizerPair:
    """Both serialized tokenizers and the bytes of each token id. Broadcast to executors, so they need no files.

    ``keeps_to_words`` is true if no token spans a word and the following space. ``loose_marks`` flags the byte pairs
    where trailing punctuation can be split off, so that a word has the same cache key whatever punctuation follows.
    """

    byte_level: str
    pieces: bytes
    spellings: tuple[pa.BinaryArray, pa.BinaryArray]
    keeps_to_words: bool
    loose_marks: np.ndarray

    @classmethod
    def load(
        cls, byte_level_path: str | None = None, sentencepiece_path: str | None = None
    ) -> "TokenizerPair":
        """Load both tokenizer files, by default from ``$TOKENIZER_DIR``."""
        tokenizer_json = Path(
            byte_level_path or Path(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE)
        ).read_text("utf-8")
        model_proto = Path(
            sentencepiece_path or Path(os.environ["TOKENIZER_DIR"], PIECE_FILE)
        ).read_bytes()
        pre_tokenizer = json.loads(tokenizer_json).get("pre_tokenizer") or {}
        if pre_tokenizer.get("type") != "ByteLevel":
            raise ValueError("The first tokenizer must be a byte-level one")
        model = SentencePieceProcessor(model_proto=model_proto)
        spellings = _decode_byte_level_vocab(
            Tokenizer.from_str(tokenizer_json)
        ), _decode_sentencepiece_vocab(model)
        respects_word_boundaries = not any(map(_WORD_END.search, chain(*spellings)))
        # B prepends a space to every input, so a word without a leading space is encoded with a newline prefix.
        can_encode_without_space = (
            not pre_tokenizer.get("add_prefix_space")
            and [spellings[1][piece_id] for piece_id in model.encode("\n")]
            == [b" ", b"\n"]
            and not any(b"\n" in piece for piece in spellings[1] if len(piece) > 1)
        )
        vocab_arrays = tuple(pa.array(vocab, pa.binary()) for vocab in spellings)
        return cls(
            tokenizer_json,
            model_proto,
            vocab_arrays,
            respects_word_boundaries,
            _build_punctuation_split_table(spellings) & can_encode_without_space,
        )

    @cached_property
    def encoder(self) -> "Encoder":
        """The per-process encoder. Tasks on the same Python worker reuse its word cache."""
        # A copy avoids a reference cycle, so the cache is freed together with the broadcast.
        return Encoder(replace(self))

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(max(map(len, self.spellings)) - 1)


def _find_word_starts(
    data: np.ndarray, offsets: np.ndarray, split_table: np.ndarray
) -> np.ndarray:
    """Return the positions of spaces and splittable punctuation that follow non-whitespace and do not end a text."""
    can_split = split_table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_start = np.append(
        False, (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) | can_split
    )
    is_start[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(is_start)
    for length, lead_bytes in _WHITESPACE_LEAD_BYTES.items():
        starts = starts[
            ~np.isin(data.take(starts - length, mode="clip"), list(lead_bytes))
        ]
    return starts


class Encoder:
    """Encodes blocks of texts with both tokenizers. Each distinct word is tokenized once and cached until evicted."""

    def __init__(self, pair: TokenizerPair):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.pair = pair
        self.byte_level = Tokenizer.from_str(pair.byte_level)
        self.byte_level.encode_special_tokens = True
        self.byte_level.no_truncation()
        self.byte_level.no_padding()
        self.pieces = SentencePieceProcessor(model_proto=pair.pieces)
        self._forget()

    def _forget(self) -> None:
        """Reset the cache, which maps each word to its index in both tokenizers' packed id arrays."""
        self.places: dict[bytes, int] = {}
        self.known = [pa.array([], pa.binary())] * 2
        self.cached_bytes = 0

    def _piece_ids(self, words: list[str]) -> list[list[int]]:
        encoded = self.pieces.encode(
            [word[1:] if word[0] == " " else f"\n{word}" for word in words],
            num_threads=1,
        )
        return [ids if word[0] == " " else ids[2:] for word, ids in zip(words, encoded)]

    def _learn(self, words: list[bytes]) -> None:
        """Tokenize new words and cache their packed ids, left empty if either tokenizer fails to round-trip the word."""
        strings = list(map(bytes.decode, words))
        expected = pa.array(words, pa.binary())
        encodings = self.byte_level.encode_batch_fast(strings, add_special_tokens=False)
        ids_by_tokenizer = [encoding.ids for encoding in encodings], self._piece_ids(
            strings
        )
        packed, is_lossless = [], True
        for id_lists, vocab in zip(ids_by_tokenizer, self.pair.spellings):
            offsets = lengths_to_offsets(list(map(len, id_lists)))
            ids = np.fromiter(chain(*id_lists), self.pair.id_type)
            byte_offsets, decoded = unpack_binary(vocab.take(ids), np.uint8)
            is_lossless = pc.and_(
                is_lossless,
                pc.equal(pack_binary(byte_offsets[offsets], decoded), expected),
            )
            packed.append(pack_binary(offsets, ids))
        new_entries = (pc.if_else(is_lossless, side, b"") for side in packed)
        self.known = [
            pa.concat_arrays(arrays) for arrays in zip(self.known, new_entries)
        ]
        self.places.update(zip(words, range(len(self.places), len(self.known[0]))))
        self.cached_bytes += _CACHE_ENTRY_BYTES * len(words) + 3 * expected.nbytes

    def _look_up(self, words: np.ndarray) -> list[pa.BinaryArray]:
        """Return both tokenizers' packed ids for ``words``, which must be distinct, tokenizing any cache misses."""
        if self.cached_bytes > _CACHE_BYTES:
            self._forget()
        cache_indices = np.fromiter(
            map(self.places.get, words, repeat(-1)), np.int64, len(words)
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self.places) + np.arange(len(misses))
            self._learn(words[misses].tolist())
        return [side.take(cache_indices) for side in self.known]

    def encode(self, texts: Texts) -> tuple[Tokens, Tokens]:
        """Encode each space-prefixed text with both tokenizers. It gets no tokens if empty or if either is lossy on it."""
        has_text = np.diff(texts.offsets) > 0
        data = np.insert(
            np.frombuffer(texts.data, np.uint8), texts.offsets[:-1][has_text], ord(" ")
        )
        offsets = texts.offsets + lengths_to_offsets(has_text)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.pair.keeps_to_words and len(data):
            is_boundary[_find_word_starts(data, offsets, self.pair.loose_marks)] = True
        boundaries = np.flatnonzero(is_boundary)
        words, word_offsets = pack_binary(
            boundaries, data
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)
        packed_ids = self._look_up(words.dictionary.to_numpy(zero_copy_only=False))

        word_indices, text_indices = words.indices.to_numpy(), offsets_to_run_ids(
            word_offsets
        )
        has_text[
            text_indices[pc.binary_length(packed_ids[0]).to_numpy()[word_indices] == 0]
        ] = False
        word_indices, word_offsets = word_indices[
            has_text[text_indices]
        ], lengths_to_offsets(np.diff(word_offsets) * has_text)
        unpacked = (
            unpack_binary(side.take(word_indices), self.pair.id_type)
            for side in packed_ids
        )
        return tuple(
            Tokens(token_offsets[word_offsets], ids) for token_offsets, ids in unpacked
        )
