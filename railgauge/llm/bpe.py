"""Byte-pair encoding and decoding with a pair occurrence index.

Each task deduplicates the words in a block of its partition and encodes them as one batch. An index maps each
mergeable pair to its positions. Merges are applied in ascending rank order, each vectorised over all its
positions, and the pairs that a merge creates are added to the index. No shuffle is required.

The vocabulary is a ``tokenizers`` JSON file. That library is only used for the file's Unicode normalisation and
pre-tokenization, whose tables must match exactly; it is never given the vocabulary or the merges.
"""

import heapq
import json
import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from tokenizers import Tokenizer

from railgauge.llm.arrays import (
    make_list_array,
    look_up,
    lengths_to_offsets,
    pack_binary,
    release_memory,
    run_start_mask,
    run_offsets,
    make_struct_array,
)
from railgauge.llm.texts import (
    Texts,
    prepare_for_arrow_udf,
    with_struct_fields,
    map_text_blocks,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"
INDEX_BYTES = 8 * 2**20

_NULL_ID = -1

# Batch sizes that limit the size of a task's temporary arrays.
_INDEX_BATCH_SIZE = 2**18
_DECODE_BATCH_ROWS = 128

# The letters of the Latin, Greek and Cyrillic Unicode blocks.
_COMMON_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_PUNCTUATION = ".,;:!?"

# Leading bytes of the UTF-8 characters that cannot be whitespace.
_IS_WORD_START_BYTE = np.array(
    [
        0x21 <= byte <= 0x7E or byte > 0xC2 and not 0xE1 <= byte <= 0xE3
        for byte in range(256)
    ]
)


def _build_byte_decoder() -> dict[int, int]:
    """Map each code point of the byte-level alphabet to its byte. Printable bytes map to themselves."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)).difference(printable))
    return {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=256)
    )


@dataclass(frozen=True)
class Merges:
    """BPE merge rules. Row ``rank`` of ``rules`` holds the left, right and merged token ids."""

    rules: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        if any(
            rank_by_token.get(token, _NULL_ID) >= rank
            for rank, rule in enumerate(rules)
            for token in rule[:2]
        ):
            raise ValueError(
                "Every merge must come after those that make its two parts"
            )
        table = np.array(rules, np.int32).reshape(-1, 3)
        pair_keys = table[:, 0].astype(np.int64) << 32 | table[:, 1]
        order = np.argsort(pair_keys)
        return cls(table, pair_keys[order], order.astype(np.int32))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return look_up(
            self.pairs, self.pair_ranks, left.astype(np.int64) << 32 | right, _NULL_ID
        )


class PairIndex:
    """A batch of words stored as doubly linked lists of tokens, with the positions of every mergeable pair.

    The last position is a sentinel with no token. Both ends of every word link to it.
    """

    def __init__(self, merges: Merges, token_ids: np.ndarray, word_offsets: np.ndarray):
        self.merges = merges
        self.tokens = np.append(token_ids, _NULL_ID).astype(np.int32)
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.before[word_offsets] = self.after[word_offsets - 1] = _NULL_ID
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, len(positions), _INDEX_BATCH_SIZE):
            self._index(positions[start : start + _INDEX_BATCH_SIZE])

    def _index(self, positions: np.ndarray) -> None:
        """Index the pairs that start at ``positions`` by merge rank."""
        ranks = self.merges.ranks(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        offsets = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank == _NULL_ID:
                continue
            if rank not in self.occurrences:
                self.occurrences[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.occurrences[rank].append(positions[start:end])

    def _apply(self, rank: int) -> None:
        left, right, merged = self.merges.rules[rank].tolist()
        candidates = np.concatenate(self.occurrences.pop(rank))
        # Lazy deletion: pairs invalidated by an earlier merge stay in the index and are filtered out here.
        left_pos = candidates[
            (self.tokens[candidates] == left)
            & (self.tokens[self.after[candidates]] == right)
        ]
        if not len(left_pos):
            return
        if left == right:
            left_pos = self._without_overlaps(np.sort(left_pos))
        right_pos = self.after[left_pos]
        next_pos = self.after[right_pos]
        self.tokens[left_pos], self.tokens[right_pos] = merged, _NULL_ID
        self.after[left_pos], self.before[next_pos] = next_pos, left_pos
        changed_pos = np.sort(np.concatenate((self.before[left_pos], left_pos)))
        self._index(changed_pos[run_start_mask(changed_pos)])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated token by keeping every other pair, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the positions and ids of the remaining tokens."""
        while self.active_ranks:
            self._apply(heapq.heappop(self.active_ranks))
        positions = np.flatnonzero(self.tokens != _NULL_ID)
        return positions, self.tokens[positions]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary with an optional end-of-word suffix. About 2 MB, serialised in the task closure."""

    text_rules: str
    special_ids: dict[str, int]
    inner_letter_ids: np.ndarray
    last_letter_ids: np.ndarray
    merges: Merges
    spellings: pa.BinaryArray
    separator: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a local JSON file; by default ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR``."""
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = (config["decoder"] or {}).get("type")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        byte_decoder = _build_byte_decoder()
        options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        is_byte_level = all(
            chr(code) in vocab and chr(code) + word_suffix in vocab
            for code in byte_decoder
        )
        if (
            model["type"] != "BPE"
            or not is_byte_level
            or any(options)
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError("Only plain byte-level BPE vocabularies are supported")

        def build_char_ids(suffix: str) -> np.ndarray:
            return np.array(
                [
                    vocab.get(chr(code) + suffix, _NULL_ID)
                    for code in range(max(byte_decoder) + 1)
                ],
                np.int32,
            )

        def token_to_bytes(token: str) -> bytes:
            return (
                token.translate(byte_decoder).encode("latin-1")
                if decoder
                else token.encode()
            )

        special_ids = {token["content"]: token["id"] for token in added_tokens}
        bytes_by_id = {
            token_id: token_to_bytes(token) for token, token_id in vocab.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        text_rules = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
        return cls(
            text_rules=json.dumps(
                text_rules | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
            ),
            special_ids=special_ids,
            inner_letter_ids=build_char_ids(""),
            last_letter_ids=build_char_ids(word_suffix),
            merges=Merges.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in merge_pairs
                ]
            ),
            spellings=pa.array(
                [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
                pa.binary(),
            ),
            separator=b"" if decoder else b" ",
        )


def _split_into_chunks(texts: Texts) -> tuple[np.ndarray, pa.BinaryArray]:
    """Split the texts before each space that precedes a non-whitespace character. No word spans such a boundary."""
    data = np.frombuffer(texts.data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[_IS_WORD_START_BYTE[data[spaces + 1]]]] = is_boundary[
        texts.offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return np.searchsorted(boundaries, texts.offsets), pack_binary(boundaries, data)


class PreTokenizer:
    """Normalise text and split it into words in the vocabulary's byte-level alphabet.

    Most chunks are a space, letters and an optional punctuation mark. These take a fast path through a per-character
    translation table, which is only enabled if it agrees with the full tokenizer on test strings of all its characters.
    """

    def __init__(self, text_rules: str):
        tokenizer = Tokenizer.from_str(text_rules)
        self.normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        letters = "".join(
            letter
            for letter in _COMMON_LETTERS
            if len(self.by_rules(f"a{letter}a")) == 1
        )
        self.table = {
            ord(char): "".join(self.by_rules(char))
            for char in f" {letters}{_PUNCTUATION}"
        }
        self.match_plain = re.compile(f"( [{letters}]+)([{_PUNCTUATION}])?").fullmatch
        if any(
            self(f" {letters}{punct}") != self.by_rules(f" {letters}{punct}")
            for punct in _PUNCTUATION
        ):
            self.match_plain = lambda _: None

    def by_rules(self, text: str) -> list[str]:
        return [word for word, _ in self.pre_tokenize(self.normalize(text))]

    def __call__(self, text: str) -> list[str]:
        if match := self.match_plain(text):
            return [word.translate(self.table) for word in match.groups() if word]
        return self.by_rules(text)


def _initial_token_ids(
    vocabulary: Vocabulary, chunks: Texts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the character-level token ids, word offsets and chunk offsets. A special token takes one position."""
    pre_tokenizer = PreTokenizer(vocabulary.text_rules)
    specials_by_length = sorted(vocabulary.special_ids, key=len, reverse=True)
    split_on_specials = re.compile(
        f"({'|'.join(map(re.escape, specials_by_length)) or '(?!)'})"
    ).split

    words = []
    special_id_by_index = {}
    chunk_offsets = [0]
    for chunk in chunks:
        for part in split_on_specials(chunk):
            if part in vocabulary.special_ids:
                special_id_by_index[len(words)] = vocabulary.special_ids[part]
                words.append("?")
            else:
                words += pre_tokenizer(part)
        chunk_offsets.append(len(words))

    word_offsets = lengths_to_offsets(
        np.fromiter(map(len, words), np.int64, len(words))
    )
    code_points = np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)
    token_ids = vocabulary.inner_letter_ids[code_points]
    last_char_pos = word_offsets[1:] - 1
    token_ids[last_char_pos] = vocabulary.last_letter_ids[code_points[last_char_pos]]
    token_ids[word_offsets[list(special_id_by_index)]] = list(
        special_id_by_index.values()
    )
    return token_ids, word_offsets, word_offsets[chunk_offsets]


def _encode_block(vocabulary: Vocabulary, texts: Texts) -> pa.ListArray:
    text_offsets, chunks = _split_into_chunks(texts)
    chunks = chunks.dictionary_encode()
    release_memory()
    initial_ids, word_offsets, chunk_offsets = _initial_token_ids(
        vocabulary, Texts.of(chunks.dictionary)
    )
    positions, token_ids = PairIndex(
        vocabulary.merges, initial_ids, word_offsets
    ).merge_all()
    release_memory()
    ids_by_chunk = make_list_array(
        np.searchsorted(positions, chunk_offsets), token_ids
    ).take(chunks.indices)
    return make_list_array(
        ids_by_chunk.offsets.to_numpy()[text_offsets], ids_by_chunk.values
    )


def _decode_block(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.StringArray:
    token_bytes = vocabulary.spellings
    is_known = np.append(token_bytes.is_valid().to_numpy(zero_copy_only=False), False)

    def decode_batch(batch: pa.ListArray) -> pa.StringArray:
        ids = np.clip(
            batch.flatten().fill_null(_NULL_ID).to_numpy(), _NULL_ID, len(token_bytes)
        )
        valid_pos = np.flatnonzero(is_known[ids])
        offsets = np.searchsorted(
            valid_pos, lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
        )
        joined = pc.binary_join(
            make_list_array(offsets, token_bytes.take(ids[valid_pos])),
            vocabulary.separator,
        )
        return pa.array(list(Texts.of(joined)), pa.string())

    batch_starts = range(0, len(token_ids) + 1, _DECODE_BATCH_ROWS)
    return pa.concat_arrays(
        [
            decode_batch(token_ids[start : start + _DECODE_BATCH_ROWS])
            for start in batch_starts
        ]
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without padding, truncation or added special tokens.

    Special tokens that appear literally in the text map to their ids. Null and empty texts produce no ids. All rows
    and other columns are preserved; an existing ``token_ids`` is replaced. Each index covers ``index_bytes`` of text.
    """

    def encode_texts(texts: Texts) -> pa.StructArray:
        return make_struct_array(token_ids=_encode_block(vocabulary, texts))

    return map_text_blocks(
        prepare_for_arrow_udf(docs), encode_texts, "token_ids array<int>", index_bytes
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column using the vocabulary's decoder, keeping special tokens.

    Without a decoder, the raw token strings are joined with spaces. Null and unknown ids are skipped, a null list
    decodes to an empty string and invalid UTF-8 becomes U+FFFD. An existing ``decoded`` column is replaced.
    """

    @arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return _decode_block(vocabulary, token_ids)

    return with_struct_fields(
        encoded_df, struct(decode_udf("token_ids").alias("decoded")), ["decoded"]
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""

    def round_trip(texts: Texts) -> pa.StructArray:
        token_ids = _encode_block(vocabulary, texts)
        return make_struct_array(
            token_ids=token_ids, decoded=_decode_block(vocabulary, token_ids)
        )

    return map_text_blocks(
        prepare_for_arrow_udf(docs),
        round_trip,
        "token_ids array<int>, decoded string",
        index_bytes,
    )
