"""Byte-level BPE encoding and decoding using a tokenization automaton.

The merges in a `tokenizers` file are compiled once and the tables are broadcast; their size depends only on the
vocabulary. Output matches that library with no special tokens added, no truncation and no padding. Special tokens
that appear in the text are encoded as special tokens and preserved when decoding.
"""

import hashlib
import json
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from smeltery.llm.bpe_automaton import AutomatonTables, compile_merges, encode_words
from smeltery.llm.pre_split import PreTokenizer
from smeltery.llm.ragged import lengths_to_offsets, concat_ranges
from smeltery.llm.tasks import add_columns
from smeltery.llm.tokenizer_files import read_definition
from smeltery.llm.words import binary_slices, utf8_bytes

# Printable bytes, which byte-level vocabularies map to themselves. The rest map to code points starting at U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BpeCodec:
    """A BPE encoder and decoder compiled from a tokenizer file and broadcast for use in Spark tasks."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str | None = None,
        special_tokens: Sequence[str] = (),
    ):
        definition = json.loads(read_definition(tokenizer_path, special_tokens))
        if not can_compile(definition):
            raise ValueError(
                "Only plain byte-level BPE without a normalizer can be compiled"
            )
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _VISIBLE_BYTES
        ]
        code_point_to_byte = dict(enumerate(non_printable_bytes, start=0x100))

        def to_bytes(token: str) -> bytes:
            return token.translate(code_point_to_byte).encode("latin-1")

        vocab = {
            to_bytes(token): token_id
            for token, token_id in definition["model"]["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        )
        tables = compile_merges(
            [(to_bytes(left), to_bytes(right)) for left, right in pairs], vocab
        )
        self._special_ids = {
            token["content"].encode(): token["id"]
            for token in definition["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in [*vocab.items(), *self._special_ids.items()]
        }
        token_bytes = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)]
        )
        self._shared = spark.sparkContext.broadcast((tuple(tables), token_bytes))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, running the automaton once per distinct word."""
        data, text_offsets = utf8_bytes(texts)
        special_spans = self._special_spans(data, text_offsets)
        word_offsets = self._splitter.word_edges(data, text_offsets, special_spans)
        words = binary_slices(data, word_offsets).dictionary_encode()
        ids, offsets = encode_words(
            AutomatonTables(*self._shared.value[0]), *utf8_bytes(words.dictionary)
        )
        word_indices = words.indices.to_numpy()
        starts = offsets[word_indices]
        counts = np.diff(offsets)[word_indices]

        special_indices = np.searchsorted(word_offsets, special_spans[:, 0])
        starts[special_indices], counts[special_indices] = (
            len(ids) + np.arange(len(special_indices)),
            1,
        )
        ids = np.append(
            ids,
            np.array(
                [self._special_ids[data[start:end]] for start, end in special_spans],
                np.int32,
            ),
        )
        list_offsets = lengths_to_offsets(counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(
            list_offsets, ids[concat_ranges(starts, counts)]
        )

    def encode_with_offsets(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each text's token ids and every token's start and end character offsets in the concatenated texts.

        A token that covers part of a multibyte character spans the whole character.
        """
        token_ids = self.encode(texts)
        offsets = lengths_to_offsets(
            pc.binary_length(self._shared.value[1]).to_numpy()[
                token_ids.values.to_numpy()
            ]
        )
        char_offsets = lengths_to_offsets(
            np.frombuffer(utf8_bytes(texts)[0], np.uint8) & 0xC0 != 0x80
        )
        return token_ids, char_offsets[offsets[:-1] + 1] - 1, char_offsets[offsets[1:]]

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text by concatenating the tokens' bytes."""
        token_bytes = self._shared.value[1]
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = token_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
        )
        data, token_offsets = utf8_bytes(tokens)
        offsets = token_offsets[
            lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                data[start:end].decode(errors="replace")
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer()

    def _special_spans(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        spans = []
        if found_tokens := sorted(
            (token for token in self._special_ids if token in data),
            key=len,
            reverse=True,
        ):
            pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
            spans = [
                match.span()
                for bounds in pairwise(text_offsets)
                for match in pattern.finditer(data, *bounds)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)


def encode_documents(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add a `token_ids` column by encoding `text`.

    Null or empty text produces no tokens, and long text is never truncated. Each input row produces one output row,
    including duplicates, so empty input stays empty. Other columns pass through unless an output column has their name.
    """
    return add_columns(
        docs, "text", lambda texts: [codec.encode(texts)], "token_ids array<int>"
    )


def decode_documents(encoded_df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add a `text` column by decoding `token_ids`.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return add_columns(
        encoded_df,
        "token_ids",
        lambda token_ids: [codec.decode(token_ids)],
        "text string",
    )


def encode_and_check(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Encode each text as in `encode_documents` and decode it again in a single pass.

    Adds `token_ids`, `n_tokens`, `ids_sha256` (hash of the ids as little-endian 32-bit integers) and `decoded_text`.
    """

    def round_trip(texts: pa.Array) -> tuple:
        token_ids = codec.encode(texts)
        ids = token_ids.values.to_numpy().astype("<u4")
        offsets = token_ids.offsets.to_numpy()
        digests = [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ]
        return token_ids, np.diff(offsets), digests, codec.decode(token_ids)

    schema = (
        "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_text string"
    )
    return add_columns(docs, "text", round_trip, schema)


def can_compile(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, the only type `BpeCodec` supports."""
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition["normalizer"],
        splitter.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in definition["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_bpe = (
        model["type"],
        splitter.get("type"),
        splitter.get("use_regex", True),
    ) == ("BPE", "ByteLevel", True)
    return is_byte_bpe and not any(unsupported_options)
