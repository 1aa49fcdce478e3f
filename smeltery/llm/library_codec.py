"""Fallback codec that uses the `tokenizers` library for tokenizers that cannot be compiled into an automaton."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from smeltery.llm.ragged import lengths_to_offsets
from smeltery.llm.tokenizer_files import read_definition


class LibraryCodec:
    """Replacement for `BpeCodec` that requires non-null texts and token lists. Each task loads the tokenizer once."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str | None = None,
        special_tokens: Sequence[str] = (),
    ):
        self._definition = spark.sparkContext.broadcast(
            read_definition(tokenizer_path, special_tokens)
        )

    def encode_with_offsets(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each text's token ids, and every token's start and end character offsets in the concatenated texts."""
        token_ids, spans = [], []
        for text, text_offset in zip(
            texts.to_pylist(), lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        ):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            token_ids.append(np.array(encoding.ids, np.int32))
            spans.append(
                np.array(encoding.offsets, np.int64).reshape(-1, 2) + text_offset
            )
        return pa.array(token_ids, pa.list_(pa.int32())), *np.concatenate(spans).T

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, keeping special tokens."""
        texts = [
            self._tokenizer.decode(ids.as_py(), skip_special_tokens=False)
            for ids in token_ids
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
