"""Format conversations for fine-tuning, with a loss mask aligned by character offsets.

Each conversation is rendered in full and encoded once. The sorted spans of the assistant messages are then mapped to
token spans by binary search. The template markers are special tokens, so no token crosses a message boundary.
"""

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    length,
    lit,
    spark_partition_id,
    struct,
)

from smeltery.llm.bpe import BpeCodec, can_compile
from smeltery.llm.library_codec import LibraryCodec
from smeltery.llm.ragged import lengths_to_offsets, concat_ranges, find_runs
from smeltery.llm.steps import store
from smeltery.llm.tasks import add_columns, map_groups
from smeltery.llm.tokenizer_files import read_definition

Codec = BpeCodec | LibraryCodec

MAX_CHARS = 2**19

_ROWS_PER_BATCH = 32
_CHARS_PER_TURN = 32
# Preserves turn order. The text prefix is only there to reduce skew when many rows share a turn number.
_TURN_SORT_KEY = (
    "struct(conv_id, turn IS NULL AS unnumbered, turn, role, left(text, 16) AS opening)"
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `begin`, role, `separator`, text, `end`.

    Markers and `reserved` strings inside a role or text are escaped by inserting a backslash after their first
    character, in addition to any backslashes already there. All other text is unchanged.
    """

    begin: str = "<s>"
    separator: str = "[SEP]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    @property
    def markers(self) -> list[str]:
        """The special tokens required in the tokenizer. Missing ones are added in this order."""
        return [self.begin, self.separator, self.end]

    def escape(self, text: str) -> str:
        """Escape all markers and reserved strings in the text."""
        return self._control.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Undo `escape`."""
        return self._control.sub(lambda match: match[0].removesuffix("\\"), text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns, returning the formatted text and the character spans to train on."""
        rendered_turns, spans, offset = [], [], 0
        for role, text in turns:
            header = self.begin + self.escape(role) + self.separator
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            rendered_turns.append(header + body + self.end)
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse text produced by `render` back into (role, text) turns."""
        turns = (
            turn.removeprefix(self.begin).split(self.separator)
            for turn in formatted.split(self.end)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    @cached_property
    def _control(self) -> re.Pattern:
        control_tokens = [*self.markers, *self.reserved]
        return re.compile(
            "|".join(
                rf"{re.escape(token[0])}\\*(?={re.escape(token[1:])})"
                for token in control_tokens
            )
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    max_chars: int = MAX_CHARS,
) -> DataFrame:
    """Convert (`conv_id`, `turn`, `role`, `text`) rows to `conv_id`, `part`, `text`, `token_ids` and `loss_mask`.

    Rows are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. The mask is true for the
    text tokens of the trained roles and false for all markers. Empty input gives empty output, and other columns are
    ignored.

    Each conversation produces one row unless it exceeds `max_chars`. In that case it is flagged as `oversized`,
    distributed evenly across tasks regardless of turn numbering, and split only at turn boundaries. Concatenating its
    rows in `part` order gives the full text, tokens and mask.
    """
    codec = _build_codec(turns.sparkSession, template, tokenizer_path)
    text_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    df = turns.select(col("conv_id").cast("long"), "turn", *text_cols)
    df = df.withColumn("size", length("role") + length("text") + _CHARS_PER_TURN)

    def render_section(section: Iterator[dict]) -> Iterator[tuple]:
        for chunk_index, chunk in enumerate(_split_conversation(section, max_chars)):
            first_row = chunk[0]
            rendered_chunk = template.render(
                (row["role"], row["text"]) for row in chunk
            )
            yield first_row["conv_id"], (first_row["section"], chunk_index), first_row[
                "oversized"
            ], rendered_chunk

    schema = (
        "conv_id long, part struct<section: long, piece: int>, oversized boolean, "
        "text struct<text: string, spans: array<array<long>>>"
    )
    group_keys = ["conv_id", "section"]
    sort_cols = [asc_nulls_last("turn"), "role", "text"]
    rendered = map_groups(
        _add_sections(df, max_chars),
        group_keys,
        sort_cols,
        render_section,
        schema,
        _ROWS_PER_BATCH,
    )
    schema = "text string, token_ids array<int>, loss_mask array<boolean>"
    return add_columns(rendered, "text", partial(_encode_with_masks, codec), schema)


def decode_to_digests(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Decode formatted conversations from their tokens alone and compute digests to validate against the source.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over role, line feed, text, line feed for each turn), `loss_chars`
    and `loss_sha256` (over the unescaped text selected by the loss mask), and `formatted_chars`.

    Rows are decoded and hashed within their partition. Text is only shuffled for oversized conversations, because
    SHA-256 must process their parts sequentially.
    """
    codec = _build_codec(formatted.sparkSession, template, tokenizer_path)
    tokens = formatted.selectExpr(
        "conv_id",
        "part",
        "oversized",
        "struct(token_ids, loss_mask, oversized) AS spoken",
    )
    schema = "spoken binary, trained binary, n_turns long, loss_chars long, formatted_chars long"
    decoded = add_columns(
        tokens, "spoken", partial(_decode_parts, codec, template), schema
    )
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_groups(
        decoded, ["conv_id"], ["part"], _merge_part_digests, schema, _ROWS_PER_BATCH
    )


def _build_codec(
    spark: SparkSession, template: ChatTemplate, tokenizer_path: str | None
) -> Codec:
    """Build a codec with the template's markers, preferring the BPE automaton because it is several times faster."""
    definition = json.loads(read_definition(tokenizer_path))
    special_tokens = [
        token["content"] for token in definition["added_tokens"] if token["special"]
    ]
    if unescaped := [
        token for token in special_tokens if template.escape(token) == token
    ]:
        raise ValueError(
            f"The template must reserve the tokenizer's special tokens {unescaped}"
        )
    return (BpeCodec if can_compile(definition) else LibraryCodec)(
        spark, tokenizer_path, template.markers
    )


def _encode_with_masks(codec: Codec, rendered: pa.StructArray) -> tuple:
    """Encode texts and build their loss masks, using batch-wide offsets so that one binary search locates all spans."""
    texts = rendered.field("text")
    spans = rendered.field("spans")
    token_ids, token_starts, token_ends = codec.encode_with_offsets(texts)
    text_offsets = np.repeat(
        lengths_to_offsets(pc.utf8_length(texts).to_numpy())[:-1], spans.value_lengths()
    )
    span_starts, span_ends = (
        spans.flatten().flatten().to_numpy().reshape(-1, 2).T + text_offsets
    )
    mask_starts = np.searchsorted(token_starts, span_starts)
    mask_ends = np.searchsorted(token_ends, span_ends, "right")
    mask = np.zeros(len(token_starts), bool)
    mask[concat_ranges(mask_starts, mask_ends - mask_starts)] = True
    return texts, token_ids, pa.ListArray.from_arrays(token_ids.offsets, mask)


def _decode_masked_texts(
    codec: Codec, template: ChatTemplate, token_ids: pa.ListArray, masks: pa.ListArray
) -> list[str]:
    """Return the unescaped text selected by the loss mask for each token sequence."""
    mask = np.asarray(masks.flatten())
    starts, lengths = find_runs(mask)
    in_loss = mask[starts]
    spans = codec.decode(
        pa.ListArray.from_arrays(
            lengths_to_offsets(lengths[in_loss]), token_ids.flatten().filter(mask)
        )
    )
    texts = [template.unescape(span) for span in spans.to_pylist()]
    row_offsets = np.searchsorted(
        starts[in_loss], lengths_to_offsets(masks.value_lengths().to_numpy())
    )
    return ["".join(texts[start:end]) for start, end in pairwise(row_offsets)]


def _decode_parts(
    codec: Codec, template: ChatTemplate, parts: pa.StructArray
) -> list[list]:
    """Decode each part into its turns, loss text and counts. The contents are hashed unless the part is oversized."""
    token_ids, masks, oversized = parts.flatten()
    texts = codec.decode(token_ids).to_pylist()
    loss_texts = _decode_masked_texts(codec, template, token_ids, masks)
    rows = []
    for text, loss_text, is_oversized in zip(texts, loss_texts, oversized.to_pylist()):
        turns = template.parse(text)
        contents = [
            "".join(f"{role}\n{message}\n" for role, message in turns).encode(),
            loss_text.encode(),
        ]
        if not is_oversized:
            contents = [hashlib.sha256(content).digest() for content in contents]
        rows.append((*contents, len(turns), len(loss_text), len(text)))
    return [list(column) for column in zip(*rows)]


def _merge_part_digests(parts: Iterator[dict]) -> Iterator[tuple]:
    turns_sha = hashlib.sha256()
    loss_sha = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_sha.update(part["spoken"])
        loss_sha.update(part["trained"])
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
    turns_digest, loss_digest = (
        (turns_sha.digest(), loss_sha.digest())
        if part["oversized"]
        else (part["spoken"], part["trained"])
    )
    yield part[
        "conv_id"
    ], n_turns, turns_digest.hex(), loss_chars, loss_digest.hex(), formatted_chars


def _add_sections(turns: DataFrame, max_chars: int) -> DataFrame:
    """Add `oversized` and `section`, the size of the conversation before the row floor-divided by `max_chars`."""
    sizes = turns.groupBy(col("conv_id").alias("large_id")).agg(
        F.sum("size").alias("total")
    )
    oversized_ids = store(sizes.filter(col("total") > max_chars).select("large_id"))
    unsplit_turns = turns.withColumns({"oversized": lit(False), "section": lit(0)})
    if oversized_ids.isEmpty():
        return unsplit_turns
    join_condition = col("conv_id").eqNullSafe(col("large_id"))
    keyed_turns = turns.join(oversized_ids, join_condition, "semi").withColumn(
        "place", expr(_TURN_SORT_KEY)
    )
    sections = store(
        _compute_size_offsets(keyed_turns).select(
            "place", floor(col("before") / max_chars).alias("section")
        )
    )
    split_turns = (
        keyed_turns.join(sections, "place")
        .drop("place")
        .withColumn("oversized", lit(True))
    )
    return unsplit_turns.join(oversized_ids, join_condition, "anti").unionByName(
        split_turns
    )


def _compute_size_offsets(keyed_turns: DataFrame) -> DataFrame:
    """For each sort key `place`, compute `before`: the total `size` of the preceding rows in its conversation.

    Range partitions are summed independently, so the task for a conversation only receives one subtotal per range.
    """

    def exclusive_prefix_sum(partition_col: str, order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(partition_col).orderBy(order_col)
        ) - col("size")

    sizes = store(
        keyed_turns.groupBy("place").agg(F.sum("size").alias("size"))
    ).repartitionByRange("place")
    sizes = store(
        sizes.withColumn(
            "range", struct("place.conv_id", spark_partition_id().alias("number"))
        )
    )
    subtotals = sizes.groupBy("range").agg(F.sum("size").alias("size"))
    range_offsets = subtotals.select(
        "range", exclusive_prefix_sum("range.conv_id", order_col="range").alias("start")
    )
    offset = col("start") + exclusive_prefix_sum("range", order_col="place")
    return sizes.join(range_offsets, "range").select("place", offset.alias("before"))


def _split_conversation(rows: Iterator[dict], max_chars: int) -> Iterator[list[dict]]:
    chunk, size = [], 0
    for row in rows:
        if chunk and size + row["size"] > max_chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(row)
        size += row["size"]
    yield chunk
