"""Test chat formatting with exact round trips. All conversations are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from smeltery.llm.chat import ChatTemplate, format_conversations, decode_to_digests
from smeltery.llm.tokenizer_files import read_definition
from smeltery.operators.relational import literal_rows
from tests.llm.support import EDGE_CASE_TEXTS, row_multiset

TEMPLATE = ChatTemplate()
TEXT_FRAGMENTS = [
    *TEMPLATE.markers,
    *TEMPLATE.reserved,
    "<",
    "[",
    "\\",
    "/s>",
    "s>",
    "SEP]",
    " ",
    "\n",
    "é😀",
    "ok",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


def make_conversations_df(spark, rows):
    return literal_rows(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_render_and_parse_round_trip(turns):
    text, _ = TEMPLATE.render(turns)
    assert TEMPLATE.parse(text) == turns
    assert [text.count(marker) for marker in TEMPLATE.markers] == [len(turns)] * 3
    assert not any(token in text for token in TEMPLATE.reserved)


def test_produces_text_token_ids_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "Fine, C:\\new </s>"), (1, 0, "user", "How are you?")]
    (row,) = format_conversations(
        make_conversations_df(spark, rows).selectExpr("*", "'clash' AS size")
    ).collect()
    tokenizer = Tokenizer.from_str(read_definition())
    tokenizer.add_special_tokens(TEMPLATE.markers)
    assert (
        row.text
        == "<s>user[SEP]How are you?</s><s>assistant[SEP]Fine, C:\\new <\\/s></s>"
    )
    assert row.token_ids == tokenizer.encode(row.text).ids
    loss_token_ids = [
        token_id
        for token_id, in_loss in zip(row.token_ids, row.loss_mask, strict=True)
        if in_loss
    ]
    assert loss_token_ids == tokenizer.encode("Fine, C:\\new <\\/s>").ids


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=6)) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    roles = ["user", "assistant", "assistant", "tool", "</s>", None]
    turns = [*range(-3, 40), 2**62, None]
    records = [
        (
            rng.choice([7, 7, None, rng.randrange(30)]),
            *map(rng.choice, (turns, roles, texts)),
        )
        for _ in range(300)
    ]
    return records + records[:9]


@pytest.mark.parametrize("max_chars", [500, 2**19])
def test_decoded_digests_match_source(spark, rows, max_chars):
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    expected = []
    for conv_id, turns in turns_by_conv_id.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    formatted = format_conversations(
        make_conversations_df(spark, rows), max_chars=max_chars
    )
    assert row_multiset(
        decode_to_digests(formatted).drop("formatted_chars")
    ) == Counter(expected)


def test_concatenated_parts_match_unsplit_conversation(spark, rows):
    turns = make_conversations_df(spark, rows).filter("conv_id = 7 AND turn < 40")
    (unsplit,) = format_conversations(turns).collect()
    parts = format_conversations(turns, max_chars=500).orderBy("part").collect()
    assert len({row.part.section for row in parts}) > 10
    for column in ("text", "token_ids", "loss_mask"):
        assert [item for row in parts for item in row[column]] == list(unsplit[column])


@pytest.mark.parametrize("turn", ["if(id = 0, 1e18, id)", "NULL"])
def test_large_conversation_splits_evenly_with_skewed_or_null_turn_numbers(
    spark, configure, turn
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    columns = [
        "1L AS conv_id",
        f"CAST({turn} AS long) AS turn",
        "'user' AS role",
        "string(1000 + id) AS text",
    ]
    turns = spark.range(200).selectExpr(*columns)
    (unsplit,) = format_conversations(turns).collect()
    parts = format_conversations(turns, max_chars=400).orderBy("part").collect()
    assert [(*row.part, len(TEMPLATE.parse(row.text))) for row in parts] == [
        (i, 0, 10) for i in range(20)
    ]
    assert "".join(row.text for row in parts) == unsplit.text


def test_only_conversations_above_max_chars_are_flagged_oversized(spark):
    turns = make_conversations_df(
        spark, [(1, 0, "user", "a" * 64), (2, 0, "user", "a" * 65)]
    )
    formatted = format_conversations(turns, max_chars=100)
    assert row_multiset(formatted.select("conv_id", "oversized")) == Counter(
        [(1, False), (2, True)]
    )
    assert row_multiset(decode_to_digests(formatted)) == row_multiset(
        decode_to_digests(format_conversations(turns))
    )


def test_decoding_does_not_shuffle_token_ids(spark, rows, capsys):
    decode_to_digests(format_conversations(make_conversations_df(spark, rows))).explain(
        "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "token_ids" in columns for columns in exchange_inputs
    )


def test_library_fallback_matches_compiled_tokenizer(spark, rows, tmp_path):
    tokenizer = Tokenizer.from_str(read_definition())
    path = str(tmp_path / "tokenizer.json")
    tokenizer.normalizer = normalizers.Replace("never said", "")
    tokenizer.enable_truncation(8)
    tokenizer.save(path)
    turns = make_conversations_df(spark, rows)
    fallback_df = format_conversations(turns, tokenizer_path=path)
    compiled_df = format_conversations(turns)
    assert (
        fallback_df.orderBy("conv_id", "part").collect()
        == compiled_df.orderBy("conv_id", "part").collect()
    )
    assert row_multiset(
        decode_to_digests(fallback_df, tokenizer_path=path)
    ) == row_multiset(decode_to_digests(compiled_df))


def test_conversation_without_assistant_turns_has_zero_loss_chars(spark):
    turns = make_conversations_df(spark, [(1, 0, "user", "Anyone there?")])
    assert row_multiset(
        decode_to_digests(format_conversations(turns)).select("n_turns", "loss_chars")
    ) == Counter([(1, 0)])


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_to_digests(
            format_conversations(make_conversations_df(spark, []))
        ).count()
        == 0
    )


def test_template_must_escape_all_special_tokens(spark):
    with pytest.raises(ValueError, match="endoftext"):
        format_conversations(
            make_conversations_df(spark, []), ChatTemplate(reserved=())
        )
