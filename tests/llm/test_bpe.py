"""Test the BPE automaton against naive pairwise merging and the tokenizers library."""

import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from smeltery.llm.bpe import (
    BpeCodec,
    decode_documents,
    encode_and_check,
    encode_documents,
)
from smeltery.llm.bpe_automaton import compile_merges, encode_words
from smeltery.llm.queries import read_table
from smeltery.llm.tokenizer_files import read_definition
from smeltery.llm.words import utf8_bytes
from smeltery.operators.relational import literal_rows
from tests.llm.support import row_multiset, documents, with_edge_case_rows


@pytest.fixture(scope="module")
def codec(spark):
    return BpeCodec(spark)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_definition())


def apply_merges(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        for pos in range(len(tokens)):
            if tuple(tokens[pos : pos + 2]) == pair:
                tokens[pos : pos + 2] = [b"".join(pair)]
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_naive_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    vocab = [b"a", b"b", b"c"][: rng.randint(1, 3)]
    merges = []
    words = [b"".join(rng.choices(vocab, k=rng.randint(1, 30))) for _ in range(100)]
    for _ in range(seed):
        merges.append((rng.choice(vocab), rng.choice(vocab)))
        vocab.append(b"".join(merges[-1]))
    token_to_id = {
        token: i
        for i, token in enumerate([bytes([byte]) for byte in range(256)] + vocab)
    }
    token_ids, offsets = encode_words(
        compile_merges(merges, token_to_id), *utf8_bytes(pa.array(words))
    )
    expected = [
        [token_to_id[token] for token in apply_merges(word, merges)] for word in words
    ]
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


def test_edge_case_texts_match_reference_tokenizer(codec, library):
    rng = random.Random(13)
    fragments = [*"'''   \n\t\x1c\x85\xa0\u2003stmdS1²!é😀\0", "re", "ve", "ll", "the"]
    fragments += ["<|endoftext|>", "<|endof", "text|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 17)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts += [f"a{chr(code_point)}'s 1{chr(code_point)}!" for code_point in code_points]
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.decode(encoded).to_pylist() == texts


def test_encoded_documents_match_reference_tokenizer(
    spark, sample_folder, codec, library
):
    docs = read_table(spark, sample_folder, "documents").select("doc_id", "text")
    docs = docs.union(
        documents(
            spark, with_edge_case_rows(["one", "two", "many words " * 100_000]), 20
        )
    )
    for row in encode_and_check(docs, codec).toArrow().to_pylist():
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert (row["n_tokens"], row["decoded_text"]) == (
            len(row["token_ids"]),
            row["text"] or "",
        )


def test_separate_encode_and_decode_steps_round_trip(spark, codec):
    docs = documents(spark, [(1, "There and back"), (1, "There and back"), (2, "")])
    assert row_multiset(
        decode_documents(encode_documents(docs, codec).drop("text"), codec),
        "doc_id",
        "text",
    ) == row_multiset(docs)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, codec, library):
    rng = random.Random(14)
    id_lists = [
        [rng.randrange(rng.choice([256, 51_000])) for _ in range(9)] for _ in range(300)
    ] + [None, [None, -1, 64]]
    encoded = literal_rows(spark, [(ids,) for ids in id_lists], "token_ids array<int>")
    for row in decode_documents(encoded, codec).collect():
        valid_ids = [
            token_id
            for token_id in row.token_ids or []
            if token_id is not None and token_id >= 0
        ]
        assert row.text == library.decode(valid_ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="comes before"):
        compile_merges([(b"ab", b"c"), (b"a", b"b")], {})
