"""Tests for toxicity scoring on held-out documents and feature extraction on synthetic abusive text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm.queries import document_toxicity, read_table
from smeltery.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from smeltery.llm.toxicity_features import FEATURES, Lexicon, text_features
from smeltery.operators.relational import literal_rows
from tests.llm.support import EDGE_CASE_TEXTS, row_multiset, documents, random_words


def labels(spark, rows):
    return literal_rows(spark, rows, "doc_id long, toxic int")


def test_held_out_precision_and_recall(spark, large_sample_folder):
    labels_df = read_table(spark, large_sample_folder, "labels")
    rows = (
        document_toxicity(spark, large_sample_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    # About 5% of documents labelled toxic contain no abusive words, which limits recall.
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.toxic for row in rows if row.predicted]) >= 0.95


def test_extracts_text_features():
    texts = pa.array(["YOU are an 1d10t, grumbler!!", "you", "grumpy idiot", None])
    targeted, _, untargeted, empty = (
        dict(zip(FEATURES, row))
        for row in text_features(texts, Lexicon(["an"], ["grum*"]))
    )
    assert [
        targeted[name] for name in ("insult_density", "strong_count", "abuse_density")
    ] == [0.2, 2, 0.6]
    assert (
        targeted["second_person_proximity"],
        untargeted["second_person_proximity"],
    ) == (0.5, 0)
    assert (
        targeted["capital_share"],
        targeted["shouted_word_rate"],
        targeted["exclamation_rate"],
    ) == (3 / 28, 0.2, 0.4)
    assert targeted["obfuscation_rate"] == targeted["obfuscated_abuse_rate"] == 0.2
    assert not any(empty.values())


def test_flags_unseen_variants_of_learned_abuse_but_not_edge_case_rows(spark):
    rng = random.Random(15)
    insults = [[f"zorg{rng.choice('xyz')}"] * (n % 4 == 0) for n in range(400)]
    texts = [
        " ".join(random_words(rng, rng.randrange(1, 60)) + insult) for insult in insults
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
        (401, 0),
    ]
    model = train_toxicity(
        documents(spark, list(enumerate(texts + ["", None]))), labels(spark, label_rows)
    )
    toxic_texts = ["abc Z0rgling def", " ".join(random_words(rng, 50_000) + ["zorgx"])]
    docs_df = documents(spark, list(enumerate(toxic_texts + EDGE_CASE_TEXTS)))
    docs_df = docs_df.selectExpr("*", "1 AS features", "2 AS score", "3 AS raw")
    assert row_multiset(
        score_toxicity(docs_df, model).filter("predicted = 1"), "doc_id", "raw"
    ) == {(0, 3): 1, (1, 3): 1}
    assert row_multiset(drop_toxic(docs_df, model)) == row_multiset(
        docs_df.filter("doc_id > 1")
    )
    assert score_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(("marks", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_single_class_labels_produce_constant_score(spark, marks, score):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    assert row_multiset(
        score_toxicity(docs_df, train_toxicity(docs_df, labels(spark, marks))), "score"
    ) == {(score,): 2}
