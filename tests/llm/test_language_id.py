"""Test language identification on held-out documents and edge cases."""

import numpy as np
import pyarrow as pa

from smeltery.llm.language_id import (
    identify_languages,
    train_language_profiles,
    text_vectors,
)
from smeltery.llm.queries import document_languages, read_table
from smeltery.operators.relational import literal_rows
from tests.llm.support import row_multiset, documents


def make_labelled_df(spark, rows):
    return literal_rows(spark, rows, "lang string, text string")


def test_held_out_accuracy(spark, sample_folder):
    ground_truth = read_table(spark, sample_folder, "documents")
    rows = (
        document_languages(spark, sample_folder)
        .filter("held_out")
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert len(rows) > 200 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97


def test_vectors_depend_only_on_letter_sequence():
    base_vec, noisy_vec, reversed_vec, digits_vec = text_vectors(
        pa.array(["abc def", "1 ABC,\n Def!", "cba fed", "1 2"]), 4096
    )
    assert (base_vec == noisy_vec).all() and not digits_vec.any()
    assert abs(base_vec @ reversed_vec) < 0.1 * (base_vec @ base_vec)


def test_handles_edge_case_rows_and_ties(spark):
    training_rows = [
        ("b", "tata tato"),
        ("a", "tata tato"),
        ("ru", "да нет"),
        (None, "zzz"),
        ("none", "123"),
        ("none", None),
    ]
    profiles = train_language_profiles(make_labelled_df(spark, training_rows))
    texts = ["tata tato", "НЕТ", "да " * 300_000, None, "", "12 + 3 😀"]
    result = (
        identify_languages(documents(spark, list(enumerate(texts))), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert profiles.languages == ("a", "b", "ru")
    assert [row.lang_pred for row in result] == ["a", "ru", "ru", "und", "und", "und"]
    assert [row.score for row in result if row.lang_pred != "ru"] == [1, 0, 0, 0]


def test_empty_training_set_predicts_undetermined(spark):
    result = identify_languages(
        documents(spark, [(1, "words")]),
        train_language_profiles(make_labelled_df(spark, [])),
    )
    assert row_multiset(result, "lang_pred", "score") == {("und", 0): 1}
