"""Test word hashing, shared key detection and connected components."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.components import connected_components
from smeltery.llm.shared_keys import find_shared_keys
from smeltery.llm.words import NON_SPACE, Words
from smeltery.operators.relational import literal_rows


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\0é😀 \t\x1c", max_size=40)))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:], NON_SPACE)
    expected = [re.findall(NON_SPACE.decode() + "+", text or "") for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.strings().to_pylist() == all_words
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_find_shared_keys_handles_hot_keys(spark):
    rng = random.Random(1)
    records = [
        (rng.choice([0, 1, rng.randrange(4000)]), rng.randrange(300), item)
        for item in range(6000)
    ]
    records += [(-1, 7, item) for item in range(100)]
    df = literal_rows(
        spark,
        [(*record, "") for record in records],
        "key long, doc long, item long, text string",
    )
    actual = find_shared_keys(
        df.repartition(5),
        lambda chunk: chunk.columns[:3],
        ["doc", "item"],
        len(records),
    ).collect()

    docs_by_key = defaultdict(set)
    for key, doc, _ in records:
        docs_by_key[key].add(doc)
    assert {row[:3] for row in actual} == {
        record for record in records if len(docs_by_key[record[0]]) > 1
    }
    assert {(row.key, row.first_doc, row.first_item) for row in actual} <= set(records)
    later_occurrences = {
        record for record in records if record[1] > min(docs_by_key[record[0]])
    }
    assert {row[:3] for row in actual if row.first_doc < row.doc} == later_occurrences


@pytest.mark.parametrize("max_edges_per_task", [20, 10**6])
def test_connected_components_of_chain_and_star_graphs(spark, max_edges_per_task):
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(1001, 1100)]
    edges += [(-1, -2), (-2, -1), (5000, 5000)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        literal_rows(spark, edges, "a long, b long"), max_edges_per_task
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-2, -1},
        set(range(151)),
        set(range(1000, 1100)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
