"""Test cluster behavior: data skew, task retries, scratch cleanup and executors without this package installed."""

import pickle
import random
import sys
from collections import Counter
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import functions as F

from smeltery.llm import jaccard_join
from smeltery.llm.cells import TILE_KEYS, slice_cells, visiting_tiles
from smeltery.llm.substring_dedup import dedup_substrings
from tests.llm.support import row_multiset, documents, random_words


def test_probe_joins_each_member_of_skewed_cell_once_in_bounded_tiles(spark):
    df = spark.range(600).selectExpr(
        "if(id < 400, 0, id) AS cell", "id AS member", "1 AS weight"
    )
    members = slice_cells(df, capacity=40)
    tiles = visiting_tiles(members, members.filter("member % 4 = 0"), capacity=40)
    assert tiles.groupBy(*TILE_KEYS).count().agg(F.max("count")).first()[0] <= 3 * 40

    build_df, probe_df = (
        tiles.filter(side).select(*TILE_KEYS, "member")
        for side in ("NOT visiting", "visiting")
    )
    joined_pairs = row_multiset(
        probe_df.withColumnRenamed("member", "guest").join(build_df, list(TILE_KEYS)),
        "guest",
        "member",
    )
    skewed_cell_pairs = [
        (probe_id, member_id)
        for probe_id in range(0, 400, 4)
        for member_id in range(400)
    ]
    assert joined_pairs == Counter(
        skewed_cell_pairs + [(member_id, member_id) for member_id in range(400, 600, 4)]
    )


def test_near_duplicates_matching_only_their_original_skip_cross_slice_probes(spark):
    rng = random.Random(17)
    original = random_words(rng, 100)
    near_duplicates = [list(original) for _ in range(300)]
    for i, words in enumerate(near_duplicates):
        words[rng.randrange(5, 45)] = words[rng.randrange(55, 95)] = f"own{i}"
    docs = documents(
        spark, list(enumerate(map(" ".join, [*near_duplicates, original])))
    )
    probe_counts = []

    def spy_on_visiting_tiles(members, probes, capacity):
        probe_counts.append(probes.count())
        return visiting_tiles(members, probes, capacity)

    with patch.object(jaccard_join, "visiting_tiles", spy_on_visiting_tiles):
        assert row_multiset(
            jaccard_join.jaccard_components(docs, shingles_per_slice=2000),
            "component_id",
        ) == {(0,): 301}
    assert probe_counts == [0]


def test_tasks_are_retryable_self_contained_and_clean_up_scratch(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    pickled_functions = []
    original_dumps = CloudPickleSerializer.dumps

    def spy_on_dumps(serializer, function):
        pickled_functions.append(original_dumps(serializer, function))
        return pickled_functions[-1]

    passage = " ".join(random_words(random.Random(18), 60))
    docs = documents(spark, [(doc_id, f"{doc_id} {passage}") for doc_id in range(90)])
    flaky_df = docs.mapInArrow(fail_first_attempt, docs.schema)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with patch.object(CloudPickleSerializer, "dumps", spy_on_dumps):
        assert row_multiset(dedup_substrings(flaky_df), "n_removed") == {
            (0,): 1,
            (60,): 89,
        }
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    with patch.dict(
        "sys.modules",
        {name: None for name in list(sys.modules) if name.startswith("smeltery")},
    ):
        assert all(map(pickle.loads, pickled_functions)) and pickled_functions
