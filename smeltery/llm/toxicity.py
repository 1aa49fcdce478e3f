"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The labelled sample is split into folds. Lexicon features are computed out-of-fold, so they are as noisy in training
as they will be on unseen text. The last fold is held out from tree training and used for calibration.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from smeltery.llm.ragged import count_pairs, lengths_to_offsets, parent_indices
from smeltery.llm.steps import store
from smeltery.llm.tasks import add_columns, map_chunks
from smeltery.llm.toxicity_features import FEATURES, Lexicon, Tokens, text_features
from smeltery.llm.words import shingle_sets
from smeltery.operators.dedup import keep_first
from smeltery.storage.scratch import scratch_scope

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 30_000
MAX_LEXICON_TERMS = 20_000
FOLDS = 4

# Thresholds for strong and weak terms: the minimum share of occurrences in toxic texts, and the minimum likelihood
# ratio against chance, as a multiple of the number of texts. A text contributes one occurrence of a stem per distinct
# word, up to MAX_USES_PER_TEXT.
STRONG_EVIDENCE = (0.9, 30)
WEAK_EVIDENCE = (0.6, 3)
MIN_TOXIC_USES = 3
MAX_USES_PER_TEXT = 2

_FAMILY_SHINGLE_WORDS = 5
_TRAINING_TASKS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If training lacked either class, `trees` is None and every text scores `base_rate`."""

    base_rate: float
    lexicon: Lexicon = Lexicon()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


@scratch_scope()
def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on at most `max_rows` labelled documents, sampled by a hash of their ids.

    `labels` has `doc_id` and `toxic`. Labels other than 0 and 1 and labels without a document are ignored, and an id
    with both labels is treated as toxic. Duplicates and near-duplicates are usually reduced to one document. With no
    valid labels, every score is 0.
    """
    sample = _sample_training_data(docs, labels, max_rows)
    class_counts = np.zeros((FOLDS, 2), int)
    for fold, label, count in sample.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = count
    base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
    if not class_counts[:-1].sum(axis=0).all():
        return ToxicityModel(base_rate)

    *fold_lexicons, lexicon = _learn_lexicons(sample, class_counts)
    schema = "family long, fold int, label int, dense array<double>"
    examples = map_chunks(sample, partial(_out_of_fold_features, fold_lexicons), schema)
    examples = store(
        examples.repartition(_TRAINING_TASKS, "family").sortWithinPartitions(
            "family", "label"
        )
    )
    examples = examples.coalesce(_TRAINING_TASKS).withColumn(
        "features", array_to_vector("dense")
    )
    classifier = GBTClassifier(maxIter=20, maxDepth=3, minInstancesPerNode=2, seed=1)
    trees = classifier.fit(examples.filter(col("fold") < FOLDS - 1))

    holdout = trees.transform(examples.filter(col("fold") == FOLDS - 1)).select(
        _raw_score(), "label"
    )
    # Add the points (0, 0) and (1, 1) so the calibration curve still increases if the holdout fold lacks a class.
    endpoints = docs.sparkSession.range(0, 2, 1, 1).selectExpr(
        "CAST(id AS double) AS raw", "id AS label"
    )
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        holdout.unionByName(endpoints)
    )
    return ToxicityModel(base_rate, lexicon, trees, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`), based only on `text`.

    Null text is scored as empty text, whose features are all zero. Long texts are not truncated. Each input row,
    including duplicates, produces one output row, so empty input gives empty output. Existing `score` and `predicted`
    columns are replaced, and all others are passed through.
    """
    scored = _score_documents(docs.drop("score", "predicted"), model)
    return scored.select(
        "doc.*", "score", (col("score") >= threshold).cast("int").alias("predicted")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, with all their columns."""
    return (
        _score_documents(docs, model).filter(col("score") < threshold).select("doc.*")
    )


def _score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute each row's `score`, nesting its columns in a `doc` struct to avoid collisions with the model's."""
    nested = docs.select(struct("*").alias("doc"), col("text").alias("dense"))
    if model.trees is None:
        return nested.select("doc", lit(model.base_rate).alias("score"))
    features = add_columns(
        nested,
        "dense",
        partial(_extract_features, model.lexicon),
        "dense array<double>",
    )
    predictions = model.trees.transform(
        features.withColumn("features", array_to_vector("dense"))
    )
    return model.calibration.transform(predictions.select("doc", _raw_score()))


def _raw_score() -> Column:
    return vector_to_array(col("probability"))[1].alias("raw")


def _extract_features(lexicon: Lexicon, texts: pa.Array) -> list[pa.ListArray]:
    return [_to_list_array(text_features(texts, lexicon))]


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.full(len(matrix), matrix.shape[1])), matrix.ravel()
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample one `text` per `label` and `family` (its minimum shingle hash), and assign each a `fold`."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")

    def compute_min_hashes(column: pa.Array) -> list:
        return [
            [
                int(hashes.min(initial=2**63 - 1))
                for hashes in shingle_sets(column, _FAMILY_SHINGLE_WORDS)
            ]
        ]

    sample = add_columns(texts, "text", compute_min_hashes, "family long")
    for keys in (["doc_id"], ["family", "label"]):
        sample = keep_first(sample, keys, [col("doc_id"), xxhash64("text")])
    fold = pmod(xxhash64("family"), lit(FOLDS)).cast("int")
    return store(sample.select("family", fold.alias("fold"), "label", "text"))


def _learn_lexicons(sample: DataFrame, class_counts: np.ndarray) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all folds."""
    count_cols = [f"n_{fold}_{label}" for fold in range(FOLDS) for label in (0, 1)]
    chunk_counts = map_chunks(
        sample,
        _count_terms,
        ", ".join(["term string", *(f"{name} long" for name in count_cols)]),
    )
    totals = chunk_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    n_clean, n_toxic = (sum(map(col, count_cols[label::2])) for label in (0, 1))
    candidates = totals.filter(
        (n_toxic >= MIN_TOXIC_USES) & (n_toxic > n_clean)
    ).orderBy(n_toxic.desc(), "term")
    rows = candidates.limit(MAX_LEXICON_TERMS).collect()
    terms = np.array([row.term for row in rows], object)
    counts = np.array([row[1:] for row in rows], int).reshape(-1, FOLDS, 2)

    def build_lexicon(fold_mask: np.ndarray) -> Lexicon:
        term_counts = counts[:, fold_mask].sum(axis=1)
        n_texts = class_counts[fold_mask].sum(axis=0)
        return Lexicon(
            *(
                terms[_is_abusive_term(term_counts, n_texts, *rule)].tolist()
                for rule in (STRONG_EVIDENCE, WEAK_EVIDENCE)
            )
        )

    return [
        build_lexicon(np.arange(FOLDS) != holdout_fold)
        for holdout_fold in range(FOLDS + 1)
    ]


def _is_abusive_term(
    counts: np.ndarray, n_texts: np.ndarray, min_share: float, odds_per_text: float
) -> np.ndarray:
    """Return a mask of the terms that meet the thresholds, given term and text counts per class (clean, toxic)."""
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    priors = (n_texts + 1) / (n_texts.sum() + 2)
    log_likelihood_ratio = (
        counts * np.log(np.where(counts > 0, shares / priors, 1))
    ).sum(axis=1)
    is_frequent = (counts[:, 1] >= MIN_TOXIC_USES) & (
        shares[:, 1] >= max(min_share, priors[1])
    )
    return is_frequent & (
        log_likelihood_ratio >= np.log(odds_per_text * max(n_texts.sum(), 1))
    )


def _count_terms(chunk: pa.RecordBatch) -> tuple:
    """Count the occurrences of each word and stem by fold and label."""
    tokens = Tokens.of(chunk["text"])
    token_to_word = tokens.plain.dictionary_encode().indices.to_numpy()
    _, word_to_token = np.unique(token_to_word, return_index=True)
    word_ids, text_ids, _ = count_pairs(
        token_to_word[tokens.numbers], parent_indices(tokens.counts)
    )
    text_to_column = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
    terms, counts = [], []
    for form in tokens.terms():
        encoded = form.dictionary_encode()
        term_ids = encoded.indices.fill_null(-1).to_numpy()[word_to_token[word_ids]]
        pair_terms, pair_texts, n_words = count_pairs(
            term_ids[term_ids >= 0], text_ids[term_ids >= 0]
        )
        bins = pair_terms * 2 * FOLDS + text_to_column[pair_texts]
        n_bins = len(encoded.dictionary) * 2 * FOLDS
        terms.append(encoded.dictionary)
        counts.append(
            np.bincount(bins, np.minimum(n_words, MAX_USES_PER_TEXT), n_bins).astype(
                np.int64
            )
        )
    return pa.concat_arrays(terms), *np.concatenate(counts).reshape(-1, 2 * FOLDS).T


def _out_of_fold_features(lexicons: list[Lexicon], chunk: pa.RecordBatch) -> tuple:
    features = np.zeros((len(chunk), len(FEATURES)))
    folds = chunk["fold"].to_numpy()
    for fold in np.unique(folds):
        features[folds == fold] = text_features(
            chunk["text"].filter(folds == fold), lexicons[fold]
        )
    return chunk["family"], chunk["fold"], chunk["label"], _to_list_array(features)
