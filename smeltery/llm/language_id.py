"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. An n-gram is encoded as the product of its letter vectors, each
rotated by its position, and a text as the sum of its n-gram vectors. A language's prototype is the same sum over its
training texts, and a text is assigned the language with the highest cosine similarity (Joshi, Halseth and Kanerva,
"Language geometry using random indexing", 2016). N-grams are weighted by the square root of their count so that a few
frequent ones do not dominate.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from smeltery.llm.ragged import count_pairs, parent_indices, concat_ranges, find_runs
from smeltery.llm.tasks import add_columns, map_chunks, map_groups
from smeltery.llm.words import code_points

UNDETERMINED = "und"
DIMENSIONS = 2048
NGRAM_SIZE = 3
MAX_LANGUAGES = 1024

_LETTER_BITS = 21
_NGRAMS_PER_BATCH = 2048
_TEXTS_PER_BATCH = 256
_BUNDLING_TASKS = 16


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained languages in sorted order, with one unit-length prototype row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def train_language_profiles(
    labelled_docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Build a prototype for each `lang` from all its texts. Rows with a null language or no letters are ignored."""
    texts = labelled_docs.filter("lang IS NOT NULL").select("lang", "text")
    partial_counts = map_chunks(
        texts, _count_ngrams_by_language, "lang string, gram long, count long"
    )
    ngram_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    bucketed_counts = ngram_counts.withColumn(
        "share", pmod(xxhash64("gram"), lit(_BUNDLING_TASKS))
    )
    bundle_fn = partial(_bundle_language, dimensions)
    partial_vectors = map_groups(
        bucketed_counts,
        ["lang", "share"],
        [],
        bundle_fn,
        "lang string, vector array<double>",
    )
    lang_vectors = map_groups(
        partial_vectors,
        ["lang"],
        [],
        _sum_partial_vectors,
        "lang string, vector array<double>",
    )
    rows = lang_vectors.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang")
    vectors = np.array([row.vector for row in rows]).reshape(len(rows), dimensions)
    return LanguageProfiles(tuple(row.lang for row in rows), _normalize_rows(vectors))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, predicted from `text` alone, and `score`, the cosine similarity to that language's prototype.

    Ties go to the first language in `profiles`, and negative scores are clipped to 0. A text that is null or has no
    letters gets `und` and 0, as does every text if `profiles` is empty. Long texts are not truncated. Each input row
    produces one output row, including duplicates, and empty input produces empty output. Other columns are preserved
    unless an output column has the same name.
    """
    return add_columns(
        docs,
        "text",
        partial(_predict_languages, profiles),
        "lang_pred string, score double",
    )


def text_vectors(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return the hypervector of each text, or a zero vector for a text with no letters."""
    ngrams, text_indices = _extract_ngrams(texts)
    return _bundle(*_count_ngrams(ngrams, text_indices), len(texts), dimensions)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each lowercase n-gram packed into an integer, and its text index. Runs of non-letters become one space."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), " ", ""
    )
    char_codes, offsets = code_points(padded)
    letter_lookup = np.bincount(char_codes) > 0
    letter_lookup[letter_lookup] = [
        chr(code).isalpha() for code in np.flatnonzero(letter_lookup)
    ]
    is_letter = letter_lookup[char_codes]
    text_starts = offsets[:-1]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[text_starts] = True
    symbols = np.where(is_letter, char_codes, ord(" "))[keep_mask].astype(np.int64)
    n_symbols = np.add.reduceat(keep_mask, text_starts, dtype=np.int64)
    n_ngrams = np.maximum(n_symbols - NGRAM_SIZE + 1, 0)
    ngrams = sum(
        np.roll(symbols, -pos) << _LETTER_BITS * pos for pos in range(NGRAM_SIZE)
    )
    return ngrams[
        concat_ranges(np.cumsum(n_symbols) - n_symbols, n_ngrams)
    ], parent_indices(n_ngrams)


def _count_ngrams(
    ngrams: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (n-gram, group id) pairs and their counts, with equal n-grams adjacent."""
    encoded = pa.array(ngrams).dictionary_encode()
    ngram_indices, group_ids, counts = count_pairs(
        encoded.indices.to_numpy(), group_ids
    )
    return encoded.dictionary.to_numpy()[ngram_indices], group_ids, counts


def _bundle(
    ngrams: np.ndarray,
    group_ids: np.ndarray,
    counts: np.ndarray,
    n_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Sum the weighted n-gram vectors per group. Integer weights make the result independent of summation order."""
    weights = np.round(4 * np.sqrt(counts))
    starts, sizes = find_runs(ngrams)
    bundles = np.zeros((n_groups, dimensions))
    for offset in range(0, len(starts), _NGRAMS_PER_BATCH):
        run_starts = starts[offset : offset + _NGRAMS_PER_BATCH]
        run_sizes = sizes[offset : offset + _NGRAMS_PER_BATCH]
        batch_slice = slice(run_starts[0], run_starts[-1] + run_sizes[-1])
        weight_matrix = np.zeros((n_groups, len(run_starts)), np.float32)
        weight_matrix[group_ids[batch_slice], parent_indices(run_sizes)] = weights[
            batch_slice
        ]
        bundles += weight_matrix @ _bind(ngrams[run_starts], dimensions)
    return bundles


def _bind(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the n-gram vectors. Signs are bit-packed, so multiplication is XOR; rotation is one byte per position."""
    letters = (
        ngrams[:, None] >> _LETTER_BITS * np.arange(NGRAM_SIZE)
        & (1 << _LETTER_BITS) - 1
    )
    alphabet, letter_ids = np.unique(letters, return_inverse=True)
    digests = b"".join(
        hashlib.shake_128(chr(letter).encode()).digest(-(-dimensions // 8))
        for letter in alphabet
    )
    vectors = np.frombuffer(digests, np.uint8).reshape(len(alphabet), -1)
    bound = np.bitwise_xor.reduce(
        [np.roll(vectors, pos, axis=1)[letter_ids[:, pos]] for pos in range(NGRAM_SIZE)]
    )
    return (
        1 - 2 * np.unpackbits(bound, axis=1, count=dimensions).view(np.int8)
    ).astype(np.float32)


def _count_ngrams_by_language(chunk: pa.RecordBatch) -> tuple:
    languages = chunk["lang"].dictionary_encode()
    ngrams, text_indices = _extract_ngrams(chunk["text"])
    ngrams, lang_indices, counts = _count_ngrams(
        ngrams, languages.indices.to_numpy()[text_indices]
    )
    return languages.dictionary.take(lang_indices), ngrams, counts


def _bundle_language(dimensions: int, rows: Iterator[dict]) -> Iterator[tuple]:
    language, vector = None, np.zeros(dimensions)
    while batch := list(islice(rows, _NGRAMS_PER_BATCH)):
        language = batch[0]["lang"]
        ngrams, counts = np.array([(row["gram"], row["count"]) for row in batch]).T
        vector += _bundle(ngrams, np.zeros(len(batch), int), counts, 1, dimensions)[0]
    yield language, vector


def _sum_partial_vectors(parts: Iterator[dict]) -> Iterator[tuple]:
    languages, vectors = zip(*((part["lang"], part["vector"]) for part in parts))
    yield languages[0], np.sum(vectors, axis=0)


def _predict_languages(profiles: LanguageProfiles, texts: pa.Array) -> tuple:
    if not profiles.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    lang_indices, scores = [], []
    for offset in range(0, len(texts), _TEXTS_PER_BATCH):
        vectors = text_vectors(
            texts.slice(offset, _TEXTS_PER_BATCH), profiles.prototypes.shape[1]
        )
        similarities = np.round(_normalize_rows(vectors) @ profiles.prototypes.T, 9)
        lang_indices.append(
            np.where(
                vectors.any(axis=1),
                similarities.argmax(axis=1),
                len(profiles.languages),
            )
        )
        scores.append(similarities.max(axis=1).clip(0, 1))
    return pa.array([*profiles.languages, UNDETERMINED]).take(
        np.concatenate(lang_indices)
    ), np.concatenate(scores)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
