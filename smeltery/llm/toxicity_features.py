"""Dense text features for the toxicity model."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.ragged import lengths_to_offsets, parent_indices
from smeltery.llm.words import NON_SPACE, Words, utf8_bytes

# Common English insults. Insults from other languages and communities are learned from the labels.
INSULTS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "scumbag",
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    *("you", "your", "yours", "yourself", "you're", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "vous", "votre"),
    *("tú", "usted", "ustedes", "vosotros"),
)
# Characters substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”‘’…"

STEM_LENGTHS = range(3, 9)
STEM_MARK = "*"

# Trees break ties between splits by feature order, so the features that generalise best come first.
FEATURES = (
    *(
        "abuse_count",
        "abuse_density",
        "strong_count",
        "strong_density",
        "insult_density",
    ),
    *("second_person_density", "second_person_proximity"),
    *("capital_share", "shouted_word_rate"),
    *("punctuation_share", "exclamation_rate"),
    *("obfuscation_rate", "obfuscated_abuse_rate"),
    "log_words",
)


class Lexicon(NamedTuple):
    """Learned abusive terms. Each is a word, or a stem ending in `STEM_MARK` that matches longer words by prefix."""

    strong: Sequence[str] = ()
    weak: Sequence[str] = ()


class Tokens(NamedTuple):
    """Dictionary-encoded texts: the distinct tokens in raw and normalised forms, and each text's token indices."""

    written: pa.Array
    bare: pa.Array
    plain: pa.Array
    numbers: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize `texts`. `bare` is lowercased and trimmed of punctuation; `plain` also has leetspeak decoded."""
        words = Words.of(texts, NON_SPACE)
        encoded = words.strings().cast(pa.string()).dictionary_encode()
        trimmed = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), PUNCTUATION)
        validity, offsets, data = trimmed.buffers()
        translation = bytes.maketrans(
            "".join(LEETSPEAK_MAP).encode(), "".join(LEETSPEAK_MAP.values()).encode()
        )
        buffers = [
            validity,
            offsets,
            pa.py_buffer(data.to_pybytes().translate(translation)),
        ]
        normalised = pa.Array.from_buffers(trimmed.type, len(trimmed), buffers)
        return cls(
            encoded.dictionary,
            trimmed,
            normalised,
            encoded.indices.to_numpy(),
            words.counts,
        )

    def terms(self) -> list[pa.Array]:
        """Return the normalised tokens, followed by their stems for each of `STEM_LENGTHS`.

        A stem is null unless the token is longer than the stem length.
        """
        lengths = pc.utf8_length(self.plain)
        forms = [self.plain]
        for length in STEM_LENGTHS:
            long_tokens = pc.if_else(pc.greater(lengths, length), self.plain, None)
            forms.append(
                pc.binary_join_element_wise(
                    pc.utf8_slice_codeunits(long_tokens, 0, length), STEM_MARK, ""
                )
            )
        return forms


def text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of `FEATURES` per text. Texts with no words get all zeros."""
    tokens = Tokens.of(texts)
    text_ids = parent_indices(tokens.counts)
    n_words = np.maximum(tokens.counts, 1)

    def sum_by_text(per_token: np.ndarray) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(per_token.take(tokens.numbers))[
                lengths_to_offsets(tokens.counts)
            ]
        )

    terms = pa.array([*lexicon.strong, *lexicon.weak], pa.string())
    first_match = np.min(
        [
            pc.index_in(form, terms).fill_null(len(terms)).to_numpy()
            for form in tokens.terms()
        ],
        0,
    )
    is_insult = _is_in(tokens.plain, INSULTS)
    is_pronoun = _is_in(tokens.bare, SECOND_PERSON)
    is_strong = is_insult | (first_match < len(lexicon.strong))
    is_abusive = is_insult | (first_match < len(terms))
    is_obfuscated = _matches_pattern(
        tokens.bare, r"\pL[\d@$*!]+\pL|^[\d@$]\pL\pL\pL|^(\pL[._-]){3}"
    )
    is_all_caps = np.asarray(pc.utf8_is_upper(tokens.written)) & (
        np.asarray(pc.utf8_length(tokens.bare)) > 2
    )
    n_bytes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1)

    n_abusive = sum_by_text(is_abusive)
    n_strong = sum_by_text(is_strong)
    columns = [
        n_abusive,
        n_abusive / n_words,
        n_strong,
        n_strong / n_words,
        sum_by_text(is_insult) / n_words,
    ]
    columns += [
        sum_by_text(is_pronoun) / n_words,
        _abuse_pronoun_proximity(
            is_abusive[tokens.numbers], is_pronoun[tokens.numbers], text_ids, len(texts)
        ),
    ]
    columns += [
        _ascii_counts(texts, string.ascii_uppercase) / n_bytes,
        sum_by_text(is_all_caps) / n_words,
    ]
    columns += [
        _ascii_counts(texts, string.punctuation) / n_bytes,
        _ascii_counts(texts, "!") / n_words,
    ]
    columns += [
        sum_by_text(is_obfuscated) / n_words,
        sum_by_text(is_obfuscated & is_abusive) / n_words,
        np.log1p(tokens.counts),
    ]
    return np.column_stack(columns)


def _is_in(tokens: pa.Array, terms: Sequence[str]) -> np.ndarray:
    return np.asarray(pc.is_in(tokens, pa.array(terms, pa.string())))


def _matches_pattern(tokens: pa.Array, pattern: str) -> np.ndarray:
    """Return a mask of the tokens that match `pattern`. Purely alphabetic tokens are skipped."""
    mask = ~np.asarray(pc.utf8_is_alpha(tokens))
    mask[mask] = np.asarray(pc.match_substring_regex(tokens.filter(mask), pattern))
    return mask


def _ascii_counts(texts: pa.Array, chars: str) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    positions = np.flatnonzero(
        np.frombuffer(
            data.translate(bytes(chr(byte) in chars for byte in range(256))), bool
        )
    )
    return np.diff(np.searchsorted(positions, offsets))


def _abuse_pronoun_proximity(
    is_abusive: np.ndarray, is_pronoun: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's inverse minimum word distance between an abusive term and a second-person pronoun.

    Texts with no such pair get 0.
    """
    positions = np.flatnonzero(is_abusive | is_pronoun)
    left, right = positions[:-1], positions[1:]
    is_mixed_pair = (is_pronoun[left] != is_pronoun[right]) & (
        text_ids[left] == text_ids[right]
    )
    proximity = np.zeros(n_texts)
    np.maximum.at(
        proximity, text_ids[right[is_mixed_pair]], 1 / (right - left)[is_mixed_pair]
    )
    return proximity
