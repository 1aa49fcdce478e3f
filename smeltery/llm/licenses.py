"""Detect license texts and notices using conditional compression.

The text around each keyword in `cues` is a candidate block. Each block is compressed once per template, using the
template as a raw Zstandard dictionary: the more bytes saved, the more of the template the block contains. Templates
are then aligned with the block word by word, in rank order, until a few are verified, and the best match is selected.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial
from itertools import islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from smeltery.llm.license_templates import LICENSE_KEYWORDS, TEMPLATES, LicenseTemplate
from smeltery.llm.ragged import merge_spans
from smeltery.llm.tasks import add_columns

TOP_K_TEMPLATES = 5
MAX_NOTICE_WORDS = 16
WORDS_PER_DIFFERENCE = 10

# Lower levels do not search the last bytes of a block, which may be the only difference between two notices.
_COMPRESSION_LEVEL = 13
_WORD = re.compile(r"[^\W_]+")
_SCHEMA = (
    "licenses array<string>, findings array<struct<license: string, start: long, end: long, saved_bytes: long, "
    "verbatim: boolean, differences: array<struct<expected: string, found: string>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Add `licenses` (sorted and distinct) and `findings` (in text order). Both are empty for a null or empty text.

    Each finding contains the `license`, the character span `start:end`, `saved_bytes`, and the `differences` from the
    template; `verbatim` is true if there are none. Case, punctuation and line breaks are ignored. At most one word in
    `WORDS_PER_DIFFERENCE` may differ, so short notices must match verbatim. When matches overlap, the template that
    matches more words takes precedence, with ties going to the one listed first.

    Long texts are scanned in full. Each input row produces one output row, including duplicates, and empty input
    produces empty output. Other columns are preserved unless an output column has the same name.
    """
    for template in templates:
        if not any(keyword in template.text.lower() for keyword in cues):
            raise ValueError(
                f"A template of {template.license} has none of the cues, so it could never be found"
            )
    return add_columns(
        docs, "text", partial(_scan, tuple(templates), tuple(cues)), _SCHEMA
    )


def _scan(
    templates: Sequence[LicenseTemplate], cues: Sequence[str], texts: pa.Array
) -> tuple:
    scanner = LicenseScanner(templates, cues)
    findings = [scanner.findings(text or "") for text in texts.to_pylist()]
    return [
        sorted({finding["license"] for finding in doc_findings})
        for doc_findings in findings
    ], findings


class LicenseScanner:
    """Scans texts for licenses within a single task.

    In a long block, the few bytes saved by a short template are lost in entropy coding noise. Short notices and full
    paragraphs are therefore ranked separately, each with a suitable block size.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        cues: Sequence[str] = LICENSE_KEYWORDS,
    ):
        self._cues = cues
        self._cue = re.compile("|".join(map(re.escape, cues)), re.IGNORECASE)
        notices = [
            template
            for template in templates
            if len(_tokenize(template.text)) <= MAX_NOTICE_WORDS
        ]
        paragraphs = [template for template in templates if template not in notices]
        self._rankers = [
            _Ranker(group, self._cue) for group in (paragraphs, notices) if group
        ]

    def findings(self, text: str) -> list[dict]:
        """Return the verified, non-overlapping matches in a text."""
        lower_text = text.lower()
        if not any(keyword in lower_text for keyword in self._cues):
            return []
        keyword_spans = np.array(
            [hit.span() for hit in self._cue.finditer(text)], int
        ).reshape(-1, 2)
        is_covered = np.zeros(len(text), bool)
        selected = []
        matches = [
            match
            for ranker in self._rankers
            for match in ranker.matches(text, keyword_spans)
        ]
        for match in sorted(matches, key=_match_sort_key):
            if not is_covered[match.start : match.end].any():
                is_covered[match.start : match.end] = True
                selected.append(match)
        selected.sort(key=attrgetter("start"))
        return [
            match._asdict() | {"verbatim": not match.differences} for match in selected
        ]


class _Match(NamedTuple):
    """A template aligned with the span `start:end`. `merit` is its score: matching words minus differing words."""

    merit: int
    template: int
    license: str
    start: int
    end: int
    saved_bytes: int
    differences: list[tuple[str, str]]


class _Ranker:
    """Ranks and matches templates of similar length, using one compressor per template."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], keyword_pattern: re.Pattern
    ):
        self._templates = templates
        self._wordings = [_tokenize(template.text) for template in templates]
        # Use twice the longest keyword-free span of any template, to allow for comment markers and edits.
        self._reach = 2 * max(
            len(part)
            for template in templates
            for part in keyword_pattern.split(template.text)
        )
        self._stride = 2 * max(map(len, self._wordings))
        self._plain = _build_compressor([])
        self._primed = [
            _build_compressor(template_words) for template_words in self._wordings
        ]

    def matches(self, text: str, cues: np.ndarray) -> Iterator[_Match]:
        """Yield the best verified match in each block, then search the remaining words on either side of it.

        Long blocks are split into overlapping windows so that every match fits entirely within one window.
        """
        for block in zip(
            *merge_spans(
                np.maximum(cues[:, 0] - self._reach, 0), cues[:, 1] + self._reach
            )
        ):
            tokens = list(_WORD.finditer(text, *block))
            starts = range(0, max(len(tokens) - self._stride, 1), self._stride)
            windows = [tokens[start : start + 2 * self._stride] for start in starts]
            while windows:
                window = windows.pop()
                words = [token[0].lower() for token in window]
                verified = filter(
                    None,
                    (
                        self._align(idx, saved, words)
                        for idx, saved in self._ranking(words)
                    ),
                )
                if best := min(
                    islice(verified, TOP_K_TEMPLATES), key=_match_sort_key, default=None
                ):
                    yield best._replace(
                        start=window[best.start].start(), end=window[best.end - 1].end()
                    )
                    windows += [window[: best.start], window[best.end :]]

    def _ranking(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return (template index, bytes saved) for each template that improves compression, largest saving first."""
        block = _words_to_bytes(words)
        baseline_size = len(self._plain.compress(block))
        savings = [
            (idx, baseline_size - len(compressor.compress(block)))
            for idx, compressor in enumerate(self._primed)
        ]
        return sorted(
            (saving for saving in savings if saving[1] > 0),
            key=lambda saving: -saving[1],
        )

    def _align(
        self, template_idx: int, saved_bytes: int, words: list[str]
    ) -> _Match | None:
        """Align a template with the words around its longest exact match. Positions are word offsets."""
        template_words = self._wordings[template_idx]
        max_diffs = len(template_words) // WORDS_PER_DIFFERENCE
        if len(set(template_words).difference(words)) > max_diffs:
            return None
        anchor = SequenceMatcher(
            None, template_words, words, autojunk=False
        ).find_longest_match()
        window_start = max(anchor.b - anchor.a - max_diffs, 0)
        window = words[
            window_start : anchor.b - anchor.a + len(template_words) + max_diffs
        ]
        blocks = SequenceMatcher(
            None, template_words, window, autojunk=False
        ).get_matching_blocks()[:-1]
        gaps = [
            (template_words[a.a + a.size : b.a], window[a.b + a.size : b.b])
            for a, b in pairwise(blocks)
        ]
        gaps = [
            (template_words[: blocks[0].a], []),
            *gaps,
            (template_words[blocks[-1].a + blocks[-1].size :], []),
        ]
        n_diffs = sum(max(map(len, gap)) for gap in gaps)
        if n_diffs > max_diffs:
            return None
        return _Match(
            merit=sum(block.size for block in blocks) - n_diffs,
            template=template_idx,
            license=self._templates[template_idx].license,
            start=window_start + blocks[0].b,
            end=window_start + blocks[-1].b + blocks[-1].size,
            saved_bytes=saved_bytes,
            differences=[
                (" ".join(expected), " ".join(found))
                for expected, found in gaps
                if expected or found
            ],
        )


def _match_sort_key(match: _Match) -> tuple[int, int, int]:
    return -match.merit, match.template, match.start


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _words_to_bytes(words: Sequence[str]) -> bytes:
    return " ".join(["", *words, ""]).encode()


def _build_compressor(dictionary_words: Sequence[str]) -> zstandard.ZstdCompressor:
    """Build a compressor that uses the words as a raw dictionary, padded to the required minimum of eight bytes."""
    content = _words_to_bytes(dictionary_words).rjust(8, b"\0")
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=dictionary)
