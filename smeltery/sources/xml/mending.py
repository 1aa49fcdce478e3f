"""Mending the markup of one damaged XML document inside a task."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from smeltery.sources.xml.parsing import (
    PathExtractor,
    child_rows,
    find_first_parse_error,
    fragment_values,
)

_TOKEN = re.compile(
    r"""(?P<skipped><!--.*?(?:-->|\Z)|<\?.*?(?:\?>|\Z))
      | (?P<cdata><!\[CDATA\[.*?\]\]>)
      | </(?P<end>[^\W\d][\w.:-]*)\s*>
      | <(?P<start>[^\W\d][\w.:-]*)(?:\s+[\w.:-]+\s*=\s*(?:"[^"<]*"|'[^'<]*'))*\s*/?>
      | (?P<torn><!\[CDATA\[.*|<[^<>]*\Z)
      | (?P<text><?[^<]+|<)""",
    re.DOTALL | re.VERBOSE,
)
BARE_AMPERSAND = r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)"
# How records are found in a file that does not parse: comments go, and the text is cut before every start tag.
COMMENT = r"(?s)<!--.*?-->|(<!--.*)"
BEFORE_RECORD = "(?=<Transaction>|<Entry>)"
LEADING_RECORD = r"(?s)\A<(Transaction|Entry)>.*?</\1\s*>"

_ILLEGAL_CHARACTER = re.compile("[^\t\n\r -\ud7ff\ue000-\ufffd\U00010000-\U0010ffff]")
_CHARACTER_REFERENCE = re.compile("&#(?:([0-9]+)|x([0-9A-Fa-f]+));")
_ATTRIBUTE = re.compile(r"""\s+([\w.:-]+)\s*=\s*(?:"[^"]*"|'[^']*')""")


def mend_records(
    data: bytes,
    parents: Mapping[str, Sequence[str]],
    record_tags: Sequence[str],
    fields: PathExtractor,
) -> Iterator[tuple[str, int, bool]]:
    """Like `mend`, but no record is lost that is well-formed by itself.

    Mending the whole file keeps what its records share. If that fails, each record is mended on its own. An intact
    record that is still missing, for example behind a comment that never ends, is added at the end.
    """
    pieces = re.split(
        BEFORE_RECORD, re.sub(COMMENT, r"\1", data.decode(errors="replace"))
    )
    mended = list(repair_xml(data, parents))
    if find_first_parse_error(mended[0][0].encode()) and len(pieces) > 1:
        apart = (
            next(repair_xml(f"<SalesData>{piece}".encode(), parents))
            for piece in pieces[1:]
        )
        mended = [
            part for part in apart if not find_first_parse_error(part[0].encode())
        ]
    text = "".join(part[0] for part in mended)

    reading = {
        "record_tags": record_tags,
        "fields": fields,
        "item_path": "/",
        "item_fields": None,
    }
    rows = (
        ()
        if find_first_parse_error(text.encode())
        else child_rows(text.encode(), **reading)
    )
    loaded = Counter(
        own or top for tag, _, own, top, _ in rows if tag in (*record_tags, "")
    )
    added = []
    for record in filter(None, (re.match(LEADING_RECORD, piece) for piece in pieces)):
        for values in fragment_values(record[0].encode(), fields):
            loaded[values] -= 1
            if loaded[values] < 0:
                added.append(f"<SalesData>{record[0]}</SalesData>")
    yield "".join([text, *added]), sum(part[1] for part in mended), any(
        part[2] for part in mended
    )


def repair_xml(
    data: bytes, parents: Mapping[str, Sequence[str]]
) -> Iterator[tuple[str, int, bool]]:
    """Yield (mended text, number of end tags added, whether a value that may be cut short was dropped).

    An element without an end tag ends before the first tag that cannot be its child according to `parents`.
    Stray end tags, repeated attributes, characters that XML forbids and anything outside the elements go, and stray
    `&` and `<` are escaped.
    """
    text = _ILLEGAL_CHARACTER.sub("", data.decode(errors="replace"))
    unclosed = _find_unclosed_tags(text)
    containers = {tag for tags in parents.values() for tag in tags}
    parts, opened, n_closed = [], [], 0

    def close_innermost() -> None:
        nonlocal n_closed
        n_closed += 1
        if parts[-1].rstrip(" \t").endswith("\n"):
            parts[-1] = parts[-1].rstrip(" \t").rstrip("\r\n")
        parts.append(f"</{opened.pop()['start']}>")

    def can_hold(outer: str, inner: str) -> bool:
        return (
            outer in parents[inner]
            if inner in parents
            else outer in containers or outer not in parents
        )

    open_value_at = None
    for token in _TOKEN.finditer(text):
        if token["start"]:
            while (
                opened
                and opened[-1].start() in unclosed
                and not can_hold(opened[-1]["start"], token["start"])
            ):
                close_innermost()
            is_empty = token[0].endswith("/>")
            open_value_at = (
                None if is_empty or token["start"] in containers else len(parts)
            )
            parts.append(_sanitize_references(_deduplicate_attributes(token[0])))
            if not is_empty:
                opened.append(token)
        elif token["end"] and any(
            start["start"] == token["end"] for start in reversed(opened)
        ):
            while opened[-1]["start"] != token["end"]:
                close_innermost()
            opened.pop()
            parts.append(token[0])
            open_value_at = None
        elif token["torn"] and token[0].startswith("</"):
            open_value_at = None
        elif opened and (token["cdata"] or token["text"]):
            escaped = (
                _sanitize_references(token[0])
                .replace("<", "&lt;")
                .replace("]>", "]&gt;")
            )
            parts.append(token["cdata"] or escaped)

    # An amount of 12 may be the start of 1250.00, so a value that runs into the end of the file is not loaded.
    if open_value_at is not None:
        del parts[open_value_at:]
        opened.pop()
    while opened:
        close_innermost()
    yield "".join(parts), n_closed, open_value_at is not None


def _sanitize_references(text: str) -> str:
    def if_legal(reference: re.Match) -> str:
        digits = (reference[1] or reference[2]).lstrip("0")[:8] or "0"
        point = int(digits, 10 if reference[1] else 16)
        return (
            reference[0]
            if point <= 0x10FFFF and not _ILLEGAL_CHARACTER.match(chr(point))
            else ""
        )

    return _CHARACTER_REFERENCE.sub(if_legal, re.sub(BARE_AMPERSAND, "&amp;", text))


def _deduplicate_attributes(start_tag: str) -> str:
    """The tag with only the first attribute of each name."""
    first = {}
    return _ATTRIBUTE.sub(
        lambda found: found[0] if first.setdefault(found[1], found) is found else "",
        start_tag,
    )


def _find_unclosed_tags(text: str) -> set[int]:
    """The offsets of start tags that no end tag matches."""
    opened, unclosed = [], set()
    for token in _TOKEN.finditer(text):
        if token["start"] and not token[0].endswith("/>"):
            opened.append(token)
        elif token["end"] and any(
            start["start"] == token["end"] for start in reversed(opened)
        ):
            while (start := opened.pop())["start"] != token["end"]:
                unclosed.add(start.start())
    return unclosed | {start.start() for start in opened}
