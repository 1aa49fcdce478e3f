"""Reading one XML document inside a task. Of a large one, only a few records are held as a tree at any time."""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import chain
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
    tostring,
)
from xml.parsers import expat

_MAX_IN_MEMORY_TREE_BYTES = 2**20
_CHUNK_BYTES = 16_384
_NAMESPACE = re.compile(rb"xml(?:ns|:)")
_START_TAG = re.compile(rb"<[^!?/]")
_MULTIPLE_ROOTS_ERROR_CODE = expat.errors.codes[
    expat.errors.XML_ERROR_JUNK_AFTER_DOC_ELEMENT
]


class PathExtractor:
    """Paths such as `Items/Item/UnitPrice/@currency`, read together so that the steps they share are taken once."""

    def __init__(self, paths: Iterable[str]):
        self._steps: dict[tuple[int, str], int] = {}
        self._ends: list[tuple[int, str]] = []
        for path in paths:
            tags, _, attribute = path.partition("@")
            step = 0
            for tag in filter(None, tags.split("/")):
                step = self._steps.setdefault((step, tag), len(self._steps) + 1)
            self._ends.append((step, attribute))
        self.first_tags = {tag for previous, tag in self._steps if previous == 0}

    def read(self, element: Element) -> tuple[str | None, ...]:
        """The text at each path under the element, or None where there is nothing."""
        found = [element]
        for previous, tag in self._steps:
            found.append(None if found[previous] is None else found[previous].find(tag))
        texts = []
        for step, attribute in self._ends:
            if (end := found[step]) is None:
                texts.append(None)
            elif attribute:
                texts.append(end.get(attribute))
            else:
                texts.append("".join(end.itertext()) if len(end) else end.text or "")
        return tuple(texts)


def find_first_parse_error(
    data: bytes, builder: TreeBuilder | None = None
) -> str | None:
    """What makes the document malformed and where, or None if it parses."""
    try:
        for _ in _parse([data], builder):
            pass
    except ValueError as fault:
        return str(fault)
    return None


def child_rows(
    data: bytes,
    context: str | None = None,
    *,
    record_tags: Sequence[str],
    fields: PathExtractor,
    item_path: str,
    item_fields: PathExtractor | None,
) -> Iterator[tuple]:
    """(tag, position among that tag, own values, top-level element's values, items) per top-level element's child.

    A top-level element that has fields but no child tagged as a record adds a row for itself, tagged ''. With its
    `context`, a part from `cut_document` gives the rows that its children have in the whole file.
    """
    list_tag, item_tag = item_path.split("/")

    def items(element: Element) -> list[tuple]:
        holder = element.find(list_tag) if item_fields else None
        return (
            []
            if holder is None
            else [item_fields.read(item) for item in holder.findall(item_tag)]
        )

    place = json.loads(context or "{}")
    positions = Counter(place.get("positions"))
    rows = []
    first_of_tag = {}
    for top, child in _iter_children(data):
        if child is not None:
            first_of_tag.setdefault(child.tag, child)
            rows.append((child.tag, fields.read(child), items(child)))
            continue
        if "outline" in place:
            first_of_tag = {
                first.tag: first
                for _, first in _iter_children(place["outline"].encode())
                if first is not None
            }
        top[:] = first_of_tag.values()
        is_record = (
            first_of_tag.keys() & fields.first_tags
            and first_of_tag.keys().isdisjoint(record_tags)
        )
        if is_record and not place.get("continued"):
            rows.append(("", None, items(top)))
        shared = fields.read(top)
        for tag, own, own_items in rows:
            yield tag, positions[tag], own, shared, own_items
            positions[tag] += 1
        rows, first_of_tag = [], {}


def fragment_values(data: bytes, fields: PathExtractor) -> Iterator[tuple]:
    """The values under a fragment's element if it is one well-formed element, and nothing otherwise."""
    builder = TreeBuilder()
    fragment = builder.start("fragment", {})
    if find_first_parse_error(data, builder) is None and len(fragment) == 1:
        yield fields.read(fragment[0])


def path_counts(data: bytes, context: str | None = None) -> Iterator[tuple[str, int]]:
    """How often each element path and attribute path occurs in the document. An element that is cut counts once."""
    counts = Counter()
    continued = json.loads(context or "{}").get("continued")
    for top, child in _iter_children(data):
        if child is None and continued:
            continue
        pending = [
            (
                ("", Element(top.tag, top.attrib))
                if child is None
                else (f"/{top.tag}", child)
            )
        ]
        while pending:
            above, element = pending.pop()
            path = f"{above}/{element.tag}"
            counts[path] += 1
            for name in element.keys():
                counts[f"{path}/@{name}"] += 1
            pending += [(path, below) for below in element]
    return iter(counts.items())


def split_document(
    pieces: Iterable[bytes], part_bytes: int
) -> Iterator[tuple[str, dict, bool, int | None, str | None]]:
    """Stream a file's markup into well-formed parts of about `part_bytes`, cut between children.

    Yields (text, the number of earlier children by tag, whether its top-level element is continued in the next part,
    that element's number if it is cut, and with its last part its outline: the element with the first child of each
    tag). Raises ValueError if the text from the first `<` to the last `>` does not parse.
    """
    seen, before, number = Counter(), {}, 0
    finished, children, first_of_tag, size, is_cut = [], [], {}, 0, False
    for top, child in _stream_children(_trim_to_markup(pieces)):
        if child is not None:
            children.append((child.tag, _serialize_element(child)))
            first_of_tag.setdefault(*children[-1])
            size += len(children[-1][1])
            if size < part_bytes:
                continue
            if finished:
                yield "".join(finished), before, False, None, None
                finished, before = [], dict(seen)
            is_cut = True
        finished.append(_serialize_element(top, [text for _, text in children]))
        seen.update(tag for tag, _ in children)
        children, size = [], size + 2 * len(top.tag)
        if is_cut or size >= part_bytes:
            outline = (
                _serialize_element(top, first_of_tag.values())
                if is_cut and child is None
                else None
            )
            yield "".join(finished), before, child is not None, (
                number if is_cut else None
            ), outline
            finished, before, size = [], dict(seen), 0
        if child is None:
            first_of_tag = {}
            is_cut = False
            number = number + 1
    if finished:
        yield "".join(finished), before, False, None, None


def _trim_to_markup(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The bytes from the first `<` to the last `>`."""
    held, has_begun = [], False
    for piece in pieces:
        if not has_begun:
            piece = b"".join(piece.partition(b"<")[1:])
            has_begun = bool(piece)
        closed, mark, rest = piece.rpartition(b">")
        if mark:
            yield b"".join([*held, closed, mark])
            held = []
        held.append(rest)


def _serialize_element(element: Element, children: Iterable[str] | None = None) -> str:
    """The element as text; with `children`, its tags around those instead of its own content."""
    if children is not None:
        bare = tostring(
            Element(element.tag, element.attrib), "unicode", short_empty_elements=False
        )
        return bare.replace("></", f">{''.join(children)}</", 1)
    element.tail = None
    return tostring(element, "unicode").replace("\r", "&#13;")


def _iter_children(data: bytes) -> Iterator[tuple[Element, Element | None]]:
    """(top-level element, finished child) in document order, and (top-level element, None) at its end."""
    if len(data) <= _MAX_IN_MEMORY_TREE_BYTES and not _NAMESPACE.search(data):
        # Twice as fast for the usual document, but it would rename tags by namespace and refuses a second root.
        with suppress(ParseError):
            top = fromstring(data, XMLParser(encoding="utf-8"))
            return ((top, child) for child in [*top, None])
    return _stream_children([data])


def _stream_children(
    pieces: Iterable[bytes],
) -> Iterator[tuple[Element, Element | None]]:
    builder = TreeBuilder()
    document = builder.start("document", {})
    for finished in _parse(pieces, builder):
        complete = slice(None) if finished else slice(-1)
        for top in document[complete]:
            yield from ((top, child) for child in [*top, None])
        del document[complete]
        for top in document:
            yield from ((top, child) for child in top[:-1])
            del top[:-1]


def _parse(
    pieces: Iterable[bytes], builder: TreeBuilder | None = None
) -> Iterator[bool]:
    """Feed a document to expat, yielding False after each chunk and True at the end. Pieces must end between tags.

    Where expat objects to a second top-level element, a new parser takes over from there.
    """
    parser, data = _create_parser(builder), b""
    # Where the parser began, counted from the start of the current piece, and how many lines came before that piece.
    origin = earlier_lines = 0
    for piece in chain(pieces, [None]):
        if piece is not None:
            origin = origin - len(data)
            earlier_lines = earlier_lines + data.count(b"\n")
            data = piece
        start = 0 if piece is not None else len(data)
        while True:
            try:
                for offset in range(start, len(data), _CHUNK_BYTES):
                    parser.Parse(data[offset : offset + _CHUNK_BYTES])
                    yield False
                parser.Parse(b"", piece is None)
                break
            except expat.ExpatError as error:
                start = max(origin + max(parser.ErrorByteIndex, 0), 0)
                if error.code != _MULTIPLE_ROOTS_ERROR_CODE or not _START_TAG.match(
                    data, start
                ):
                    line = earlier_lines + data.count(b"\n", 0, start) + 1
                    column = (
                        len(
                            data[data.rfind(b"\n", 0, start) + 1 : start].decode(
                                errors="replace"
                            )
                        )
                        + 1
                    )
                    raise ValueError(
                        f"{expat.ErrorString(error.code)} at line {line}, column {column}"
                    ) from None
                parser, origin = _create_parser(builder), start
    yield True


def _create_parser(builder: TreeBuilder | None) -> "expat.XMLParserType":
    parser = expat.ParserCreate("utf-8")
    if builder is not None:
        parser.buffer_text = True
        parser.StartElementHandler = builder.start
        parser.EndElementHandler = builder.end
        parser.CharacterDataHandler = builder.data
    return parser
