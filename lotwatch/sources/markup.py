"""Element lookup for a single HTML snapshot. Spark's ``xpath`` functions accept only well-formed XML."""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import pairwise

_SPACE = r"\t\n\f\r "
_ATTRIBUTES = rf"""(?:[^>=]++|=[{_SPACE}]*+(?:"[^"]*+"|'[^']*+')?)*+"""

# Markup that can follow "<". Only tags capture a name (prefixed with "/" for end tags); the rest is skipped.
_MARKUP = rf"""
    (?i:script(?=[{_SPACE}/>]).*?(?:</script[^>]*>|\Z)|style(?=[{_SPACE}/>]).*?(?:</style[^>]*>|\Z))
  | (?P<name>/?[a-zA-Z][^{_SPACE}/>]*+) (?P<attributes>{_ATTRIBUTES}) >
  | !--(?:-?>|.*?-->|.*)
  | [!?/][^>]*>
  | [!?/a-zA-Z].*
"""

# Fast path: pages are mostly well-formed two-cell rows. Matching each as one token halves the parse time.
_CLASS = r"""(?:[ ]class="[^"]*+")?+"""
_INLINE = rf"[^<]*+(?:<(?:b>[^<]*+</b|span{_CLASS}>[^<]*+</span|!--[^>-]++--)>[^<]*+)*+"
_WELL_FORMED_ROW = rf"""
    tr{_CLASS}> [^<]*+ <td{_CLASS}(?:[ ]style="(?P<style>[^"&]*+)")?> (?P<first>{_INLINE}) </td>
    [^<]*+ <td{_CLASS}> (?P<second>{_INLINE}) </td> [^<]*+ </tr>
"""

_TAG = re.compile(f"<(?:{_MARKUP})", re.DOTALL | re.VERBOSE)
_TOKEN = re.compile(f"<(?:{_WELL_FORMED_ROW}|{_MARKUP})", re.DOTALL | re.VERBOSE)
_ATTRIBUTE = re.compile(
    rf"""([^{_SPACE}/=]+)(?:[{_SPACE}]*=[{_SPACE}]*(?:"([^"]*)"|'([^']*)'|([^{_SPACE}]*)))?"""
)
_SPACES = re.compile(f"[{_SPACE}]+")
_UNNORMALIZED_SPACE = re.compile(f"[{_SPACE}](?:[{_SPACE}]+|(?<! ))")
_LONG_CODE_POINT = re.compile("&#([0-9]{8,})")

# Markup inside textarea and title is literal text. The first pattern checks whether a page has any.
_HAS_LITERAL_MARKUP = re.compile(r"<(textarea|title)[^<]*+<(?!/\1>)", re.IGNORECASE)
_LITERAL_OR_TAG = re.compile(
    rf"""<(?:(?i:(?P<box>textarea|title) (?=[{_SPACE}/>]) {_ATTRIBUTES} >
        (?P<literal>.*?) (?=</(?P=box)[{_SPACE}/>]|\Z)) | {_MARKUP})""",
    re.DOTALL | re.VERBOSE,
)

_ROW_TOKEN = "whole row"
_VOID_TAGS = {
    *"area base br col embed hr img input link meta source track wbr".split(),
    _ROW_TOKEN,
}

# Elements that implicitly close an open paragraph, per the HTML standard.
_BLOCK_TAGS = set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul""".split()
)

# Other elements with optional end tags, mapped to (siblings they implicitly close, possible parents).
_CELLS = ("td", "th")
_SECTIONS = ("thead", "tbody", "tfoot")
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_CELLS, (_CELLS, ("tr", "table"))),
    **dict.fromkeys(("tr", _ROW_TOKEN), (("tr",), (*_SECTIONS, "table"))),
    **dict.fromkeys(_SECTIONS, (_SECTIONS, ("table",))),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl", *_CELLS))),
    "li": (("li",), ("ul", "ol", *_CELLS)),
}

# Scope boundaries that an end tag cannot cross. Only table-related end tags can close a cell.
_CELL_SCOPE = (*_CELLS, "table")
_END_TAG_SCOPES = {
    "table": (),
    **dict.fromkeys((*_CELLS, "tr", *_SECTIONS), ("table",)),
}


def _shorten_code_point(entity: re.Match) -> str:
    """Cap a numeric entity at eight digits (already beyond Unicode), as ``unescape`` raises on thousands of digits."""
    return f"&#{entity[1].lstrip('0')[:8] or 0}"


def _decoded(text: str) -> str:
    text = text.replace("&nbsp;", "\N{NO-BREAK SPACE}")
    return (
        unescape(_LONG_CODE_POINT.sub(_shorten_code_point, text))
        if "&" in text
        else text
    )


def _escape_literal_content(token: re.Match) -> str:
    literal = token["literal"] or ""
    return token[0].removesuffix(literal) + literal.replace("<", "&lt;")


def _extract_text(markup: str) -> str:
    text_nodes = _TAG.split(markup)[:: _TAG.groups + 1]
    return _UNNORMALIZED_SPACE.sub(" ", "".join(map(_decoded, text_nodes))).strip(" ")


class Page:
    """A tokenized HTML page. Each element is identified by the token index of its start tag.

    With ``whole_rows``, well-formed table rows are single tokens, and ``with_class`` does not search inside them.
    """

    def __init__(self, html: str, whole_rows: bool = False):
        if _HAS_LITERAL_MARKUP.search(html):
            html = _LITERAL_OR_TAG.sub(_escape_literal_content, html)
        self._html = html
        self._tokens = list(
            (_TOKEN if whole_rows and "\0" not in html else _TAG).finditer(html)
        )
        self._names = [
            _ROW_TOKEN if token.lastgroup == "second" else (token["name"] or "").lower()
            for token in self._tokens
        ]
        # Among consecutive row tokens, only the first can close another element.
        name_pairs = enumerate(pairwise(["", *self._names]))
        self._tags = [
            tag
            for tag, (previous, name) in name_pairs
            if name and not name == previous == _ROW_TOKEN
        ]
        self._ends = self._find_ends()
        self._parsed: dict[str, dict[str, str]] = {}

    def _find_ends(self) -> list[int]:
        """Return the exclusive end token index of each element, indexed by its start tag."""
        names = self._names
        ends = [len(self._names)] * len(self._names)
        stack = []
        open_by_name = defaultdict(lambda: [-1])

        def find_innermost(tag_names: tuple[str, ...]) -> int:
            return max([open_by_name[name][-1] for name in tag_names], default=-1)

        def close_element(element: int, scope: tuple[str, ...], tag: int) -> None:
            """Close an element and its open descendants, unless one of those descendants is named in ``scope``."""
            if element >= 0 and (
                element == stack[-1] or element > find_innermost(scope)
            ):
                while stack and stack[-1] >= element:
                    ends[open_by_name[names[stack.pop()]].pop()] = tag

        for tag in self._tags:
            name = names[tag]
            if name[0] == "/":
                close_element(
                    open_by_name[name[1:]][-1],
                    _END_TAG_SCOPES.get(name[1:], _CELL_SCOPE),
                    tag,
                )
                continue
            if name in _BLOCK_TAGS:
                close_element(open_by_name["p"][-1], (*_CELL_SCOPE, "button"), tag)
            if name in _IMPLIED_END_TAGS:
                siblings, parents = _IMPLIED_END_TAGS[name]
                close_element(find_innermost(siblings), parents, tag)
            if name in _VOID_TAGS:
                ends[tag] = tag
            else:
                stack.append(tag)
                open_by_name[name].append(tag)
        return ends

    def attributes(self, element: int) -> dict[str, str]:
        """Return the element's decoded attributes by lowercase name, keeping the first of any duplicates."""
        raw_attrs = self._tokens[element]["attributes"]
        if raw_attrs not in self._parsed:
            matches = reversed(_ATTRIBUTE.findall(raw_attrs))
            self._parsed[raw_attrs] = {
                name.lower(): _decoded("".join(value)) for name, *value in matches
            }
        return self._parsed[raw_attrs]

    def text(self, element: int) -> str:
        """Return the element's decoded text content, with ASCII whitespace collapsed to single spaces."""
        end_index = self._ends[element]
        end_offset = (
            self._tokens[end_index].start() if end_index < len(self._tokens) else None
        )
        return _extract_text(self._html[self._tokens[element].end() : end_offset])

    def with_id(self, element_id: str) -> int | None:
        """Return the first element with the given id, or ``None``."""
        return next(
            (
                tag
                for tag in self._mentions(element_id)
                if self.attributes(tag).get("id") == element_id
            ),
            None,
        )

    def with_class(
        self, class_name: str, container: int | None = None
    ) -> Iterator[int]:
        """Yield the elements with the given class, searching ``container`` or, by default, the whole page."""
        candidates = self._mentions(class_name, container)
        return (
            tag
            for tag in candidates
            if class_name in _SPACES.split(self.attributes(tag).get("class", ""))
        )

    def has_rows(self, container: int) -> bool:
        """Return whether ``container`` has any ``tr`` descendants."""
        return any(
            self._names[row] in ("tr", _ROW_TOKEN) for row in self._within(container)
        )

    def rows(self, container: int) -> Iterator[tuple[str, str, str | None] | None]:
        """Yield each ``tr``'s first two cell texts and first cell style, or ``None`` if it has fewer than two cells."""
        # Extract the text of all row tokens in one pass, delimited by NUL, which pages with row tokens never contain.
        row_tokens = [
            self._tokens[row]
            for row in self._within(container)
            if self._names[row] == _ROW_TOKEN
        ]
        cell_texts = iter(
            _extract_text(
                "\0".join([f"{row['first']}\0{row['second']}" for row in row_tokens])
            ).split("\0")
        )
        for row in self._within(container):
            if self._names[row] == _ROW_TOKEN:
                yield next(cell_texts).strip(" "), next(cell_texts).strip(
                    " "
                ), self._tokens[row]["style"]
            elif self._names[row] == "tr":
                cells = self._cells(row)
                yield (
                    (*map(self.text, cells[:2]), self.attributes(cells[0]).get("style"))
                    if len(cells) >= 2
                    else None
                )

    def _within(self, element: int) -> range:
        return range(element + 1, self._ends[element])

    def _cells(self, row: int) -> list[int]:
        """Return the row's ``td`` elements, excluding those of nested tables."""
        cells = []
        for tag in self._within(row):
            if self._names[tag] in _CELLS and (
                not cells or tag >= self._ends[cells[-1]]
            ):
                cells.append(tag)
        return [cell for cell in cells if self._names[cell] == "td"]

    def _mentions(self, substring: str, container: int | None = None) -> Iterator[int]:
        """Yield the start tags whose attributes may contain ``substring``, to avoid parsing the others."""
        for tag in self._tags if container is None else self._within(container):
            raw_attrs = self._tokens[tag]["attributes"]
            if (
                raw_attrs
                and (substring in raw_attrs or "&" in raw_attrs)
                and self._names[tag][0] != "/"
            ):
                yield tag
