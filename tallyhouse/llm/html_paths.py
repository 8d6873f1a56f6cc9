"""Parse a web page into text nodes, each with its tag path from the root. Tolerates unclosed and unmatched tags."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: void (no content), invisible (never rendered as text) and inline.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = _INVISIBLE_TAGS | set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)

# Elements with an optional end tag, mapped to (open siblings they implicitly close, containers that limit the scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class TagPath:
    """A group of elements that share the same sequence of tags and names (class, id and role) from the root."""

    parent: "TagPath | None"
    tag: str
    names: str
    elements: int = 0

    @property
    def inline(self) -> bool:
        return self.tag in _INLINE_TAGS


class TextNode(NamedTuple):
    path: TagPath
    block: int
    text: str


def parse_page(html: str) -> tuple[list[TagPath], list[TextNode]]:
    """Return the tag paths (parents first) and visible text nodes (in page order, character references decoded)."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return [parser.root, *parser.paths.values()], parser.nodes


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = TagPath(None, "body", "", elements=1)
        self.paths: dict[tuple[TagPath, str, str], TagPath] = {}
        self.nodes: list[TextNode] = []
        self._open = [(self.root, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE_TAGS and not self._unseen:
            self._end("p")
            self._block += 1
        elif tag == "a":
            self._end("a")
        siblings, containers = _IMPLIED_END_TAGS.get(tag, ((), ()))
        for sibling in siblings:
            if self._depth(sibling) > max(map(self._depth, containers)):
                self._end(sibling)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        attributes = dict(attrs)
        parent = self._open[-1][0]
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        if (parent, tag, names) not in self.paths:
            self.paths[parent, tag, names] = TagPath(parent, tag, names)
        self.paths[parent, tag, names].elements += 1
        self._depths[tag].append(len(self._open))
        self._open.append(
            (
                self.paths[parent, tag, names],
                self._unseen or is_hidden or tag in _INVISIBLE_TAGS,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._unseen:
            self._block += 1
        self._end(tag)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self.nodes.append(TextNode(self._open[-1][0], self._block, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    @property
    def _unseen(self) -> bool:
        return self._open[-1][1]

    def _depth(self, tag: str) -> int:
        """Return the stack depth of the innermost open element with this tag, or 0 if there is none."""
        return self._depths[tag][-1] if self._depths[tag] else 0

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        depth = self._depth(tag)
        while 0 < depth < len(self._open):
            self._depths[self._open.pop()[0].tag].pop()
