"""Parse HTML into text blocks, each with the tag path of its enclosing block elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by layout role. All others are treated as inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote li dt dd td th caption figcaption summary".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog search".split())
_CONTAINER_TAGS = frozenset(
    "article main section div center ul ol dl table thead tbody tfoot tr figure details fieldset hgroup address".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS | {"header"}
_NON_TEXT_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas video audio select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tag -> (open tags it implicitly closes, scope tags that stop the search for them).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"\b(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|menubar|breadcrumbs?|pagination"
    r"|sidebar|side|aside|complementary|widget|related|recommended|share|sharing|social|newsletter|subscribe|signup"
    r"|cookies?|consent|notice|alert|popup|modal|dialog|disclaimer|copyright|footer|foot|contentinfo|masthead"
    r"|comments?|commentlist|reply|replies|respond|discussion)\b"
)
_HEADER_NAME = re.compile(r"\bheader\b")
_ARTICLE_NAME = re.compile(r"\b(?:article|main|post|entry|story)\b")
# Avoid false matches on layout modifiers (`has-sidebar`), topic labels (`tag-social`) and generated names (`c3ad4`).
_IGNORED_NAME = re.compile(
    r"\b(?:(?:has|with|without|no|tag|category)[-_]\S+|[A-Za-z]*\d+[A-Za-z]\w*)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)


class _PathSegment(NamedTuple):
    """Distinguishes an element's path from its siblings' by tag, names (class, id and role) and visibility."""

    tag: str
    names: str = ""
    hidden: bool = False


@dataclass(eq=False)
class TagPath:
    """A path from the root, shared by equivalent elements. The headline and its ancestors get separate paths.

    `frame` is the innermost boilerplate container on the path, such as a menu, sidebar or form.
    """

    tag: str
    parent: "TagPath | None" = None
    holds_headline: bool = False
    in_article: bool = False
    frame: "TagPath | None" = None
    children: dict[tuple, "TagPath"] = field(default_factory=dict)

    def child(self, segment: _PathSegment, headline_tag: str | None) -> "TagPath":
        """Get or create a child element's path. `headline_tag` is set if the element is or contains the headline."""
        if (segment, headline_tag) not in self.children:
            tag = segment.tag
            words = " ".join(
                _NAME_WORD.findall(_IGNORED_NAME.sub("", segment.names))
            ).lower()
            in_article = (
                self.in_article
                or tag in ("article", "main")
                or bool(_ARTICLE_NAME.search(words))
            )
            path = self.children[segment, headline_tag] = TagPath(
                tag, self, bool(headline_tag), in_article
            )
            # A header inside an article is its title, not boilerplate. The main content does not inherit
            # `frame`, because it may be nested in a page-wide form or layout wrapper.
            is_page_header = not in_article and (
                tag == "header" or _HEADER_NAME.search(words)
            )
            if tag != "main" and (tag, headline_tag) != ("article", "h1"):
                is_boilerplate = (
                    is_page_header
                    or tag in _BOILERPLATE_TAGS
                    or segment.hidden
                    or _BOILERPLATE_NAME.search(words)
                )
                path.frame = path if is_boilerplate else self.frame
        return self.children[segment, headline_tag]

    def top_down(self) -> list["TagPath"]:
        """Return this path and its descendants in breadth-first order."""
        paths = [self]
        for path in paths:
            paths.extend(path.children.values())
        return paths


class Block(NamedTuple):
    """A contiguous run of text, with its link character count and the index of its element's parent."""

    path: TagPath
    text: str
    link_chars: int
    parent_no: int


def extract_text_blocks(html: str) -> tuple[TagPath, list[Block]]:
    """Return the root path and visible blocks in document order, with entities decoded and whitespace collapsed."""
    reader = _BlockReader()
    reader.feed(html)
    reader.close()

    paths = _paths(reader, _find_headline(reader, _paths(reader, 0)))
    return paths[0], [
        Block(paths[i], text, link_chars, reader.parents[i])
        for i, text, link_chars in reader.texts
    ]


def _paths(reader: "_BlockReader", headline_index: int) -> list[TagPath]:
    """Build the tag path of each element, ordered by element index."""
    headline_tags, i = {}, headline_index
    while i:
        headline_tags[i], i = reader.steps[headline_index].tag, reader.parents[i]
    paths = [TagPath("body", holds_headline=bool(headline_index))]
    for i in range(1, len(reader.steps)):
        paths.append(
            paths[reader.parents[i]].child(reader.steps[i], headline_tags.get(i))
        )
    return paths


def _find_headline(reader: "_BlockReader", paths: list[TagPath]) -> int:
    """Return the headline's element index, or 0 if there is none.

    Prefers headings outside boilerplate, then those without links (often the site name), then h1 over h2.
    """
    headings = (
        (
            paths[i].frame is not None,
            link_chars > 0,
            paths[i].tag,
            not paths[i].in_article,
            i,
        )
        for i, _, link_chars in reader.texts
        if paths[i].tag in ("h1", "h2")
    )
    return min(headings, default=[0])[-1]


class _BlockReader(HTMLParser):
    """Parses block elements, indexing them from 1. Infers missing end tags and ignores unmatched ones."""

    def __init__(self):
        super().__init__()
        self.steps = [_PathSegment("body")]
        self.parents = [0]
        self.texts: list[tuple[int, str, int]] = []
        self._open, self._open_tags = [0], Counter()
        self._unseen: str | None = None
        self._unseen_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen:
            self._unseen_tags[tag] += 1
        elif _is_block(tag):
            self._end_block()
            self._close_implied(tag)
            self.parents.append(self._open[-1])
            self._open.append(len(self.steps))
            self.steps.append(_build_path_segment(tag, dict(attrs)))
            self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self._parts.append(" ")
        elif tag in _NON_TEXT_TAGS or (attrs and _is_hidden_inline(tag, dict(attrs))):
            self._unseen, self._unseen_tags = tag, Counter([tag])
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen and self._stays_unseen(tag):
            return
        if tag == "a":
            self._in_link = False
        elif _is_block(tag):
            self._end_block()
            self._in_link = False
            while self._open_tags[tag] and self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _stays_unseen(self, end_tag: str) -> bool:
        """Process `end_tag` and return whether the parser is still inside a hidden or non-text element.

        The element is closed by its own end tag or by that of an enclosing block.
        """
        if self._unseen_tags[end_tag]:
            self._unseen_tags[end_tag] -= 1
        elif self._open_tags[end_tag]:
            self._unseen_tags.clear()
        if not self._unseen_tags[self._unseen]:
            self._unseen = None
        return self._unseen is not None

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.texts.append((self._open[-1], text, min(self._link_chars, len(text))))
        self._parts, self._link_chars = [], 0

    def _close_implied(self, tag: str) -> None:
        if self.steps[self._open[-1]].tag in ("p", *HEADINGS):
            self._pop()
        tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES.get(tag, ((), ()))
        if any(self._open_tags[name] for name in tags_to_close):
            open_tags = (self.steps[i].tag for i in reversed(self._open))
            nearest = next(
                name
                for name in open_tags
                if name in tags_to_close or name in scope_tags
            )
            while nearest in tags_to_close and self._pop() != nearest:
                pass

    def _pop(self) -> str:
        tag = self.steps[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag


def _is_block(tag: str) -> bool:
    """Return whether `tag` is a block element or a custom element with a boilerplate name, like `cookie-banner`."""
    return tag in _BLOCK_TAGS or ("-" in tag and bool(_BOILERPLATE_NAME.search(tag)))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE.search(style))


def _is_hidden_inline(tag: str, attributes: dict[str, str | None]) -> bool:
    """Check for a hidden inline element. Excludes `html` and `body`, which are hidden only until scripts run."""
    return (
        _is_hidden(attributes) and tag not in _VOID_TAGS and tag not in ("html", "body")
    )


def _build_path_segment(tag: str, attributes: dict[str, str | None]) -> _PathSegment:
    custom_tag = tag if "-" in tag else ""
    if not attributes:
        return _PathSegment(tag, custom_tag)
    # Ignore heading ids, which repeat the heading text rather than describe a layout role.
    keys = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    return _PathSegment(
        tag,
        " ".join(filter(None, (custom_tag, *map(attributes.get, keys)))),
        _is_hidden(attributes),
    )
