"""Parse HTML, including malformed pages, into text blocks with their root-to-leaf tag paths."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by layout behaviour.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_REGION_TAGS = frozenset(("article", "body", "div", "main", "section", "td"))
_CONTENT_TAG_PRIORITY = {"main": 1, "article": 2}
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_A-Z]\S*"
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class TagPath:
    """The chain of block elements from the root to `tag`. Different class, id or role tokens give distinct paths.

    `region` is the path of the innermost layout container, as opposed to a text element such as a paragraph.
    `standing` is the content priority: 2 inside an article element, else 1 inside the main element, else 0.
    """

    def __init__(
        self, parent: "TagPath | None", tag: str, is_boilerplate: bool = False
    ) -> None:
        self.parent = parent
        self.tag = tag
        self.is_furniture = is_boilerplate
        self.region: TagPath = self if tag in _REGION_TAGS else parent.region
        self.standing: int = max(
            _CONTENT_TAG_PRIORITY.get(tag, 0), parent.standing if parent else 0
        )


class TextBlock(NamedTuple):
    """The text between two block boundaries. `linked` is the number of characters inside links."""

    path: TagPath
    text: str
    linked: int


class _Element(NamedTuple):
    tag: str
    path: TagPath
    block_depth: int
    is_unread: bool
    is_link: bool


def parse_page(html: str) -> tuple[list[TagPath], list[TextBlock]]:
    """Return all tag paths (parents before children) and the visible text blocks in document order."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser rejects types it doesn't recognise.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return list(parser.paths.values()), parser.blocks


def _words(names: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_TOKEN_PATTERN.findall(names)))


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = TagPath(None, "body")
        self.paths: dict[tuple, TagPath] = {(): root}
        self.blocks: list[TextBlock] = []
        self._open = [_Element("body", root, 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
            while (
                block := self._open[self._open[-1].block_depth]
            ).tag == "p" or block.tag in tags_to_close:
                self.handle_endtag(block.tag)
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        _, path, block_depth, is_skipped, is_link = self._open[-1]
        names = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        tokens = _words(names)
        markers = (
            _words(_MODIFIER_CLASS_PATTERN.sub("", names)) & _BOILERPLATE_KEYWORDS
            | {tag} & _BOILERPLATE_TAGS
        )
        # Exempt an article's own header, which holds its headline, and headings, whose ids just repeat their text.
        is_boilerplate = (
            bool(markers - {"header"} if path.standing else markers)
            and tag not in HEADING_TAGS
        )
        is_skipped |= (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        if tag in _BLOCK_TAGS:
            effective_tag = "main" if attributes.get("role") == "main" else tag
            if (key := (path, effective_tag, tokens)) not in self.paths:
                self.paths[key] = TagPath(path, effective_tag, is_boilerplate)
            path = self.paths[key]
            block_depth = len(self._open)
        elif (
            is_boilerplate
            and not self._open_tags["pre"]
            and not self._open_tags["code"]
        ):
            is_skipped = True
        return _Element(
            tag,
            path,
            block_depth,
            is_skipped,
            is_link or (tag == "a" and "href" in attributes),
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._parts.append(data)
            self._linked += len(data.strip()) if element.is_link else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    TextBlock(self._open[-1].path, text, min(self._linked, len(text)))
                )
            self._parts, self._linked = [], 0
