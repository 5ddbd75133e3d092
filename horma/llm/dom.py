"""Parse HTML pages into trees of block elements with text runs as leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Tag names and class, id or role keywords that hint at an element's purpose, by category.
HINT_WORDS = {
    "content": "article main content post entry story prose blog markdown",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    "header": "header masthead topbar banner",
    "footer": "footer foot contentinfo copyright legal colophon",
    "side": "aside sidebar side complementary widget related recommended share social tags rail",
    "notice": "dialog notice cookie cookies consent gdpr alert modal popup overlay disclaimer",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form newsletter subscribe signup login search",
    "comment": "comment comments reply replies discussion responses",
}
HINT_FLAGS = {name: 1 << bit for bit, name in enumerate(HINT_WORDS)}
BOILERPLATE_MASK = sum(HINT_FLAGS.values()) - HINT_FLAGS["content"]

# Words that describe a container's position or type. A name with a word that is neither a layout
# nor a hint word, such as "binary-search", may describe a topic, so its hints are ambiguous.
LAYOUT_WORDS = """site page top bottom left right primary secondary inner outer global area bar
    block box container holder list links panel section slot wrap wrapper body text"""
AMBIGUOUS_FLAG = 1 << len(HINT_FLAGS)

# Block elements grouped by structural role. "#text" is a run of text and inline elements.
TAGS_BY_KIND = {
    "run": "#text",
    "paragraph": "p pre blockquote dd dt figcaption caption summary address",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "li",
    "list": "ul ol dl menu",
    "cell": "td th",
    "table": "table tbody thead tfoot tr",
    "landmark": "article main nav header footer aside form dialog",
    "box": "#page div section center figure details fieldset legend hgroup search",
}
KIND_BY_TAG = {tag: kind for kind, tags in TAGS_BY_KIND.items() for tag in tags.split()}

# Attribute that labels main content elements in training pages.
MAIN_CONTENT_ATTRIBUTE = "data-main"

_HINT_BY_WORD = {
    word: HINT_FLAGS[name]
    for name, words in HINT_WORDS.items()
    for word in words.split()
}
_STRUCTURAL_WORDS = {*_HINT_BY_WORD, *LAYOUT_WORDS.split()}
_TEXT_KINDS = {"paragraph", "headline", "heading", "item", "cell"}
_CODE_TAGS = {"pre", "code", "samp", "kbd"}
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Every alternative can also terminate at the end of input, so unclosed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>])(?!(?:[^>]*["'\s])?/>)
             .*?(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHARREF_PATTERN = re.compile(r"(?<=&#)0*(\d{1,8})\d*+")


@dataclass(slots=True)
class Node:
    """A DOM node in a preorder list. `end` is the exclusive end index of its subtree."""

    tag: str
    parent: int
    depth: int
    hints: int = 0
    end: int = 0
    text: str = ""
    link_length: int = 0
    is_marked: bool = False
    parts: list[str] = field(default_factory=list)


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements, with the state that nested text inherits."""

    tag: str
    block: int
    is_block: bool = True
    is_link: bool = False
    is_code: bool = False
    is_unseen: bool = False
    is_marked: bool = False
    inline_hints: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse possibly malformed HTML into nodes, root first, omitting those that contain no text."""
    builder = _DomBuilder()
    parts = _MARKUP_PATTERN.split(html)
    for text, closing_slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            builder.add_text(text)
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(parts[-1])
    return builder.finish()


class _DomBuilder:
    def __init__(self):
        self._nodes = [Node("#page", 0, 0)]
        self._open = [_OpenElement("#page", 0)]
        self._places = defaultdict(list, {"#page": [0]})
        self._run: Node | None = None

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.is_unseen:
            return
        if "&" in text:
            text = unescape(_NUMERIC_CHARREF_PATTERN.sub(r"\1", text))
        if not text or text.isspace():
            if self._run:
                self._run.parts.append(text)
            return
        if not self._run:
            self._run = self._add("#text", parent.inline_hints)
        self._run.parts.append(text)
        self._run.hints &= parent.inline_hints
        self._run.link_length += len(text) * parent.is_link
        self._run.is_marked |= parent.is_marked

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._end_run()
        elif tag not in _IGNORED_TAGS and (
            tag in KIND_BY_TAG or not _is_self_closing(tag, attributes)
        ):
            self._enter(tag, *_classify_element(tag, attributes))

    def close(self, tag: str) -> None:
        if tag in KIND_BY_TAG:
            self._end_run()
        if stack_indices := self._places.get(tag):
            element = self._open[stack_indices[-1]]
            if (
                element.is_block
                or element.is_unseen
                or element.block == self._open[-1].block
            ):
                self._close_from(stack_indices[-1])

    def finish(self) -> list[Node]:
        self._close_from(0)
        return self._nodes

    def _enter(self, tag: str, hints: int, is_hidden: bool, is_marked: bool) -> None:
        # Treat a custom element as a block unless it appears inside text.
        in_text = (
            self._run
            or KIND_BY_TAG.get(self._nodes[self._open[-1].block].tag) in _TEXT_KINDS
        )
        is_block = tag in KIND_BY_TAG or ("-" in tag and not in_text)
        # Ignore hints inside code, where class names are used for syntax highlighting.
        is_code = self._open[-1].is_code or tag in _CODE_TAGS
        hints = 0 if is_code else hints
        if is_block:
            self._end_run()
            while (open_tag := self._nodes[self._open[-1].block].tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(self._places[open_tag][-1])
            self._add(tag, hints)
        parent = self._open[-1]
        self._places[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                len(self._nodes) - 1 if is_block else parent.block,
                is_block,
                parent.is_link or tag == "a",
                is_code,
                parent.is_unseen or is_hidden,
                parent.is_marked or is_marked,
                0 if is_block else parent.inline_hints | hints,
            )
        )

    def _add(self, tag: str, hints: int) -> Node:
        parent = self._open[-1].block
        node = Node(
            tag, parent, self._nodes[parent].depth + 1, hints, len(self._nodes) + 1
        )
        self._nodes.append(node)
        return node

    def _end_run(self) -> None:
        if self._run:
            self._run.text = " ".join("".join(self._run.parts).split())
            self._run.parts.clear()
            self._run = None

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            element = self._open.pop()
            self._places[element.tag].pop()
            if element.is_block:
                self._end_run()
                self._nodes[element.block].end = len(self._nodes)
                if element.block == len(self._nodes) - 1:
                    self._nodes.pop()


def _is_self_closing(tag: str, attributes: str) -> bool:
    """Return whether the tag is self-closing.

    A trailing slash counts as part of an unquoted attribute value, except on hidden tags, where
    leaving the element open would hide the content that follows.
    """
    if not attributes.endswith("/"):
        return False
    return tag in _HIDDEN_TAGS or _ATTRIBUTE_PATTERN.sub("", attributes).endswith("/")


def _classify_element(tag: str, attributes: str) -> tuple[int, bool, bool]:
    """Return an element's hint flags, whether it is hidden and whether it is labeled main content."""
    hints = _HINT_BY_WORD.get(tag, 0)
    is_hidden = tag in _HIDDEN_TAGS
    is_marked = False
    ambiguous_hints = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        match name.lower():
            case "id" if KIND_BY_TAG.get(tag) in ("headline", "heading"):
                # Skip heading ids: they are anchors that repeat the heading text.
                continue
            case "class" | "id" | "role" | "itemprop" as attribute_name:
                for name_hints, is_structural in map(_get_name_hints, value.split()):
                    if is_structural:
                        hints |= name_hints
                    elif attribute_name != "id" or tag == "div":
                        ambiguous_hints |= name_hints
            case "style":
                is_hidden |= "display:none" in value.replace(" ", "").lower()
            case "hidden":
                is_hidden = True
            case other:
                is_marked |= other == MAIN_CONTENT_ATTRIBUTE
    if ambiguous_hints & BOILERPLATE_MASK and not hints & BOILERPLATE_MASK:
        ambiguous_hints |= AMBIGUOUS_FLAG
    return hints | ambiguous_hints, is_hidden, is_marked


def _get_name_hints(name: str) -> tuple[int, bool]:
    """Return the hint flags for the words in `name` and whether all of them are structural."""
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
    return (
        sum({_HINT_BY_WORD.get(word, 0) for word in words}),
        words <= _STRUCTURAL_WORDS,
    )
