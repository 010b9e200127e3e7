"""Lenient HTML parser that builds a tree of layout elements containing text blocks.

Paragraphs and inline markup do not get their own nodes: their text belongs to the enclosing node.
Parsing is iterative and runs in linear time, even for malformed or deeply nested pages.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Tags grouped by structural role.
LAYOUT_TAGS = frozenset(
    "article aside center dialog div footer form header main nav section table td".split()
)
GROUP_TAGS = frozenset("dl h1 menu ol ul".split())
# Pseudo-tag for an unnamed div that contains only text.
BARE_TEXT = "#text"
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd details dt fieldset figcaption figure h2 h3 h4 h5 h6 hgroup "
    "legend li p pre summary tbody tfoot th thead tr".split()
)
_BLOCK_TAGS = LAYOUT_TAGS | GROUP_TAGS | _PARAGRAPH_TAGS
_LINE_BREAK_TAGS = frozenset({"br", "hr"})
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Maps each tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_KEYWORDS = frozenset({"article", "entry", "post", "story"})
# CSS classes that describe an element's topic or context rather than the element itself.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_SERIAL_NUMBER = re.compile(r"(?<![a-z0-9])[0-9]+")

_TOKEN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")


@dataclass(slots=True)
class Node:
    """A layout element.

    Attributes:
        parent: index of the parent in the page's node list; -1 for the root.
        name: the element's class, falling back to its id, with serial numbers removed.
        furniture: whether the markup identifies it as boilerplate, such as a menu, ad or comment.
        style: the tags of its direct child blocks, in order.
    """

    parent: int
    tag: str
    name: str = ""
    furniture: bool = False
    style: list[str] = field(default_factory=list)


@dataclass(slots=True)
class Block:
    """A text block with its node index and its count of characters outside links."""

    node: int
    text: str
    unlinked: int


class Page:
    """A parsed page, with ``nodes`` ordered parents first and ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        self.nodes = [Node(-1, "body")]
        self.blocks: list[Block] = []
        # Stack of open elements: (tag, node index, depth of the innermost enclosing block).
        self._open = [("body", 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._linked = 0

        leading_text, *tokens = _TOKEN.split(html.removeprefix("\ufeff"))
        self._add_text(leading_text)
        for _, closing, tag, attributes, text in zip(*[iter(tokens)] * 5, strict=True):
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if tag in _LINE_BREAK_TAGS:
                    self._end_block()
                elif closing:
                    self._close(tag)
                elif tag in _BLOCK_TAGS or not attributes.endswith("/"):
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()
        self._clear_wrappers()
        for node in self.nodes:
            if node.tag == "div" and not (node.name or node.style):
                node.tag = BARE_TEXT

    def _add_text(self, text: str) -> None:
        self._text.append(text := unescape(text))
        if self._depths["a"] and not self._depths["h1"]:
            self._linked += len(text)

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, max(0, len(text) - self._linked))
                )
            self._text, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        while is_block and tag in _IMPLICITLY_CLOSED_BY.get(
            self._open[self._open[-1][2]][0], ()
        ):
            self._close_from(self._open[-1][2])
        if tag == "a" and "href" not in attributes.lower():
            return
        _, node_idx, block_depth = self._open[-1]
        name, is_boilerplate = self._describe(tag, attributes if tag != "a" else "")
        if is_block or is_boilerplate:
            self._end_block()
            self.nodes[node_idx].style.append(tag)
            block_depth = len(self._open)
            if name or is_boilerplate or tag not in _PARAGRAPH_TAGS:
                self.nodes.append(Node(node_idx, tag, name, is_boilerplate))
                node_idx = len(self.nodes) - 1
        self._depths[tag].append(len(self._open))
        self._open.append((tag, node_idx, block_depth))

    def _describe(self, tag: str, attributes: str) -> tuple[str, bool]:
        """Return an element's name and whether it is boilerplate."""
        name, words, is_hidden = "", {tag}, False
        if attributes and not (self._depths["pre"] or self._depths["code"]):
            pairs = _ATTRIBUTE.findall(attributes.lower())
            attrs = {key: value.strip("\"'") for key, value in pairs}
            name = _SERIAL_NUMBER.sub("", attrs.get("class") or attrs.get("id", ""))
            attr_text = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
            words.update(re.split(r"[\W_]+", _DESCRIPTIVE_CLASS.sub("", attr_text)))
            is_hidden = "hidden" in attrs or "display:none" in attrs.get(
                "style", ""
            ).replace(" ", "")
        in_content = (
            self._depths["article"] or self._depths["main"] or words & _CONTENT_KEYWORDS
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or not words.isdisjoint(
            _BOILERPLATE_KEYWORDS
        )
        return name, is_hidden or is_boilerplate or (
            "header" in words and not in_content
        )

    def _close(self, tag: str) -> None:
        depths = self._depths[tag]
        # An inline end tag does not close blocks opened inside that element.
        if depths and (
            tag in _BLOCK_TAGS or tag == "a" or depths[-1] >= self._open[-1][2]
        ):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        if depth <= self._open[-1][2]:
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate flag on nodes containing an h1 or main and most non-link text."""
        text_lengths = [0] * len(self.nodes)
        has_main_content = [node.tag in ("h1", "main") for node in self.nodes]
        for block in self.blocks:
            text_lengths[block.node] += block.unlinked
        half_length = sum(text_lengths) / 2
        for idx in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[idx]
            node.furniture &= not (
                has_main_content[idx] and text_lengths[idx] > half_length
            )
            text_lengths[node.parent] += text_lengths[idx]
            has_main_content[node.parent] |= has_main_content[idx]
