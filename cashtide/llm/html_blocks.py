"""Parse possibly malformed HTML into blocks of visible text, each linked to its node in the element tree."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Tag categories from the HTML standard that are relevant to text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Used to truncate long numeric character references, since Python rejects integers with thousands of digits.
# Eight significant digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A node in the element tree. ``box`` is the nearest block-level element: itself or an ancestor."""

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str],
        parent: "Element | None",
        is_box: bool,
    ):
        self.tag, self.attributes = tag, attributes
        self.box = self if is_box else parent.box
        self.parent = parent and parent.box
        self.is_link = (
            tag == "a" and "href" in attributes or bool(parent and parent.is_link)
        )
        self.is_hidden = tag in SKIPPED_TAGS or bool(
            parent and parent.is_hidden or attributes and _is_hidden(attributes)
        )


@dataclass
class Block:
    """The text between two block-level tags, with its link density (the fraction of text inside links)."""

    text: str
    link_share: float
    has_breaks: bool
    box: Element


def parse_blocks(
    page: str, block_classes: frozenset[str] = frozenset()
) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks and block-level elements, both in document order.

    Inline elements with a CSS class in ``block_classes`` are treated as block-level.
    """
    builder = _TreeBuilder(block_classes)
    position = 0
    while markup := _MARKUP.search(page, position):
        builder.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, raw_attributes = markup.groups("")
        tag = tag.lower()
        if tag == "br":
            builder.add_break()
        elif is_end_tag:
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS and not raw_attributes.endswith("/"):
            end_tag_match = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                page, position
            )
            position = end_tag_match.start() if end_tag_match else len(page)
        elif tag:
            builder.start(tag, raw_attributes)
    builder.add_text(page[position:])
    builder.end_block()
    return builder.blocks, builder.boxes


class _TreeBuilder:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self, block_classes: frozenset[str]):
        self.own_block_classes = block_classes
        self.open = [Element("", {}, None, is_box=True)]
        self.n_open: Counter[str] = Counter()
        self.boxes, self.blocks = list(self.open), []
        self.parts = []
        self.link_chars = 0
        self.has_breaks = False

    def add_text(self, text: str) -> None:
        if text and not self.open[-1].is_hidden:
            self.parts.append(
                html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self.open[-1].is_link:
                self.link_chars += len(" ".join(self.parts[-1].split()))

    def add_break(self) -> None:
        self.add_text(" ")
        self.has_breaks = True

    def start(self, tag: str, raw_attributes: str) -> None:
        attributes = (
            {
                name.lower(): double_quoted or single_quoted or unquoted
                for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
                    raw_attributes
                )
            }
            if raw_attributes
            else {}
        )
        is_box = tag in BLOCK_TAGS or not self.own_block_classes.isdisjoint(
            attributes.get("class", "").split()
        )
        if tag in BLOCK_TAGS:
            while (
                open_tag := self.open[-1].box.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        element = Element(tag, attributes, self.open[-1], is_box)
        if is_box and not element.is_hidden:
            self.end_block()
            self.boxes.append(element)
        if tag not in VOID_TAGS and (
            is_box or tag == "a" or not raw_attributes.endswith("/")
        ):
            self.open.append(element)
            self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in HEADINGS and self.open[-1].box.tag in HEADINGS:
            tag = self.open[-1].box.tag
        if not self.n_open[tag]:
            if tag == "p":
                self.add_text(" ")
            return
        while True:
            element = self.open[-1]
            if element.box is element and not element.is_hidden:
                self.end_block()
            self.n_open[self.open.pop().tag] -= 1
            if element.tag == tag:
                return

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.blocks.append(
                Block(
                    text,
                    min(self.link_chars / len(text), 1),
                    self.has_breaks,
                    self.open[-1].box,
                )
            )
        self.parts, self.link_chars, self.has_breaks = [], 0, False


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(style))
    )
