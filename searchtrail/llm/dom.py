"""Lenient, linear-time HTML parser that builds a tree of elements and visible text."""

import re
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard: void (no content), raw text (no markup) and inline.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set("iframe noembed noframes script style textarea title".split())
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label "
    "mark nobr q rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
CONTAINER_TAGS = {"div", "ol", "section", "ul"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_DOCUMENT_TAGS = {"html", "head", "body"}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#0*+\d{8,};?|&#0+(?=\d)")


@dataclass
class Page:
    """A parsed page: its text runs, and its elements as parallel lists in document order.

    The body is at index 0. Elements are in preorder, so each subtree is a contiguous index range.

    Attributes:
        tags: Each element's lowercase tag name.
        attributes: Each element's attributes, keyed by lowercase name.
        parents: Each element's parent index.
        children: Each element's child indices.
        runs: The element index and decoded text of each text run. A space is inserted at every
            block boundary.
    """

    tags: list[str] = field(default_factory=lambda: ["body"])
    attributes: list[dict[str, str]] = field(default_factory=lambda: [{}])
    parents: list[int] = field(default_factory=lambda: [0])
    children: list[list[int]] = field(default_factory=lambda: [[]])
    runs: list[tuple[int, str]] = field(default_factory=list)

    @property
    def elements(self) -> range:
        """The indices of all elements."""
        return range(len(self.tags))

    def role(self, element: int) -> str:
        """Return the element's `role` attribute, falling back to its tag name."""
        return self.attributes[element].get("role") or self.tags[element]

    def path_to_body(self, element: int) -> list[int]:
        """Return the element followed by its ancestors, ending with the body."""
        path = [element]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path

    def totals(self, values: list[int]) -> list[int]:
        """Sum per-element values over each subtree."""
        totals = list(values)
        for element in self.elements[:0:-1]:
            totals[self.parents[element]] += totals[element]
        return totals

    def inherited(self, flags: list[bool]) -> list[bool]:
        """Propagate each element's flag to all of its descendants."""
        flags = list(flags)
        for element in self.elements[1:]:
            flags[element] = flags[element] or flags[self.parents[element]]
        return flags


def parse(html: str) -> Page:
    """Parse any string as HTML. End tags close open descendants; unmatched end tags are ignored."""
    page, position = Page(), 0
    tags, runs = page.tags, page.runs
    # Track the open elements, the nearest block-level tag for each, and the open count per tag.
    open_elements = [0]
    block_tags = ["body"]
    open_counts = {}

    def close_element(tag_name: str) -> None:
        closed_tag = None
        while closed_tag != tag_name:
            closed_tag = tags[open_elements.pop()]
            open_counts[closed_tag] -= 1
            block_tags.pop()

    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            runs.append(
                (open_elements[-1], _decode_char_refs(html[position : match.start()]))
            )
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if tag in RAW_TEXT_TAGS:
            if not closing_slash and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            continue
        is_inline = tag in INLINE_TAGS
        if not is_inline:
            runs.append((0, " "))
        if closing_slash:
            if open_counts.get(tag):
                close_element(tag)
            continue
        if tag == "a" == tags[open_elements[-1]]:
            close_element("a")
        elif not is_inline and tag != "br":
            while block_tags[-1] == "p" or block_tags[-1] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                close_element(block_tags[-1])
        if tag in VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            continue
        page.parents.append(open_elements[-1])
        page.children[open_elements[-1]].append(len(tags))
        page.children.append([])
        page.attributes.append(_parse_attributes(attributes))
        open_elements.append(len(tags))
        tags.append(tag)
        block_tags.append(block_tags[-1] if is_inline else tag)
        open_counts[tag] = open_counts.get(tag, 0) + 1
    runs.append((open_elements[-1], _decode_char_refs(html[position:])))
    return page


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(text)
    }


def _decode_char_refs(text: str) -> str:
    """Decode character references, including numeric ones that exceed Python's int digit limit."""
    if "&" not in text:
        return text
    return unescape(
        _OVERSIZED_CHAR_REF_PATTERN.sub(
            lambda m: "\ufffd" if m[0].strip("&#0") else "&#", text
        )
    )
