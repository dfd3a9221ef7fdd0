"""Parse possibly malformed HTML into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by role.
HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
TEXT_TAGS = HEADINGS | _name_set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption details summary hgroup hr "
    "caption thead tbody tfoot tr th"
)
BOILERPLATE_TAGS = _name_set("nav menu header footer aside form dialog")
MAIN_TAGS = _name_set("main article")
LAYOUT_TAGS = _name_set("div section center table td fieldset")
BLOCK_TAGS = TEXT_TAGS | BOILERPLATE_TAGS | MAIN_TAGS | LAYOUT_TAGS
IGNORED_TAGS = _name_set(
    "title script style noscript template iframe object svg canvas audio video "
    "button select textarea"
)
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
ROOT_TAGS = _name_set("html head body")
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dt": _name_set("dt dd"),
    "dd": _name_set("dt dd"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}
# Words in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = _name_set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination toolbar "
    "header masthead banner footer contentinfo copyright "
    "sidebar aside complementary widget related share sharing social "
    "cookie cookies consent notice alert popup modal dialog newsletter subscribe signup login "
    "ad ads advert adverts advertisement sponsor sponsored promo "
    "comment comments reply replies discussion"
)
# Classes such as `has-sidebar` or `tag-cookies` are modifiers and do not indicate boilerplate.
MODIFIER_WORDS = _name_set("has with no tag category")
# A block's path ends in `a` if more than this fraction of its text is link text.
LINK_DENSITY_THRESHOLD = 0.6
_WORD = re.compile(r"(?<![0-9a-z])[a-z]+(?![0-9]*[a-z])|[A-Z][a-z]+|[A-Z]+")
# Eight digits already exceed the Unicode range, and Python's `int` raises on thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class TagPath:
    """Elements sharing the same sequence of tags and classes from the root. Path 0 is the root."""

    parent: int
    tag: str
    furniture: bool = False
    in_main: bool = False


class Block(NamedTuple):
    path: int
    text: str


class _OpenElement(NamedTuple):
    tag: str
    path: int
    block_depth: int
    unseen: bool
    in_link: bool


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return the page's tag paths (parents first) and its visible text blocks in document order."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", html))
    # Avoid emitting a truncated tag or comment at the end of the input as text.
    if not re.match(r"<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.paths, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.paths = [TagPath(0, "body")]
        self.blocks: list[Block] = []
        self._path_numbers: dict[tuple, int] = {}
        self._open = [_OpenElement("body", 0, 0, False, False)]
        self._open_counts = Counter()
        self._pieces: list[str] = []
        self._link_length = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
            if not self._open[-1].unseen:
                self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS or tag in ROOT_TAGS:
            return
        _, path, block_depth, is_ignored, in_link = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_boilerplate = _is_boilerplate(tag, attributes, self.paths[path].in_main)
        is_ignored = is_ignored or tag in IGNORED_TAGS or _is_hidden(attributes)
        if tag in BLOCK_TAGS and not is_ignored:
            path = self._step(path, tag, attributes, is_boilerplate)
            block_depth = len(self._open)
        elif is_boilerplate:
            is_ignored = True
        in_link = in_link or (tag == "a" and "href" in attributes)
        self._open.append(_OpenElement(tag, path, block_depth, is_ignored, in_link))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_counts[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._open[-1].in_link:
                self._link_length += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            path = self._open[-1].path
            if self._link_length > LINK_DENSITY_THRESHOLD * len(text):
                path = self._step(path, "a", {}, furniture=False)
            self.blocks.append(Block(path, text))
        self._pieces, self._link_length = [], 0

    def _step(self, parent: int, tag: str, attributes: dict, furniture: bool) -> int:
        tag = attributes["role"] if attributes.get("role") in MAIN_TAGS else tag
        path_key = (parent, tag, attributes.get("class"), furniture)
        if path_key not in self._path_numbers:
            self._path_numbers[path_key] = len(self.paths)
            in_main = self.paths[parent].in_main or tag in MAIN_TAGS
            self.paths.append(TagPath(parent, tag, furniture, in_main))
        return self._path_numbers[path_key]

    def _close_implied(self, tag: str) -> None:
        while True:
            top = self._open[-1]
            open_tag = top.tag if top.unseen else self._open[top.block_depth].tag
            if (
                open_tag != "p"
                and open_tag not in HEADINGS
                and open_tag not in IMPLIED_END_TAGS.get(tag, ())
            ):
                return
            self.handle_endtag(open_tag)

    def _close_innermost(self) -> str:
        if self._open[-1].block_depth == len(self._open) - 1:
            self.end_block()
        tag = self._open.pop().tag
        self._open_counts[tag] -= 1
        return tag


def _is_hidden(attributes: dict) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE.search(style))


def _is_boilerplate(tag: str, attributes: dict, in_main: bool) -> bool:
    markers = {tag} & BOILERPLATE_TAGS
    for name in attributes.keys() & {"class", "id", "role"}:
        # Skip heading ids, which just repeat the heading text.
        for token in (
            () if name == "id" and tag in HEADINGS else attributes[name].split()
        ):
            words = set(map(str.lower, _WORD.findall(token)))
            if not words & MODIFIER_WORDS:
                markers |= words & BOILERPLATE_WORDS
    # A header inside the main content holds the article title, so it is not boilerplate.
    return bool(markers - {"header"} if in_main else markers)
