"""Split an HTML page into text blocks, each with a hash of its enclosing element subtree."""

import re
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

import xxhash

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)

# Elements that define the page layout, as opposed to markup within the content.
FRAME_TAGS = {"article", "body", "center", "div", "form", "main", "section"}

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer iframe label menu nav noscript object script select
    style svg template textarea title video""".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sharing sidebar social sponsor sponsored subscribe
    widget""".split()
)
# Class prefixes that describe a layout or topic rather than boilerplate, e.g. "has-sidebar".
QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}
ARTICLE_NAME = re.compile(r"\b(article|entry|post|story)[-_]*(body|content|text)\b")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# References this long are not valid code points, and int() raises on thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")

# Matches the start of a tag, comment or declaration.
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")

# Outside an article, blocks with a higher fraction of link text are treated as navigation.
MAX_LINK_DENSITY = 0.6


class Zone(IntEnum):
    """Page regions ranked by likelihood of being main content. Only a page's highest is kept."""

    CHROME = 0
    FORM = 1
    BODY = 2
    MAIN = 3
    ARTICLE = 4


@lru_cache(maxsize=4096)
def _has_boilerplate_name(names: str) -> bool:
    hyphenated = re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower()
    parts = (re.findall("[a-z]+", name) for name in hyphenated.split())
    return any(
        BOILERPLATE_WORDS.intersection(words) and words[0] not in QUALIFIERS
        for words in parts
    )


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: Zone
) -> Zone:
    role = attributes.get("role")
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "itemprop"))))
    hidden = "hidden" in attributes or HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    if hidden or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return Zone.CHROME
    if "main" in (tag, role):
        return max(parent_zone, Zone.MAIN)
    if (
        parent_zone == Zone.CHROME
        or tag not in ("html", "body")
        and _has_boilerplate_name(names)
    ):
        return Zone.CHROME
    if "article" in (tag, role) or ARTICLE_NAME.search(names.lower()):
        return Zone.ARTICLE
    if parent_zone < Zone.MAIN and (
        tag == "header" or {"header", "site-header"} & {*names.split()}
    ):
        return Zone.CHROME
    return Zone.FORM if tag == "form" else parent_zone


@dataclass(slots=True)
class _Element:
    """An open HTML element. Inline elements share the path and hash of their enclosing block.

    ``frame`` hashes only the ``FRAME_TAGS`` in the path, and stops where an article begins.
    """

    tag: str
    zone: Zone
    linked: bool
    frame: int
    block_tag: str
    block_depth: int
    path: int
    subtree: xxhash.xxh64


class _BlockParser(HTMLParser):
    """Collects a page's ``language``, and the zone, text, subtree and frame of its ``blocks``."""

    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[Zone, str, xxhash.xxh64, int]] = []
        self.language = ""
        self._open = [_Element("", Zone.BODY, False, 0, "", 0, 0, xxhash.xxh64())]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._runs: list[tuple[str, _Element]] = []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_block()
            tags_to_close = {"p", *IMPLIED_END_TAGS.get(tag, ())} if tag != "br" else ()
            while self._open[-1].block_tag in tags_to_close:
                self._close_from(self._open[-1].block_depth)
        if tag in VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        if tag in BLOCK_TAGS:
            path = xxhash.xxh64_intdigest(tag.encode(), parent.path)
            block = tag, len(self._open), path, xxhash.xxh64(seed=path)
        else:
            block = parent.block_tag, parent.block_depth, parent.path, parent.subtree
        in_link = parent.linked or tag == "a" and "href" in attributes
        frame = parent.frame
        if tag in FRAME_TAGS and parent.zone != Zone.ARTICLE:
            frame = xxhash.xxh64_intdigest(tag.encode(), frame)
        if tag == "html":
            self.language = self.language or (attributes.get("lang") or "").lower()
        self._depths[tag].append(len(self._open))
        self._open.append(
            _Element(
                tag,
                _classify_zone(tag, attributes, parent.zone),
                in_link,
                frame,
                *block,
            )
        )

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_block()
        if depths := self._depths[tag]:
            closes_blocks = tag in BLOCK_TAGS or tag in BOILERPLATE_TAGS
            if closes_blocks or depths[-1] > self._open[-1].block_depth:
                self._close_from(depths[-1])

    def handle_data(self, data):
        if self._open[-1].zone >= Zone.BODY:
            self._runs.append((data, self._open[-1]))

    def parse_marked_section(self, i, report=True):
        return self.parse_bogus_comment(i)

    def close(self):
        self._settle_unfinished_markup()
        super().close()
        self._end_block()
        self._close_from(1)

    def _settle_unfinished_markup(self) -> None:
        """Resume parsing after an unclosed quote, and drop any unterminated tag or comment.

        The base class would treat both as text and rescan the remaining input from every "<".
        """
        while _MARKUP_START.match(self.rawdata):
            tag, bracket, rest = self.rawdata.partition(">")
            self.rawdata = ""
            if unclosed_quotes := [
                quote for quote in "\"'" if quote in tag and quote not in rest
            ]:
                self.feed(tag.replace(unclosed_quotes[0], "") + bracket + rest)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.tag in BLOCK_TAGS:
                self._end_block()
                self._open[-2].subtree.update(element.subtree.digest())
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        if runs and (text := " ".join("".join(data for data, _ in runs).split())):
            zone = max(element.zone for _, element in runs)
            link_chars = sum(
                len(data.strip()) for data, element in runs if element.linked
            )
            self._open[-1].subtree.update(text.encode())
            if zone == Zone.ARTICLE or link_chars <= MAX_LINK_DENSITY * len(text):
                self.blocks.append(
                    (zone, text, self._open[-1].subtree, self._open[-1].frame)
                )


def extract_text_blocks(html: str) -> tuple[bool, list[tuple[str, int]], int]:
    """Return an article flag, the highest zone's (text, subtree hash) blocks, and a layout hash.

    A subtree hash covers the ancestor tags and all nested blocks, but no attributes. Each block
    uses the hash of its innermost element, which repeats wherever any enclosing element repeats.

    The layout hash is non-negative and covers the declared language and those blocks' frames.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    parser.close()
    best_zone = max((zone for zone, *_ in parser.blocks), default=Zone.BODY)
    content_blocks = [block for zone, *block in parser.blocks if zone == best_zone]
    frames = sorted({frame for _, _, frame in content_blocks})
    layout_hash = xxhash.xxh64_intdigest(ascii((parser.language, frames)).encode()) >> 1
    blocks = [
        (text, subtree.intdigest() - 2**63) for text, subtree, _ in content_blocks
    ]
    return best_zone == Zone.ARTICLE, blocks, layout_hash
