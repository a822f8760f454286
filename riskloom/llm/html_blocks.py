"""Parse HTML pages into leaf text blocks and extract features from each block's ancestors and text."""

import html
import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Keywords in tag names, classes, IDs and roles that identify each type of page region.
REGION_WORDS = {
    "article": ("article", "main"),
    "content": ("content", "post", "entry", "story", "prose"),
    "menu": (
        "nav",
        "navigation",
        "navbar",
        "menu",
        "breadcrumb",
        "breadcrumbs",
        "pagination",
        "pager",
        "toolbar",
    ),
    "header": ("header", "masthead", "topbar", "logo"),
    "footer": ("footer", "foot", "contentinfo", "copyright", "legal", "colophon"),
    "sidebar": (
        "aside",
        "sidebar",
        "side",
        "complementary",
        "widget",
        "related",
        "recommended",
        "popular",
        "rail",
    ),
    "notice": (
        "notice",
        "cookie",
        "cookies",
        "consent",
        "gdpr",
        "alert",
        "dialog",
        "modal",
        "popup",
        "banner",
    ),
    "advert": (
        "ad",
        "ads",
        "advert",
        "adverts",
        "advertisement",
        "sponsor",
        "sponsored",
        "promo",
    ),
    "form": (
        "form",
        "button",
        "label",
        "search",
        "login",
        "signup",
        "newsletter",
        "subscribe",
    ),
    "sharing": ("share", "sharing", "social", "tags"),
    "comments": (
        "comment",
        "comments",
        "reply",
        "replies",
        "discussion",
        "responses",
        "respond",
    ),
}

# Tags that delimit blocks, grouped by kind of content. All other tags are treated as inline.
BLOCK_TAGS = {
    "title": ("h1",),
    "heading": ("h2", "h3", "h4", "h5", "h6"),
    "paragraph": ("p",),
    "list": ("ul", "ol", "li", "dl", "dt", "dd", "menu"),
    "table": ("table", "caption", "thead", "tbody", "tfoot", "tr", "th", "td"),
    "quotation": ("blockquote", "pre", "figure", "figcaption"),
    "landmark": (
        "article",
        "main",
        "nav",
        "header",
        "footer",
        "aside",
        "form",
        "fieldset",
        "button",
        "dialog",
    ),
    "division": (
        "html",
        "body",
        "div",
        "section",
        "center",
        "address",
        "details",
        "summary",
        "hgroup",
    ),
}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    ("template", "svg", "select", "object", "canvas", "audio", "video")
)
_PAGE_TAGS = ("html", "head", "body")

# Open elements that each start tag implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
_CLOSED_BY |= dict.fromkeys(("td", "th"), ("td", "th"))

_REGION_BITS = {name: 1 << bit for bit, name in enumerate(REGION_WORDS)}
_REGION_BIT_BY_WORD = {
    word: _REGION_BITS[name] for name, words in REGION_WORDS.items() for word in words
}
_KIND_BIT_BY_TAG = {
    tag: 1 << bit for bit, tags in enumerate(BLOCK_TAGS.values()) for tag in tags
}
_CONTENT_MASK = _REGION_BITS["article"] | _REGION_BITS["content"]

# Article sections may be named after their topic (e.g. "discussion", "side-effects"); these words are never topics.
_NON_TOPIC_WORDS = frozenset(
    (
        "comment",
        "comments",
        "replies",
        "ads",
        "advert",
        "adverts",
        "advertisement",
        "sponsored",
    )
)

# Without article markup, a wrapper needs a title and most of the page's non-link text, which must exceed this length.
_MIN_ARTICLE_CHARS = 100

_LAYOUT_WIDTH = 20

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Modifier names such as "has-sidebar" or "category-social" do not identify the element's own region.
_DESCRIPTIVE_NAME = re.compile(
    r"\b(?:has|with|no|category|tag)[-_]\S*|\b\w+-(?:open|closed|enabled)\b"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ATTRIBUTE_VALUE = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|\S*)""")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_BOILERPLATE_CUES = re.compile(
    "©|cookie|copyright|privacy|subscribe|sign up|log in|advert|sponsor|read more|reply"
)


class Element(NamedTuple):
    """Parser state for an open element.

    ``kinds`` is a bitmask of the block kinds of the element and its ancestors. ``named`` is the index of the
    nearest ``RegionElement`` among them.
    """

    tag: str = ""
    named: int = 0
    kinds: int = 0
    kind: int = 0
    in_link: bool = False
    unseen: bool = False
    container: int = 0


class Block(NamedTuple):
    text: str
    link_chars: int
    element: Element


@dataclass
class Container:
    """An element that can contain an article, stored as its parent container's index and its range of blocks."""

    parent: int
    first: int
    end: float = math.inf

    def __contains__(self, place: int) -> bool:
        return self.first <= place < self.end

    def total(self, prefix_sums: list[int]) -> int:
        """Sum a per-block value over this container using page-level ``prefix_sums``."""
        return (
            prefix_sums[min(self.end, len(prefix_sums) - 1)] - prefix_sums[self.first]
        )


@dataclass
class RegionElement(Container):
    """An element whose tag or ``words`` match region keywords. ``parent`` indexes the nearest such ancestor."""

    tag: str = ""
    words: frozenset[str] = frozenset()
    regions: int = 0
    container: int = 0


class Page:
    """A parsed HTML page with its ``blocks`` in document order and their enclosing ``containers``.

    Comments, scripts, styles and hidden elements are skipped. Missing or unmatched end tags are tolerated.
    """

    def __init__(self, source: str):
        self.blocks: list[Block] = []
        self.containers = [Container(0, 0)]
        self._named = [RegionElement(0, 0)]
        self._open = [Element()]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, Element]] = []
        parts = _MARKUP.split(source.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if tag:
                tag = tag.lower()
                if self._pieces and (tag in _KIND_BIT_BY_TAG or tag in ("br", "hr")):
                    self._end_block()
                if closing:
                    self._close(tag)
                elif tag not in _VOID_TAGS and tag not in _PAGE_TAGS:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._open[-1].unseen and (self._pieces or text.strip()):
            self._pieces.append(
                (_decode_char_refs(text) if "&" in text else text, self._open[-1])
            )

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        # Region keywords inside a block (e.g. on a span) do not affect its region, but inline ads are removed.
        region_idx = min(
            [element.named for fragment, element in fragments if fragment.strip()],
            default=0,
        )
        fragments = [
            (fragment, element)
            for fragment, element in fragments
            if element.named <= region_idx
            or not self._named[element.named].regions & _REGION_BITS["advert"]
        ]
        if text := " ".join("".join([fragment for fragment, _ in fragments]).split()):
            link_chars = sum(
                [len(fragment) for fragment, element in fragments if element.in_link]
            )
            dominant_element = max(fragments, key=lambda pair: len(pair[0]))[1]
            self.blocks.append(
                Block(text, link_chars, dominant_element._replace(named=region_idx))
            )

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.container != self._open[-1].container:
                self.containers[closed.container].end = len(self.blocks)
            if closed.named != self._open[-1].named:
                self._named[closed.named].end = len(self.blocks)
            if closed.tag == tag:
                return

    def _start(self, tag: str, attributes: str) -> None:
        kind = _KIND_BIT_BY_TAG.get(tag, 0)
        if kind and tag != "button":
            self._close("p")
            while self._open[-1].tag in _CLOSED_BY.get(tag, ()):
                self._close(self._open[-1].tag)
        elif tag in _SKIPPED_TAGS and attributes.endswith("/"):
            return
        parent = self._open[-1]
        region_mask = _REGION_BIT_BY_WORD.get(tag, 0)
        is_hidden = tag in _SKIPPED_TAGS
        words = frozenset()
        if attributes:
            # Ignore names inside code blocks, where they are used for syntax highlighting.
            if not (self._open_tags["pre"] or self._open_tags["code"]):
                names = _DESCRIPTIVE_NAME.sub(
                    "", " ".join(_NAMING_ATTRIBUTE.findall(attributes))
                )
                words = frozenset(map(str.lower, _NAME_WORD.findall(names)))
            is_hidden = is_hidden or _is_hidden(attributes.lower())
        for word in words:
            region_mask |= _REGION_BIT_BY_WORD.get(word, 0)
        container_idx = parent.container
        if tag in ("div", "td", "section", "article", "main"):
            container_idx = len(self.containers)
            self.containers.append(Container(parent.container, len(self.blocks)))
        if region_mask:
            self._named.append(
                RegionElement(
                    parent.named,
                    len(self.blocks),
                    math.inf,
                    tag,
                    words,
                    region_mask,
                    container_idx,
                )
            )
        self._open_tags[tag] += 1
        self._open.append(
            Element(
                tag,
                len(self._named) - 1 if region_mask else parent.named,
                parent.kinds | kind,
                kind or parent.kind,
                tag == "a" or parent.in_link,
                is_hidden or parent.unseen,
                container_idx,
            )
        )

    def _home(self, element: Element) -> int:
        """Return a block's container index, treating a single-block div as a paragraph of its parent container."""
        container = self.containers[element.container]
        return (
            container.parent
            if element.kind == _KIND_BIT_BY_TAG["div"]
            and container.end - container.first == 1
            else element.container
        )

    def _wrappers(self, prose_cumsum: list[int]) -> set[int]:
        """Return the indices of region elements that wrap the article, based on nesting and share of page text."""
        title_cumsum = [
            0,
            *accumulate(
                [
                    element.kind == _KIND_BIT_BY_TAG["h1"]
                    for _, _, element in self.blocks
                ]
            ),
        ]
        # Rank content elements by having a title, then by being outside any boilerplate region, then by length.
        path_masks, candidates = [0], {}
        for idx, region in enumerate(self._named[1:], 1):
            path_masks.append(path_masks[region.parent] | region.regions)
            if (
                region.regions & _CONTENT_MASK
                and not path_masks[idx] & _REGION_BITS["comments"]
                and region.total(prose_cumsum)
            ):
                content_only = not path_masks[idx] & ~_CONTENT_MASK
                prose_fraction = region.total(prose_cumsum) / max(prose_cumsum[-1], 1)
                has_title = region.total(title_cumsum) > 0 and (
                    region.end - region.first > 1 or content_only
                )
                if (
                    content_only
                    or prose_fraction >= 0.5
                    or region.tag == "main"
                    or has_title
                    and region.regions & ~_CONTENT_MASK == 0
                ):
                    candidates[idx] = has_title, content_only, prose_fraction, idx
        if not candidates:
            titled_indices = (
                idx
                for idx, region in enumerate(self._named)
                if region.total(title_cumsum)
            )
            return {
                i
                for i in titled_indices
                if self._named[i].total(prose_cumsum)
                > max(prose_cumsum[-1] / 2, _MIN_ARTICLE_CHARS)
            }
        wrappers, idx = set(), max(candidates, key=candidates.get)
        while idx:
            wrappers.add(idx)
            idx = self._named[idx].parent
        return wrappers

    def _is_chapter(
        self, region: RegionElement, prose_cumsum: list[int], link_cumsum: list[int]
    ) -> bool:
        """Check whether an element inside the content is an article section named after its topic.

        At least two of these must hold: it is a ``<section>``, it has no nested containers, and its heading
        shares a word with its class, ID or role.
        """
        is_prose = region.total(prose_cumsum) > 4 * region.total(link_cumsum)
        if (
            not is_prose
            or region.tag not in ("section", "div")
            or region.words & _NON_TOPIC_WORDS
        ):
            return False
        text, _, element = self.blocks[region.first]
        heading_matches = element.kind == _KIND_BIT_BY_TAG[
            "h2"
        ] and not region.words.isdisjoint(_NAME_WORD.findall(text.lower()))
        next_containers = self.containers[region.container + 1 : region.container + 2]
        is_leaf = not next_containers or next_containers[0].parent != region.container
        return (region.tag == "section") + is_leaf + heading_matches >= 2

    def _regions(self) -> list[tuple[int, int, bool, bool]]:
        """Return ``(region_mask, nearest_mask, in_wrapper, in_section)`` for each block.

        The bitmasks cover all enclosing regions and the nearest one, respectively. Boilerplate keywords on
        article wrappers and article sections are excluded from both.
        """
        prose_cumsum = [
            0,
            *accumulate(
                [len(text) - link_chars for text, link_chars, _ in self.blocks]
            ),
        ]
        link_cumsum = [0, *accumulate([block.link_chars for block in self.blocks])]
        wrappers = self._wrappers(prose_cumsum)
        region_info = [(0, 0, False, False)]
        for idx, region in enumerate(self._named[1:], 1):
            region_mask, nearest_mask, in_wrapper, in_section = region_info[
                region.parent
            ]
            boilerplate_mask = region.regions & ~_CONTENT_MASK
            is_wrapper = bool(boilerplate_mask) and idx in wrappers
            in_content = region_mask != 0 and not region_mask & ~_CONTENT_MASK
            is_section = (
                bool(boilerplate_mask)
                and in_content
                and self._is_chapter(region, prose_cumsum, link_cumsum)
            )
            element_mask = (
                region.regions & _CONTENT_MASK
                if is_wrapper or is_section
                else region.regions
            )
            nearest_mask = element_mask & ~_CONTENT_MASK or element_mask or nearest_mask
            region_info.append(
                (
                    region_mask | element_mask,
                    nearest_mask,
                    in_wrapper or is_wrapper,
                    in_section or is_section,
                )
            )
        return [region_info[block.element.named] for block in self.blocks]

    def layout(self) -> list[tuple[int, ...]]:
        """Return each block's bitmasks (regions, nearest region, kinds, kind), followed by its positional flags."""
        block_regions = self._regions()
        boilerplate_mask = ~_CONTENT_MASK
        block_containers, prose_chars, title_idx, markup_mask = (
            [self._home(block.element) for block in self.blocks],
            Counter(),
            -1,
            0,
        )
        for idx, (text, link_chars, element) in enumerate(self.blocks):
            if not block_regions[idx][0] & boilerplate_mask:
                prose_chars[block_containers[idx]] += len(text) - link_chars
                markup_mask |= block_regions[idx][0]
                if title_idx < 0 and element.kind == _KIND_BIT_BY_TAG["h1"]:
                    title_idx = idx
        main_container_idx = max(prose_chars, key=prose_chars.get, default=0)
        title_container = (
            self.containers[block_containers[title_idx]] if title_idx >= 0 else ()
        )
        markup_mask = (
            markup_mask & _REGION_BITS["article"] or markup_mask & _CONTENT_MASK
        )
        return [
            (
                region_mask,
                nearest_mask,
                self.blocks[idx].element.kinds,
                self.blocks[idx].element.kind,
                markup_mask == 0 and not region_mask & boilerplate_mask,
                region_mask & boilerplate_mask != 0,
                region_mask & markup_mask != 0 and not region_mask & boilerplate_mask,
                markup_mask != 0 and not region_mask & markup_mask,
                region_mask & boilerplate_mask == _REGION_BITS["header"]
                and region_mask & _CONTENT_MASK != 0,
                in_wrapper,
                in_section,
                block_containers[idx] == main_container_idx,
                idx in self.containers[main_container_idx],
                idx == title_idx,
                idx in title_container,
                title_idx >= 0 and block_containers[idx] == block_containers[title_idx],
                idx < title_idx,
                idx == 0,
                idx == len(self.blocks) - 1,
                idx == self.containers[main_container_idx].end,
            )
            for idx, (region_mask, nearest_mask, in_wrapper, in_section) in enumerate(
                block_regions
            )
        ]


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references, first truncating numeric references too long for ``int`` to parse."""
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))


def _is_hidden(attributes: str) -> bool:
    if "hidden" not in attributes and "none" not in attributes:
        return False
    return (
        bool(_HIDING_STYLE.search(attributes))
        or "hidden" in _ATTRIBUTE_VALUE.sub(" ", attributes).split()
    )


def extract_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Build a binary feature matrix with one row per block across all pages.

    Without article markup the model must rely on text and position, so every feature is also crossed with a
    no-markup indicator to give it a separate weight in that case.
    """
    blocks = [block for page in pages for block in page.blocks]
    layout = np.array(
        [row for page in pages for row in page.layout()], np.int64
    ).reshape(-1, _LAYOUT_WIDTH)
    lengths = np.array([len(block.text) for block in blocks])
    link_density = np.array([block.link_chars for block in blocks]) / lengths
    bit_widths = (
        len(REGION_WORDS),
        len(REGION_WORDS),
        len(BLOCK_TAGS),
        len(BLOCK_TAGS),
    )
    columns = [
        *(
            layout[:, [idx]] >> np.arange(width) & 1
            for idx, width in enumerate(bit_widths)
        ),
        layout[:, len(bit_widths) :],
        lengths[:, None] > [0, 15, 40, 100, 250],
        link_density[:, None] > [0, 0.5, 0.9],
        [block.text[-1] in ".!?" for block in blocks],
        [
            len(block.text) < 250 and bool(_BOILERPLATE_CUES.search(block.text.lower()))
            for block in blocks
        ],
    ]
    features = np.column_stack(columns).astype(np.float32)
    return np.hstack([features, features * features[:, [sum(bit_widths)]]])
