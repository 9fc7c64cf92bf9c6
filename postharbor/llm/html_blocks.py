"""Parse an HTML page into a flat list of text blocks and compute numeric features for each block."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, filterfalse
from operator import attrgetter

NEIGHBOUR_FEATURES = (
    "previous_link_density",
    "next_link_density",
    "previous_words",
    "next_words",
    "words_around",
)
HINT_FEATURES = (
    "heading",
    "paragraph",
    "in_main_container",
    "in_main_zone",
    "in_landmark",
    "named",
)
FEATURES = ("link_density", "words", *NEIGHBOUR_FEATURES, *HINT_FEATURES)

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div main section td".split())
LANDMARK_TAGS = frozenset("aside dialog footer form menu nav".split())
LANDMARK_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | LANDMARK_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure header hr html legend li ol p pre "
        "summary table th tr ul".split()
    )
)

# Class and id tokens that indicate boilerplate, and neutral tokens that only describe layout.
BOILERPLATE_NAMES = re.compile(
    r"ads?|adv|advert\w*|alert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|dialog|disqus|footer|"
    r"gdpr|login|masthead|menu\w*|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo\w*|"
    r"recommended|related|replies|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar|"
    r"widgets?"
)
LAYOUT_NAMES = re.compile(
    r"\d*|area|articles?|bar|block|body|bottom|box|buttons?|container|content|form|global|icons?|inline|inner|items?|"
    r"left|links?|list|main|page|panel|posts?|primary|right|secondary|section|site|slot|stories|text|thread|top|unit|"
    r"user|wrap|wrapper"
)
# Class and id patterns for the page header and the article content.
HEADER_NAMES = re.compile(r"\bheader\b")
ARTICLE_NAMES = re.compile(r"\b(article|entry|post|story)([ -]?(body|content|text))\b")
MAIN_NAMES = re.compile(
    r"(^| )(article|content|entry|main|main-content|post|story)( |$)"
)
_STATE_NAMES = re.compile(r"\b(category|has|no|tag|with)-\S+")
_WORD_BOUNDARY = re.compile(r"_|(?<=[a-z])(?=[A-Z0-9])")
# Truncate numeric references to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

UNMARKED, IN_MAIN, IN_ARTICLE = 0, 1, 2
# Minimum fraction of a page's unlinked words for a marked zone or a container, respectively, to count as main content.
MAIN_ZONE_SHARE, MAIN_CONTAINER_SHARE = 0.25, 0.4


@dataclass(slots=True)
class Block:
    """Text between block-level tags. ``article`` is the id of the innermost enclosing ``<article>``, or 0 if none."""

    text: str
    words: int
    link_density: float
    tag: str
    container: int
    zone: int
    article: int = 0
    in_landmark: bool = False
    named: bool = False

    @property
    def is_headline(self) -> bool:
        return self.tag == "h1" and self.link_density < 1

    @property
    def unlinked_words(self) -> float:
        return self.words * (1 - self.link_density)


_PADDING_BLOCK = Block("", 0, 1.0, "", 0, UNMARKED)


@dataclass(slots=True)
class _Element:
    tag: str
    block_tag: str
    container: int
    outer_container: int
    zone: int
    article: int = 0
    unseen: bool = False
    linked: bool = False
    hint: str | None = None
    first_block: int = 0


def parse_text_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_NUMERIC_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.finish()


def compute_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Return one row of ``FEATURES`` per block. Both ends of the page are padded with empty blocks of link density 1.

    ``words_around`` is the unlinked word count of the two preceding or the two following blocks, whichever is smaller.
    ``in_main_zone`` is 1 or -1 on pages that mark up their main content, and 0 otherwise. A marked zone with its
    own headline and body text qualifies as the main zone regardless of length. If an article has both, articles
    that do not are assumed to be comments or teasers and are treated as landmarks.
    """
    content_blocks = [
        block for block in blocks if not (block.in_landmark or block.named)
    ]
    articles_with_headline = _find_sections_with_headline(
        content_blocks, attrgetter("article")
    ) - {0}

    def in_landmark(block: Block) -> bool:
        return block.in_landmark or bool(
            articles_with_headline
            and block.article
            and block.article not in articles_with_headline
        )

    words_by_container = Counter()
    words_by_zone = Counter()
    for block in filterfalse(in_landmark, content_blocks):
        words_by_container[block.container] += block.unlinked_words
        words_by_zone[block.zone] += block.unlinked_words
    total_words = max(words_by_container.total(), 1)
    candidate_zones = {
        zone
        for zone, words in words_by_zone.items()
        if words >= total_words * MAIN_ZONE_SHARE
    }
    main_zone = max(
        candidate_zones
        | _find_sections_with_headline(content_blocks, attrgetter("zone")),
        default=UNMARKED,
    )
    padded = [*[_PADDING_BLOCK] * 2, *blocks, *[_PADDING_BLOCK] * 2]
    return [
        (
            block.link_density,
            block.words,
            prev1.link_density,
            next1.link_density,
            prev1.words,
            next1.words,
            min(
                prev2.unlinked_words + prev1.unlinked_words,
                next1.unlinked_words + next2.unlinked_words,
            ),
            block.tag in HEADING_TAGS,
            block.tag in ("p", "pre"),
            words_by_container[block.container] >= total_words * MAIN_CONTAINER_SHARE,
            main_zone and (1 if block.zone >= main_zone else -1),
            in_landmark(block),
            block.named,
        )
        for prev2, prev1, block, next1, next2 in zip(
            *(padded[shift:] for shift in range(5))
        )
    ]


def _find_sections_with_headline(
    blocks: list[Block], section_key: Callable[[Block], int]
) -> set[int]:
    """Return the keys of the sections that contain both a headline and unlinked body text."""
    sections_with_text = {
        section_key(block)
        for block in blocks
        if block.tag not in HEADING_TAGS and block.link_density < 1
    }
    return sections_with_text & {
        section_key(block) for block in blocks if block.is_headline
    }


class _BlockParser(HTMLParser):
    """HTML parser that tracks a stack of open elements and implicitly closes unclosed tags."""

    def __init__(self):
        super().__init__()
        self._stack = [_Element("", "", 0, 0, UNMARKED)]
        self._open = Counter()
        self._blocks: list[Block] = []
        self._hinted: dict[str, list[slice]] = {"in_landmark": [], "named": []}
        self._parts: list[str] = []
        self._linked_characters = self._containers = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close("p")
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        if tag == "a" or (
            tag in ("li", "dd", "dt", "td", "th") and self._stack[-1].block_tag == tag
        ):
            self._close(tag)
        self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._parts.append(data)
            self._linked_characters += (
                len("".join(data.split())) if self._stack[-1].linked else 0
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, instead of raising an error."""
        return self.parse_bogus_comment(i)

    def finish(self) -> list[Block]:
        """Return the blocks with element hints applied, ignoring page wrappers (elements with a title and most of the words)."""
        self._end_block()
        while len(self._stack) > 1:
            self._close(self._stack[-1].tag)
        cum_words = list(
            accumulate((block.unlinked_words for block in self._blocks), initial=0)
        )
        cum_titles = list(
            accumulate((block.tag in ("h1", "h2") for block in self._blocks), initial=0)
        )
        cum_main_headlines = list(
            accumulate(
                (block.is_headline and block.zone > UNMARKED for block in self._blocks),
                initial=0,
            )
        )
        for hint, spans in self._hinted.items():
            depth_deltas = [0] * (len(self._blocks) + 1)
            for span in spans:
                has_most_words = (
                    4 * (cum_words[span.stop] - cum_words[span.start])
                    > 3 * cum_words[-1]
                )
                if not (
                    has_most_words
                    and cum_titles[span.stop] > cum_titles[span.start]
                    and not cum_main_headlines[span.start]
                ):
                    depth_deltas[span.start] += 1
                    depth_deltas[span.stop] -= 1
            for block, depth in zip(self._blocks, accumulate(depth_deltas)):
                setattr(block, hint, depth > 0)
        return self._blocks

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        element = _Element(
            tag,
            parent.block_tag,
            parent.container,
            parent.outer_container,
            parent.zone,
            parent.article,
        )
        element.unseen = (
            parent.unseen or tag in NON_CONTENT_TAGS or "hidden" in attributes
        )
        element.unseen = element.unseen or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        element.linked = parent.linked or (tag == "a" and "href" in attributes)
        is_inline = tag not in BLOCK_TAGS and "-" not in tag
        names = (
            ""
            if is_inline or tag in ("html", "body")
            else _normalize_element_names(attributes)
        )
        if tag == "article" or ARTICLE_NAMES.search(names):
            element.zone = IN_ARTICLE
        elif tag == "main" or MAIN_NAMES.search(names):
            element.zone = max(element.zone, IN_MAIN)
        at_page_level = element.zone == UNMARKED
        if (
            tag in LANDMARK_TAGS
            or attributes.get("role") in LANDMARK_ROLES
            or (tag == "header" and at_page_level)
        ):
            element.hint = "in_landmark"
        elif tag not in HEADING_TAGS and (
            _has_boilerplate_name(names)
            or (at_page_level and HEADER_NAMES.search(names))
        ):
            element.hint = "named"
        element.first_block = len(self._blocks)
        if tag in BLOCK_TAGS:
            element.block_tag = tag
        if tag in CONTAINER_TAGS:
            self._containers += 1
            element.container, element.outer_container = (
                self._containers,
                parent.container,
            )
        if tag == "article":
            element.article = element.container
        self._stack.append(element)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            if self._stack[-1].tag in BLOCK_TAGS:
                self._end_block()
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.hint:
                self._hinted[element.hint].append(
                    slice(element.first_block, len(self._blocks))
                )

    def _end_block(self) -> None:
        if not self._parts:
            return
        if words := "".join(self._parts).split():
            element, text = self._stack[-1], " ".join(words)
            container = (
                element.outer_container
                if element.block_tag in CONTAINER_TAGS
                else element.container
            )
            link_density = self._linked_characters / (len(text) - len(words) + 1)
            dom_context = (element.block_tag, container, element.zone, element.article)
            self._blocks.append(Block(text, len(words), link_density, *dom_context))
        self._parts, self._linked_characters = [], 0


def _normalize_element_names(attributes: dict[str, str | None]) -> str:
    names = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    )
    return names and _STATE_NAMES.sub("", _WORD_BOUNDARY.sub("-", names).lower())


def _has_boilerplate_name(names: str) -> bool:
    """Check whether any name has only boilerplate tokens, ignoring layout tokens: ``cookie-bar`` does, ``binary-search`` does not."""
    non_layout_tokens = [
        list(filterfalse(LAYOUT_NAMES.fullmatch, name.split("-")))
        for name in names.split()
    ]
    return any(
        tokens and all(map(BOILERPLATE_NAMES.fullmatch, tokens))
        for tokens in non_layout_tokens
    )
