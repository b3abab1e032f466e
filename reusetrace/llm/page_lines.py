"""Strip HTML markup and extract one line per text block, in linear time.

Content selection happens downstream. Here the markup only annotates each line with a content
weight (``trust``), which scales its length, and with its enclosing layout containers.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

# Content weights for text in, respectively: an element whose name only contains a word like "side";
# a title or article inside boilerplate; an element with a boilerplate class, id or role; a
# boilerplate tag; a user comment or hidden element.
HINTED = 0.5
BURIED = 0.2
NAMED = 0.05
FURNITURE = 0.01
UNWANTED = 0.0

PAGE, MAIN, ARTICLE = range(3)

# Tags grouped by how they affect line splitting. All other tags are inline.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_BLOCK_TAGS = set(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend "
    "li ol p pre summary tbody td tfoot th thead tr ul".split()
)
_LAYOUT_TAGS = set(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section table".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _LAYOUT_TAGS
_ENDED_BY_SIBLING = {"a", "dd", "dt", "li", "option", "td", "th", "tr"}

# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_COMMENT_WORDS = set(
    "comment commentlist comments disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog announcement "
    "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer foot footer gdpr header login masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo promotion recommended "
    "related search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar trending widget widgets".split()
)
# Suffixes that do not change the meaning of a boilerplate word, as in "ad-slot" or "comment-list".
_NEUTRAL_WORDS = set(
    "area articles bar block body bottom box buttons col column container form inner item items "
    "left link links list message outer panel posts right section slot stories text thread top "
    "unit wrap wrapper x".split()
)
# Words in class names that indicate a state or topic, as in "has-sidebar" or "tag-cookies".
_QUALIFIERS = {"category", "has", "is", "layout", "no", "tag", "with", "without"}

_MARKUP = re.compile(
    r"""
      <!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>])
      (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)
      (?P<attributes>[^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_FORM_OR_TITLE = re.compile(r"<(/?form|h1)(?=[\s>])", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_ZONES = {"main": MAIN, "article": ARTICLE}
_HEADINGS = ["h1", "h2", "h3", "h4", "h5", "h6"]
_MAX_TRACKED_CONTAINERS = 6


class Place(NamedTuple):
    """The context that text inherits from its enclosing elements."""

    trust: float = 1.0
    zone: int = PAGE
    in_link: bool = False
    # Source offsets of the enclosing article and the innermost layout containers.
    article: int = 0
    boxes: tuple[int, ...] = ()
    # Hashes identifying the enclosing layout's tags and classes, the text flow it belongs to,
    # and the text flow its child paragraphs belong to.
    style: int = 0
    flow: int = 0
    paragraph_flow: int = 0

    def is_continued_by(self, other: "Place") -> bool:
        """Return whether both contexts share a text flow or article, or have nested containers."""
        pairs = (self.boxes, other.boxes), (other.boxes, self.boxes)
        is_nested = any(outer and outer[-1] in inner for outer, inner in pairs)
        return self.flow == other.flow or 0 < self.article == other.article or is_nested


class Line(NamedTuple):
    """A text block. Its ``length`` is 0 if it is mostly links and outside an article."""

    text: str = ""
    length: int = 0
    place: Place = Place()
    heading: str = ""


def extract_text_blocks(source: str) -> Iterator[Line]:
    """Yield the non-empty text blocks of a page in document order."""
    source = _unwrap_page_form(source)
    stack, open_tags = [("", Place())], Counter()
    fragments, position = [], 0

    def close_element(tag: str) -> None:
        closed_tag = None
        while open_tags[tag] and closed_tag != tag:
            closed_tag, _ = stack.pop()
            open_tags[closed_tag] -= 1

    for match in _MARKUP.finditer(source):
        if match.start() > position:
            fragments.append(
                (_unescape(source[position : match.start()]), stack[-1][1])
            )
        position = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if tag in _BLOCK_TAGS and fragments:
            yield from _joined(fragments, open_tags)
            fragments = []
        if match["end"]:
            close_element(tag)
            continue
        if tag in _BLOCK_TAGS and tag != "br":
            close_element("p")
        if tag in _ENDED_BY_SIBLING and stack[-1][0] == tag:
            close_element(tag)
        if tag == "h1":
            _discount_title_ancestor_hints(stack)
        if tag not in _VOID_TAGS and (
            tag == "a" or not match["attributes"].endswith("/")
        ):
            stack.append(
                (tag, _enter_element(stack[-1][1], tag, match["attributes"], position))
            )
            open_tags[tag] += 1
    fragments.append((_unescape(source[position:]), stack[-1][1]))
    yield from _joined(fragments, open_tags)


def _unwrap_page_form(source: str) -> str:
    """Treat a form containing the title as a div, since some sites wrap the whole page in a form."""
    for outer, inner in pairwise(_FORM_OR_TITLE.finditer(source)):
        if outer[1].lower() == "form" and inner[1].lower() == "h1":
            return f"{source[: outer.start()]}<div{source[outer.end() :]}"
    return source


def _discount_title_ancestor_hints(stack: list[tuple[str, Place]]) -> None:
    """Reduce the penalty on a title's ancestors, since "sidebar-left" may describe a whole page."""
    for level in reversed(range(len(stack))):
        tag, context = stack[level]
        if context.trust != NAMED:
            break
        stack[level] = tag, context._replace(trust=BURIED)


def _unescape(text: str) -> str:
    # Truncate numeric references to eight digits, which is already outside the Unicode range.
    # Python raises an error when parsing integers with thousands of digits.
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _joined(fragments: list[tuple[str, Place]], open_tags: Counter) -> Iterator[Line]:
    """Join a block's fragments into at most one line, dropping lower-weighted ones such as buttons."""
    if contexts := [context for text, context in fragments if text.strip()]:
        context = max(contexts, key=lambda ctx: ctx.trust)
        selected = [
            (text, ctx) for text, ctx in fragments if ctx.trust >= context.trust
        ]
        text = " ".join("".join(text for text, _ in selected).split())
        link_chars = sum(
            len(" ".join(text.split())) for text, ctx in selected if ctx.in_link
        )
        if context.zone != ARTICLE and 2 * link_chars > len(text):
            yield Line(text, 0, context)
        else:
            yield Line(
                text, len(text), context, next(filter(open_tags.get, _HEADINGS), "")
            )


def _enter_element(context: Place, tag: str, raw_attrs: str, position: int) -> Place:
    """Derive an element's context from its parent's context."""
    if tag in ("body", "html"):
        return context
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    zone = _ZONES.get(tag) or _ZONES.get(attrs.get("role"), PAGE)
    weight = min(context.trust, _element_content_weight(tag, attrs, context.zone))
    if zone > context.zone and weight > UNWANTED:
        context = context._replace(zone=zone, article=position * (zone == ARTICLE))
        weight = max(weight, BURIED)
    if tag in _LAYOUT_TAGS:
        name = attrs.get("class") or attrs.get("id")
        style = hash((context.style, tag, name))
        # An anonymous div acts as a paragraph for bare text, but its child blocks start a new flow.
        paragraph_flow = hash((style, position if tag == "div" and not name else 0))
        containers = (*context.boxes, position)[-_MAX_TRACKED_CONTAINERS:]
        context = context._replace(
            boxes=containers, style=style, flow=style, paragraph_flow=paragraph_flow
        )
    elif tag in _TEXT_BLOCK_TAGS:
        context = context._replace(flow=context.paragraph_flow)
    return context._replace(
        trust=weight, in_link=context.in_link or tag == "a" and "href" in attrs
    )


def _element_content_weight(tag: str, attrs: dict[str, str], zone: int) -> float:
    """Weight an element by its own tag and attributes. Headers inside an article are not penalized."""
    is_article_header = zone == ARTICLE and tag == "header"
    weights = [FURNITURE if tag in _BOILERPLATE_TAGS and not is_article_header else 1.0]
    if zone == ARTICLE and tag == "article":
        weights.append(NAMED)
    if "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")):
        weights.append(UNWANTED)
    # Ignore heading ids, which are anchors generated from the heading text.
    keys = ("class", "role") if tag in _HEADINGS else ("class", "id", "role")
    for name in " ".join(attrs.get(key, "") for key in keys if tag != "main").split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        matched_words = _BOILERPLATE_WORDS.intersection(words) - (
            {"header"} if zone == ARTICLE else set()
        )
        if matched_words and _QUALIFIERS.isdisjoint(words):
            head_word = [word for word in words if word not in _NEUTRAL_WORDS][-1]
            if head_word in matched_words and words[0] != "content":
                weights.append(
                    UNWANTED
                    if head_word in _COMMENT_WORDS and tag != "article"
                    else NAMED
                )
            elif tag in _BLOCK_TAGS:
                weights.append(HINTED)
    return min(weights)
