"""Parse HTML into a flat sequence of text blocks and compute features for classifying them.

A block is the text between two non-inline tags. The word count and link density of a block and its two neighbours
separate most content from boilerplate (Kohlschuetter, Fankhauser and Nejdl, "Boilerplate detection using shallow
text features", WSDM 2010). They cannot distinguish a short paragraph from an ad, or a long one from a user comment,
so the features also describe the block's enclosing element.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridmetrics.llm.kernels.arrays import CHUNK_BYTES, byte_lengths, chunk_slices
from gridmetrics.llm.kernels.trees import DecisionTree

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "in_furniture",
    "container",
    "next_container",
)

# Content hints derived from an element's markup. _FURNITURE marks boilerplate.
_FURNITURE = -1
_BANNER = 0
_PLAIN = 1
_MAIN = 2
_ARTICLE = 3
# For blocks inside the element with the most prose, the `container` feature is the content hint. If no element
# stands out from the whole page, it distinguishes blocks in nested containers (_BOXED) from top-level ones (_LOOSE).
_OUTSIDE, _BOXED, _LOOSE = -2, -1, 0
_EMPTY_BLOCK_FEATURES = (0, 0, False, False, _OUTSIDE)
_PROSE_WEIGHTS = {_PLAIN: 1, _MAIN: 2, _ARTICLE: 16}

# Tags grouped by their role in the HTML standard.
_UNRENDERED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|noframes|iframe|template|svg"
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure header li ol p pre table tbody tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})

# Content hints for tag names and for keywords in class, id and role attributes.
_TAG_HINTS = dict.fromkeys(
    "aside button dialog footer form label menu nav select".split(), _FURNITURE
)
_TAG_HINTS |= {"header": _BANNER, "main": _MAIN, "article": _ARTICLE}
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus "
    "foot footer gdpr legal login menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond responses search share sharing side sidebar signup social sponsor "
    "sponsored subscribe tags toolbar topbar widget".split()
)
_WORD_HINTS = (
    (_FURNITURE, _BOILERPLATE_WORDS),
    (_ARTICLE, {"article", "entry", "post", "story"}),
    (_BANNER, {"head", "header", "logo", "masthead"}),
    (_MAIN, {"content", "main"}),
)

# Capture groups: the name of an unrendered element, then the slash, name and attributes of any other tag.
# Unterminated markup extends to the end of the page, as in a browser, so no text is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|({_UNRENDERED_TAGS_PATTERN})(?=[\s/>])(?![^<>]*+(?<=/)>).*?(?:</\1[^>]*+>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar and tag-social do not identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
# Python rejects integer strings with thousands of digits, so truncate long numeric references before decoding.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class _Element:
    """A non-inline element with aggregate statistics about its contents."""

    name: str
    attributes: str
    parent: "_Element | None"
    hint: int
    words: int = 0
    blocks: int = 0
    prose: float = 0
    has_title: bool = False
    has_main: bool = False
    furniture: bool = False
    # The outermost enclosing element (possibly this one) with the strongest content hint.
    region: "_Element | None" = None


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element


def extract_page_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return a page's block texts in order, and a matrix with one row of :data:`FEATURES` per block."""
    blocks, elements = _parse_blocks(html)
    _mark_boilerplate(blocks, elements)
    container_features = _compute_container_features(blocks, elements)
    block_features = [
        (
            num_words,
            link_density,
            element.name in _HEADING_TAGS,
            element.furniture,
            container_features[element],
        )
        for _, num_words, link_density, element in blocks
    ]
    padded = np.array(
        [_EMPTY_BLOCK_FEATURES, *block_features, _EMPTY_BLOCK_FEATURES], float
    )
    previous = padded[:-2]
    current = padded[1:-1]
    following = padded[2:]
    features = np.hstack(
        [
            current[:, :2],
            previous[:, :2],
            following[:, :2],
            current[:, 2:],
            following[:, -1:],
        ]
    )
    return [block.text for block in blocks], features


def extract_main_texts(tree: DecisionTree, pages: pa.Array) -> pa.Array:
    """Return each page's main text: the blocks that ``tree`` classifies as content, joined with spaces."""
    extracted = [pa.array([], pa.string())]
    for chunk in chunk_slices(byte_lengths(pages), CHUNK_BYTES):
        sources = pages[chunk].cast(pa.large_binary()).to_pylist()
        texts, features = zip(
            *(
                extract_page_blocks(source.decode(errors="replace"))
                for source in sources
            )
        )
        is_content = iter(tree.predict(np.vstack(features)).tolist())
        extracted.append(
            pa.array(
                [
                    " ".join([text for text in page if next(is_content)])
                    for page in texts
                ]
            )
        )
    return pa.concat_arrays(extracted)


def _parse_blocks(html: str) -> tuple[list[_Block], list[_Element]]:
    """Parse HTML into its visible blocks and all elements, parents before children. Tolerates unbalanced tags."""
    blocks = []
    elements = [_Element("", "", None, _PLAIN)]
    # One stack entry per open tag: (tag name, innermost element, inside a link, hidden).
    stack = [("", elements[0], False, False)]
    open_tags = Counter()
    text_parts, link_parts = [], []

    def flush_block() -> None:
        if words := "".join(text_parts).split():
            text = " ".join(words)
            link_density = len("".join("".join(link_parts).split())) / (
                len(text) - len(words) + 1
            )
            blocks.append(_Block(text, len(words), link_density, stack[-1][1]))
        text_parts.clear()
        link_parts.clear()

    def close_tag(name: str) -> None:
        while True:
            closed_name, element, _, _ = stack[-1]
            if text_parts and element is not stack[-2][1]:
                flush_block()
            stack.pop()
            open_tags[closed_name] -= 1
            if closed_name == name:
                return

    tokens = _MARKUP_PATTERN.split(html) + [None] * 4
    for text, slash, name, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text and not stack[-1][3]:
            text_parts.append(
                unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if stack[-1][2]:
                link_parts.append(text_parts[-1])
        if name is None or (name := name.lower()) in _DOCUMENT_TAGS:
            continue
        if name == "br" and stack[-1][1].name in _PROSE_TAGS:
            text_parts.append(" ")
        elif text_parts and name not in _INLINE_TAGS:
            flush_block()
        if slash:
            if open_tags[name] and (
                name not in _INLINE_TAGS or _has_start_tag_in_scope(stack, name)
            ):
                close_tag(name)
            elif name == "a":
                stack[-1] = (*stack[-1][:2], False, stack[-1][3])
        elif name not in _VOID_TAGS:
            hint, is_link, is_hidden = (
                _parse_attributes(attributes) if attributes else (_PLAIN, False, False)
            )
            if name not in _INLINE_TAGS:
                while stack[-1][1].name == "p" or stack[-1][
                    1
                ].name in _IMPLIED_END_TAGS.get(name, ()):
                    close_tag(stack[-1][1].name)
            _, element, in_link, parent_hidden = stack[-1]
            if name not in _INLINE_TAGS:
                hint = hint if hint == _FURNITURE else _TAG_HINTS.get(name, hint)
                element = _Element(
                    name,
                    attributes,
                    element,
                    hint,
                    has_title=name == "h1",
                    has_main=name == "main",
                )
                elements.append(element)
            stack.append(
                (
                    name,
                    element,
                    is_link if name == "a" else in_link,
                    parent_hidden or is_hidden,
                )
            )
            open_tags[name] += 1
    flush_block()
    return blocks, elements


def _has_start_tag_in_scope(stack: list[tuple], name: str) -> bool:
    """Check whether an inline end tag has a nearby start tag, so a misplaced one cannot close a whole section."""
    return stack[-1][0] == name or any(
        entry[0] == name and entry[1] is stack[-1][1] for entry in stack[-8:]
    )


def _parse_attributes(source: str) -> tuple[int, bool, bool]:
    """Return a tag's content hint, whether it has an ``href``, and whether it is hidden."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }
    is_hidden = (
        "hidden" in attrs
        or "style" in attrs
        and bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"]))
    )
    hint = _PLAIN
    if names := " ".join(
        [attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs]
    ):
        words = set(
            map(
                str.lower,
                _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names)),
            )
        )
        hint = next(
            (word_hint for word_hint, keywords in _WORD_HINTS if words & keywords),
            _PLAIN,
        )
    return hint, "href" in attrs, is_hidden


def _mark_boilerplate(blocks: list[_Block], elements: list[_Element]) -> None:
    """Propagate hints down the tree, ignoring boilerplate hints on elements that wrap most of the page."""
    root = elements[0]
    root.region = root
    for block in blocks:
        block.element.words += block.words
        block.element.blocks += 1
    for element in elements[:0:-1]:
        parent = element.parent
        parent.words += element.words
        parent.blocks += element.blocks
        parent.has_title |= element.has_title
        parent.has_main |= element.has_main
    for element in elements[1:]:
        parent = element.parent
        is_boilerplate = (
            element.hint == _FURNITURE
            or element.hint == _BANNER
            and parent.region.hint == _PLAIN
        )
        wraps_page = (
            element.has_main
            or element.has_title
            and 2 * element.words > root.words
            and element.blocks > 2
        )
        element.furniture = parent.furniture or is_boilerplate and not wraps_page
        element.region = element if element.hint > parent.region.hint else parent.region


def _compute_container_features(
    blocks: list[_Block], elements: list[_Element]
) -> dict[_Element, int]:
    """Compute the ``container`` feature of each element.

    A paragraph adds its full prose score to its container, and half to that container's parent.
    """
    for block in blocks:
        if not block.element.furniture:
            container = block.element
            while container is not container.region and (
                container.name in _PROSE_TAGS or container.blocks == 1
            ):
                container = container.parent
            prose_score = block.words * (1 - block.link_density)
            container.prose += prose_score
            if container is not container.region:
                container.parent.prose += prose_score / 2
    best = max(
        elements,
        key=lambda elem: elem.prose
        * _PROSE_WEIGHTS[elem.region.hint]
        * (3 if elem.has_title else 1),
    )
    container_type = best.region.hint
    if container_type == _ARTICLE:
        best = best.region
    elif container_type == _PLAIN and best.blocks == elements[0].blocks:
        container_type = _LOOSE

    container_features = {None: _OUTSIDE}
    for element in elements:
        if element is best or _is_content_continuation(element, best):
            container_features[element] = container_type
        elif (
            container_features[element.parent] == _LOOSE
            and element.name not in _PROSE_TAGS
        ):
            container_features[element] = _BOXED
        else:
            container_features[element] = container_features[element.parent]
    return container_features


def _is_content_continuation(element: _Element, best: _Element) -> bool:
    """Check whether ``element`` is a sibling of ``best`` that holds its title or a section with the same markup."""
    if element.parent is not best.parent:
        return False
    same_markup = (element.name, element.attributes) == (best.name, best.attributes)
    is_section = (
        same_markup
        and best.name != "article"
        and (best.name == "section" or "class" in best.attributes)
    )
    return (
        is_section or element.has_title and element.blocks <= 2 and not best.has_title
    )
