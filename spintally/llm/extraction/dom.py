"""Parse possibly malformed HTML into a tree of block elements and their text, removing boilerplate by its markup."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)

# Inline elements do not break a line of text, and void elements have no content.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr object picture q rp rt ruby "
    "s samp select small span strike strong sub sup svg time tt u var".split()
)
_BREAK_TAGS = frozenset("br hr html head body".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS | {"p"}, HEADINGS),
}

# As in browsers, elements beyond this depth are flattened. Their text is preserved.
MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
      | (script|style|title|textarea|noscript|iframe)(?=[\s>]) (?:[^>]*/>|.*?(?:</\1[^>]*>?|\Z))
      | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text between block boundaries, with its link text length and link count."""

    text: str
    link_chars: int
    links: int


class Element:
    """A block element. ``label`` combines its tag, classes and id; statistics cover the whole subtree."""

    def __init__(self, tag: str, label: str, is_furniture: bool = False):
        self.tag = tag
        self.label = label
        self.is_furniture = is_furniture
        self.children: list[Element | Block] = []
        self.chars = self.link_chars = self.links = 0
        self.tags = {tag}
        self.pending: list[str] = []
        self.pending_links: list[str] = []

    def elements(self) -> list["Element"]:
        return [child for child in self.children if isinstance(child, Element)]

    def blocks(self) -> Iterator[tuple["Element", Block]]:
        """Yield ``(parent, block)`` for every block in the subtree, in document order."""
        for child in self.children:
            if isinstance(child, Block):
                yield self, child
            else:
                yield from child.blocks()

    def end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                link_chars = min(sum(map(len, self.pending_links)), len(text))
                self.children.append(Block(text, link_chars, len(self.pending_links)))
            self.pending, self.pending_links = [], []

    def keep(self, children: list["Element | Block"]) -> None:
        """Replace this element's children with the non-empty ``children`` and recompute its statistics."""
        self.children, self.tags = [], {self.tag}
        self.chars = self.link_chars = self.links = 0
        for child in children:
            if chars := len(child.text) if isinstance(child, Block) else child.chars:
                self.children.append(child)
                self.chars += chars
                self.link_chars += child.link_chars
                self.links += child.links
                self.tags.update(getattr(child, "tags", ()))


def parse_page(html: str) -> Element:
    """Parse ``html`` into a tree in linear time, decoding character references and collapsing whitespace."""
    root = _build_tree(html)
    _remove_boilerplate(root, root.chars, in_article=False)
    return root


def _build_tree(html: str) -> Element:
    stack = [Element("", "")]
    open_tags = Counter()
    in_link = False

    def close_element() -> str:
        element = stack.pop()
        element.end_block()
        element.keep(element.children)
        open_tags[element.tag] -= 1
        return element.tag

    # split() returns each text segment followed by the pattern's four capture groups.
    tokens = iter([*_MARKUP.split(html), None, None, None, None])
    for text, _, is_end_tag, tag, attributes in zip(*[tokens] * 5):
        if text:
            stack[-1].pending.append(unescape(text))
            if in_link:
                stack[-1].pending_links.append(text.strip())
        if not tag or (tag := tag.lower()) in _VOID_TAGS:
            continue
        is_inline = tag in _INLINE_TAGS
        if tag == "a" or (is_end_tag and not is_inline):
            in_link = not is_end_tag and "href" in attributes.lower()

        if is_end_tag and open_tags[tag]:
            while close_element() != tag:
                pass
        elif (
            is_end_tag
            or tag in _BREAK_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            if not is_inline:
                stack[-1].end_block()
        elif is_inline:
            # Inline boilerplate is not attached to the tree, so the surrounding text stays in one block.
            if open_tags[tag] or _classify_element(tag, attributes)[1]:
                stack.append(Element(tag, tag, is_furniture=True))
                open_tags[tag] += 1
        else:
            while stack[-1].tag == "p" or stack[-1].tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                close_element()
            parent, element = stack[-1], Element(
                tag, *_classify_element(tag, attributes)
            )
            parent.end_block()
            if len(stack) < MAX_DEPTH + element.is_furniture:
                parent.children.append(element)
                stack.append(element)
                open_tags[tag] += 1

    root = stack[0]
    while stack:
        close_element()
    return root


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and whether its markup identifies it as hidden or boilerplate."""
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    # Skip headings, whose ids just repeat their text.
    has_boilerplate_word = tag not in HEADINGS and not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    # An id containing digits identifies a single list item rather than a type of element.
    stable_ids = [
        name for name in attrs.get("id", "").split() if not any(map(str.isdigit, name))
    ]
    label = " ".join([tag, *sorted(attrs.get("class", "").split()), *stable_ids])
    return label, bool(is_hidden or has_boilerplate_word or tag in _BOILERPLATE_TAGS)


def _remove_boilerplate(element: Element, page_chars: int, in_article: bool) -> bool:
    """Remove boilerplate and link lists from the subtree in place, and return whether it changed."""
    retained, changed = [], False
    for child in element.children:
        if isinstance(child, Block):
            retained.append(child)
        elif child.is_furniture and not _wraps_article(child, page_chars):
            changed = True
            if in_article and "header" in child.label:
                retained.extend(
                    dict.fromkeys(
                        parent for parent, _ in child.blocks() if parent.tag in HEADINGS
                    )
                )
        else:
            changed |= _remove_boilerplate(
                child, page_chars, in_article or child.tag in ("article", "main")
            )
            if (
                child.tag != "p"
                and child.links >= 3
                and child.link_chars >= 0.7 * child.chars - 3 * child.links
            ):
                changed = True
            else:
                retained.append(child)
    if changed:
        element.keep(retained)
    return changed


def _wraps_article(element: Element, page_chars: int) -> bool:
    """Return whether the element wraps the main content, e.g. a page-wide form or a ``has-sidebar`` container."""
    has_article_content = {"h1", "p"} <= element.tags and element.tag != "header"
    return "main" in element.tags or (
        has_article_content
        and ("article" in element.tags or 2 * element.chars > page_chars)
    )
