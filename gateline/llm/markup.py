"""Parse possibly malformed HTML into text blocks and their tag paths."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Elements whose content is not markup and is never rendered as page text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes|xmp"
_TOKEN_PATTERN = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
    |<(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    |<(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    |<[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(r"(?:class|id|role|style)\s*=|hidden")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Elements whose content is markup that a browser does not render.
_HIDDEN_TAGS = frozenset("template canvas video audio".split())

# The HTML standard's void and phrasing elements. Any other element starts a block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr
    picture q rp rt ruby s samp select small span strike strong sub sup svg time tt u var""".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "body": {"head"},
}

# Tags, roles and class or id keywords that mark non-article content.
_ASIDE_TAGS = frozenset(
    "nav aside footer menu dialog template button select svg canvas video audio".split()
)
_ASIDE_KEYWORDS = frozenset(
    """navigation complementary contentinfo dialog alertdialog alert comment comments respond
    replies disqus related recommended""".split()
)
# These also appear on page-level wrappers, so an article nested in them still counts as content.
_LAYOUT_TAGS = frozenset("header form".split())
_LAYOUT_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    menu breadcrumb breadcrumbs pagination pager toolbar header masthead footer copyright sidebar
    aside widget cookie cookies consent gdpr notice popup modal newsletter subscribe signup login
    search share sharing social""".split()
)
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")


@dataclass(eq=False)
class TagPath:
    """All elements that share the same sequence of tags and classes from the root.

    Attributes:
        is_aside: Whether this path or an ancestor is marked as non-article content. All
            descendants inherit the flag.
        is_frame: Whether this path or an ancestor is marked as page layout. Unlike ``is_aside``,
            the flag is reset by a nested ``article`` or ``main``.
    """

    parent: "TagPath | None" = None
    tag: str = ""
    is_aside: bool = False
    is_frame: bool = False
    in_article: bool = False
    children: dict = field(default_factory=dict, repr=False)


@dataclass
class TextBlock:
    """Text between two block boundaries, with the number of characters inside links."""

    path: TagPath
    text: str
    link_chars: int


def parse_blocks(page: str) -> tuple[list[TextBlock], list[TagPath], list[str]]:
    """Return the page's text blocks in order, its tag paths (parents first) and its visible lines.

    Blocks exclude inline elements marked as non-article content, such as buttons. The visible lines
    include such a block both with and without those elements.
    """
    parser, position = _BlockParser(), 0
    for token in _TOKEN_PATTERN.finditer(page):
        parser.text(page[position : token.start()])
        position = token.end()
        if token["closes"]:
            parser.close(token["tag"].lower())
        elif token["tag"]:
            parser.open(token["tag"].lower(), token["attributes"])
    parser.text(page[position:])
    parser.end_block()
    return parser.blocks, parser.paths, parser.shown


class _BlockParser:
    """Tracks the stack of open elements, each with the tag path of the block holding its text."""

    def __init__(self):
        self.blocks, self.paths = [], [TagPath()]
        self.stack = [("", self.paths[0], False, False)]
        self.open_tags = Counter()
        self.pending, self.link_chars = [], 0
        self.shown, self.pending_shown = [], []

    def text(self, raw_text: str) -> None:
        if not raw_text:
            return
        _, _, is_excluded, is_hidden = self.stack[-1]
        text = html.unescape(raw_text)
        if not is_hidden:
            self.pending_shown.append(text)
        if not is_excluded:
            self.pending.append(text)
            if self.open_tags["a"]:
                self.link_chars += len(text.strip())

    def end_block(self) -> None:
        if not (self.pending or self.pending_shown):
            return
        text = _normalize_line(self.pending)
        visible_text = (
            text
            if self.pending_shown == self.pending
            else _normalize_line(self.pending_shown)
        )
        if text:
            self.blocks.append(
                TextBlock(self.stack[-1][1], text, min(self.link_chars, len(text)))
            )
        if visible_text:
            self.shown.append(visible_text)
            if text and text != visible_text:
                self.shown.append(text)
        self.pending, self.pending_shown, self.link_chars = [], [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.pending.append(" ")
            self.pending_shown.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _INLINE_TAGS:
            if tag == "a":
                self.close("a")
            if not attributes.endswith((" /", '"/')) and attributes != "/":
                _, path, is_excluded, is_hidden = self.stack[-1]
                (_, is_aside, is_layout), hides_content = _classify_element(
                    tag, attributes
                )
                self._push(
                    tag,
                    path,
                    is_excluded or is_aside or is_layout,
                    is_hidden or hides_content,
                )
        elif tag not in _VOID_TAGS:
            self.end_block()
            self.close("p")
            while (open_block := self.stack[-1][1].tag) in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close(open_block)
            _, path, is_excluded, is_hidden = self.stack[-1]
            labels, hides_content = _classify_element(tag, attributes)
            self._push(
                tag,
                self._step(path, tag, labels),
                is_excluded,
                is_hidden or hides_content,
            )

    def close(self, tag: str) -> None:
        if tag == "p" or self.open_tags[tag] and tag not in _INLINE_TAGS:
            self.end_block()
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            closed_tag = self.stack.pop()[0]
            self.open_tags[closed_tag] -= 1

    def _push(
        self, tag: str, path: TagPath, is_excluded: bool, is_hidden: bool
    ) -> None:
        self.stack.append((tag, path, is_excluded, is_hidden))
        self.open_tags[tag] += 1

    def _step(
        self, parent: TagPath, tag: str, labels: tuple[str, bool, bool]
    ) -> TagPath:
        _, is_aside, is_layout = labels
        if (tag, labels) not in parent.children:
            is_title = tag == "h1" and parent.in_article
            resets_layout = is_title or tag in ("article", "main")
            path = TagPath(
                parent,
                tag,
                is_aside=is_aside or parent.is_aside,
                is_frame=is_layout or parent.is_frame and not resets_layout,
                in_article=parent.in_article or tag == "article",
            )
            parent.children[tag, labels] = path
            self.paths.append(path)
        return parent.children[tag, labels]


def _normalize_line(fragments: list[str]) -> str:
    text = "".join(fragments).strip()
    # The plain space is the only printable whitespace, so most blocks can skip the split.
    if "  " in text or not text.isprintable():
        text = " ".join(text.split())
    return text


def _classify_element(tag: str, attributes: str) -> tuple[tuple[str, bool, bool], bool]:
    """Return an element's labels and whether it hides its content.

    The labels are the class or id that distinguishes it from its siblings, whether it is an aside,
    and whether it is a layout element.
    """
    attributes = attributes.lower()
    if (
        not attributes
        or tag in ("html", "body")
        or not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
    ):
        return ("", tag in _ASIDE_TAGS, tag in _LAYOUT_TAGS), tag in _HIDDEN_TAGS
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # The id of a heading or an anchor repeats its text, and says nothing about its role.
    container_id = (
        attrs.get("id", "")
        if tag in ("div", "section", "ul", "ol", "table", "td")
        else ""
    )
    names = f"{attrs.get('class', '')} {container_id} {attrs.get('role', '')}".split()
    names = [name for name in names if not name.startswith(_STATE_PREFIXES)]
    words = re.findall(r"[a-z]+", " ".join(names))
    is_hidden = "hidden" in attrs or tag in _HIDDEN_TAGS
    is_hidden = is_hidden or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    is_aside = is_hidden or tag in _ASIDE_TAGS or not _ASIDE_KEYWORDS.isdisjoint(words)
    is_aside = is_aside or attrs.get("aria-hidden") == "true"
    is_layout = tag in _LAYOUT_TAGS or not _LAYOUT_KEYWORDS.isdisjoint(words)
    return (attrs.get("class") or container_id, is_aside, is_layout), is_hidden
