"""Parse an HTML page into text blocks and candidate containers for its main content."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Every alternative also matches at end of input, so malformed HTML is parsed in linear time.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
       | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
       | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
       | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre tr caption figcaption summary address".split()
)
_BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
_CONTROL_TAGS = set(
    "button select label template svg canvas object audio video".split()
)
_SECTION_TAGS = set(
    "main article section div center blockquote figure details fieldset".split()
)
_CONTAINER_TAGS = (
    _SECTION_TAGS | _BOILERPLATE_TAGS | set("ul ol dl table td th".split())
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS | {"br", "hr"}
_PAGE_TAGS = {"html", "head", "body"}
_CODE_TAGS = {"pre", "code"}
_TABLE_HEADER_TAGS = {"thead", "tr", "th"}
# Containers that are part of the surrounding text, and tags whose id is derived from their title.
_NESTED_CONTENT_TAGS = set("ul ol dl blockquote figure".split())
_TITLED_TAGS = set("section h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar search
    header masthead footer contentinfo copyright sidebar aside complementary related recommended
    notice notices alert cookie cookies consent gdpr popup modal dialog newsletter subscribe signup
    ad ads advert adverts advertisement advertising adsbygoogle banner sponsor sponsored promo
    share social comment comments commentlist reply replies respond disqus""".split()
)
# Words that accompany those keywords in widget names, e.g. "related-posts" but not "related-work".
_WIDGET_WORDS = set(
    """area articles bar block bottom box buttons container content form heading left links list
    main media page panel post posts reader right section site slot stories this thread title top
    user widget wrap wrapper""".split()
)
# Modifier classes describe the page's state or topic rather than the element's role.
_MODIFIER_CLASS = re.compile(
    r"(?:has|is|no|with|without|tag|category)[-_]|.*[-_](?:open|closed|enabled|disabled|free)$"
)
# Page-specific parts of a class or id: a hexadecimal hash, a UUID or a number.
_GENERATED_ID = re.compile(
    r"(?<![^\W_])(?=[a-f]*\d)[a-f\d]{6,}(?:-[a-f\d]{4,})*(?![^\W_])|\d+"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Keywords that identify a page-level wrapper, whose name may also mention the boilerplate in it.
_LAYOUT_WORDS = set("content layout main page site".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Fraction of a container's score propagated to its parent, so a plain wrapper never ranks highest.
_SCORE_DECAY = 0.7
_ARTICLE_BONUS = 2.0
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


@dataclass(slots=True)
class Container:
    """An element spanning the text blocks from ``first`` (inclusive) to ``stop`` (exclusive).

    Siblings with the same ``step`` and the same non-empty ``kind`` are treated as one text.
    """

    step: str
    parent: "Container | None"
    first: int
    is_article: bool = False
    kind: str = ""
    stop: int = 0
    characters: int = 0
    link_characters: int = 0
    links: int = 0
    score: float = 0.0

    def path(self, max_steps: int = 8) -> str:
        """Return the container's selector path, e.g. ``body>div.page>article.post``."""
        steps, container = [], self
        while container and len(steps) < max_steps:
            steps.append(container.step)
            container = container.parent
        return ">".join(reversed(steps))


@dataclass(slots=True)
class _Element:
    tag: str
    container: Container
    block_depth: int
    skipped: bool = False
    in_link: bool = False
    in_article: bool = False
    in_code: bool = False


def _split_identifier(name: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD.findall(name)))


def _is_widget_label(label: str) -> bool:
    """Return whether a label contains only boilerplate and widget keywords.

    One matching keyword is not enough, since free text may simply mention cookies or search.
    """
    return _split_identifier(label) - _BOILERPLATE_WORDS <= _WIDGET_WORDS


def _describe_element(tag: str, raw_attributes: str) -> tuple[str, str, set[str], bool]:
    """Return an element's normalised path step, kind, role keywords and whether it is hidden.

    The kind keeps the digits stripped from the step, since two columns may differ only in those.
    """
    default_kind = tag if tag == "section" else ""
    if not raw_attributes:
        return tag, default_kind, {tag}, False
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    for label_attr in ("aria-label", "id") if tag in _TITLED_TAGS else ("aria-label",):
        if label_attr in attributes and not _is_widget_label(attributes[label_attr]):
            del attributes[label_attr]
    names = [
        _GENERATED_ID.sub("", name)
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        if not _MODIFIER_CLASS.match(name)
    ]
    roles = [attributes.get(name, "") for name in ("role", "itemprop", "aria-label")]
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    step = ".".join([tag, *sorted(set(names))])
    kind = attributes.get("class", default_kind)
    return step, kind, {tag} | _split_identifier(" ".join(names + roles)), is_hidden


class Layout:
    """A parsed page: ordered text ``blocks`` with boilerplate removed, and scored ``containers``.

    Containers with no text are listed separately in ``vacant``.
    """

    def __init__(self, html: str, enter_frames: bool = False):
        self._enter_frames = enter_frames
        self.blocks: list[str] = []
        self.containers: list[Container] = []
        self.vacant: list[Container] = []
        self._open = [_Element("body", Container("body", None, 0), 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []
        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            _, closing_slash, tag, raw_attributes = match.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
        self._add_text(html[position:])
        self._close_down_to(1)
        self._end_block()
        self._finish(self._open[0].container, is_inset=False)

    @classmethod
    def of(cls, html: str) -> "Layout":
        """Parse a page. If it is all boilerplate, look for an article inside forms and wrappers."""
        layout = cls(html)
        if any(container.score for container in layout.containers):
            return layout
        fallback = cls(html, enter_frames=True)
        return (
            fallback
            if any(container.is_article for container in fallback.containers)
            else layout
        )

    def text_of(self, container: Container) -> str:
        """Return the space-joined text of a container and the siblings that continue it."""
        siblings = (
            other for other in self.containers if other.parent is container.parent
        )
        matching = (
            s for s in siblings if (s.step, s.kind) == (container.step, container.kind)
        )
        parts = matching if container.kind else [container]
        return " ".join(
            block for part in parts for block in self.blocks[part.first : part.stop]
        )

    def _is_furniture(self, tag: str, keywords: set[str], in_article: bool) -> bool:
        if self._enter_frames and not in_article:
            if tag == "form" or tag == "div" and not keywords.isdisjoint(_LAYOUT_WORDS):
                return False
        return (
            tag == "form"
            or tag != "main"
            and not keywords.isdisjoint(_BOILERPLATE_WORDS)
        )

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.skipped:
            # Truncate huge numeric character references: they exceed Unicode and int()'s limit.
            text = (
                unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))
                if "&" in text
                else text
            )
            self._pending.append(text)
            n_chars = len(text.strip())
            element.container.characters += n_chars
            if element.in_link:
                element.container.link_characters += n_chars
            else:
                element.container.score += n_chars

    def _end_block(self) -> None:
        if self._pending:
            if block := " ".join("".join(self._pending).split()):
                self.blocks.append(block)
            self._pending.clear()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = (
                () if tag == "br" else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            )
            while self._open[self._open[-1].block_depth].tag in tags_to_close:
                self._close_down_to(self._open[-1].block_depth)
        if (
            tag in _VOID_TAGS
            or tag in _PAGE_TAGS
            or (tag == "svg" and raw_attributes.endswith("/"))
        ):
            return
        parent, depth = self._open[-1], len(self._open)
        block_depth = depth if tag in _BLOCK_TAGS else parent.block_depth
        # A whole page may be wrapped in a form or misleading class; <main> is never boilerplate.
        element = _Element(
            tag, parent.container, block_depth, parent.skipped and tag != "main"
        )
        if not element.skipped:
            step, kind, keywords, is_hidden = _describe_element(tag, raw_attributes)
            if parent.in_article or tag in _TABLE_HEADER_TAGS:
                keywords.discard("header")
            # Inside code blocks, classes such as "comment" are only syntax highlighting.
            element.in_code = (
                tag in _CODE_TAGS or parent.in_code and tag not in _CONTAINER_TAGS
            )
            is_boilerplate = not element.in_code and self._is_furniture(
                tag, keywords, parent.in_article
            )
            element.skipped = is_hidden or is_boilerplate or tag in _CONTROL_TAGS
            element.in_link = tag == "a" or parent.in_link
            element.in_article = tag == "article" or parent.in_article
            if tag in _CONTAINER_TAGS and not element.skipped:
                element.container = Container(
                    step,
                    parent.container,
                    len(self.blocks),
                    is_article=tag == "article",
                    kind=kind,
                )
            element.container.links += tag == "a"
        self._open.append(element)
        self._depths[tag].append(depth)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        depths = self._depths[tag]
        # A misnested inline end tag, such as </b> or </a>, does not close blocks opened inside it.
        can_close_blocks = tag in _BLOCK_TAGS or self._open[-1].skipped
        if depths and (can_close_blocks or depths[-1] > self._open[-1].block_depth):
            self._close_down_to(depths[-1])

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.container is not self._open[-1].container:
                self._end_block()
                self._finish(
                    element.container,
                    self._open[-1].in_article or element.tag in _NESTED_CONTENT_TAGS,
                )

    def _finish(self, container: Container, is_inset: bool) -> None:
        high_link_density = (
            container.link_characters > _MENU_LINK_SHARE * container.characters
        )
        if container.links >= _MENU_LINKS and high_link_density:
            del self.blocks[container.first :]
            while self.containers and self.containers[-1].first >= container.first:
                self.containers.pop()
        container.stop = len(self.blocks)
        if container.stop == container.first:
            self.vacant.append(container)
            return
        if parent := container.parent:
            parent.score += container.score * (1 if is_inset else _SCORE_DECAY)
            parent.characters += container.characters
            parent.link_characters += container.link_characters
            parent.links += container.links
        if container.is_article:
            container.score *= _ARTICLE_BONUS
        self.containers.append(container)
