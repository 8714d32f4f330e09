"""Parse an HTML page into containers, each with a DOM path and a main-content score."""

import html
import re
import zlib
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field

# Matches a comment, raw-text element, tag or declaration. Any of them may be truncated at the end of the page.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))"""
    r"""|<(script|style|title|textarea)(?=[\s>]).*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
# Python rejects integer strings with thousands of digits. Truncating to eight still gives an invalid code point.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_NON_NESTING_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = {"article", "div", "main", "section", "td"}
_LIST_TAGS = {"dl", "ol", "table", "ul"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6", "th"}
_CLOSED_BY_SIBLING = {"a", "dd", "dt", "li", "option", "td", "th", "tr"}

# Boilerplate is detected by tag, by ARIA role, or by a keyword in the class or id.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

# Modifier classes describe a state or topic rather than the element's role, e.g. "has-sidebar" or "tag-cookies".
_MODIFIER = re.compile(
    r"(?:has|with|without|no|is|tag|category|author)[-_].*|.*[-_](?:open|closed|enabled|free)"
)
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_MAX_PATH_DEPTH = 6
_SHARE_FOR_PARENT = 0.5
_SHARE_INSIDE_FURNITURE = 0.05
_ARTICLE_BONUS, _TITLE_BONUS = 2.5, 2.2
_MENU_LINK_DENSITY = 0.7


@dataclass(slots=True, eq=False)
class Block:
    """A container, list, paragraph with a class or id, or boilerplate element. Its stats exclude nested boilerplate."""

    tag: str
    names: str
    steps: tuple[str, ...]
    depth: int = 0
    furniture: str = ""
    trust: float = 1.0
    content: list["str | Box"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    heading_chars: int = 0
    titled: bool = False
    credit: float = 0.0
    digest: int = 0

    @property
    def path(self) -> str:
        return ">".join(self.steps)

    @property
    def score(self) -> float:
        """Score by non-link text length, discounted by nesting depth. Articles and titled containers get a bonus."""
        base_score = (
            (self.chars - self.link_chars + 1) * _ARTICLE_BONUS
            if self.tag == "article"
            else self.credit
        )
        return (
            base_score
            * self.trust
            * (_TITLE_BONUS if self.titled and self.tag != "body" else 1)
        )

    def text(self) -> str:
        """Return the text in document order, with boilerplate removed and whitespace collapsed."""
        fragments, stack = [], self.content[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                fragments.append(node)
            elif not node.furniture:
                stack += node.content[::-1]
        return " ".join("".join(fragments).split())


class Outline:
    """An HTML parser that tolerates malformed markup. ``containers`` is in document order, starting with the body.

    Containers and ``named_paragraphs`` whose path is in ``template_paths`` are always treated as boilerplate.
    """

    def __init__(self, page: str, template_paths: Collection[str] = ()):
        self.containers = [Block("body", "", ("body",))]
        self.named_paragraphs = []
        self._template_paths = template_paths
        self._stack = [("body", self.containers[0])]
        self._open = Counter()
        position = 0
        for match in _MARKUP.finditer(page):
            if match.start() > position:
                self._add_text(page[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(page[position:])
        while len(self._stack) > 1:
            self._pop()

    def _add_text(self, raw_text: str) -> None:
        block, text = self._stack[-1][1], html.unescape(
            _OVERLONG_CHAR_REF.sub(r"&#\1", raw_text)
        )
        block.content.append(text)
        if n_chars := len(text.strip()):
            block.chars += n_chars
            block.digest = zlib.crc32(text.encode(), block.digest)
            if self._open["h1"]:
                block.heading_chars += n_chars
                block.titled = True
            if self._open["a"] and not self._open["h1"]:
                block.link_chars += n_chars
            else:
                block.credit += n_chars

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _CLOSED_BY_SIBLING and self._stack[-1][0] == tag:
            self._pop()
        if tag not in _INLINE_TAGS:
            self._end("p")
        if (
            tag in _NON_NESTING_TAGS
            or raw_attrs == "/"
            or raw_attrs.endswith(('"/', "'/", " /"))
        ):
            return
        block = parent = self._stack[-1][1]
        parent.links += tag == "a"
        names, boilerplate = self._describe(tag, raw_attrs) if raw_attrs else ("", "")
        boilerplate = tag if tag in _BOILERPLATE_TAGS else boilerplate
        if (
            boilerplate
            or tag in _CONTAINER_TAGS
            or tag in _LIST_TAGS
            or (names and tag == "p")
        ):
            selector = ".".join([tag, *_SERIAL_NUMBER.sub("#", names.lower()).split()])
            block = Block(
                tag,
                names,
                (*parent.steps, selector)[-_MAX_PATH_DEPTH:],
                parent.depth + 1,
                boilerplate,
                parent.trust,
            )
            if self._template_paths and block.path in self._template_paths:
                block.furniture = "template"
            if block.furniture:
                block.trust *= _SHARE_INSIDE_FURNITURE
            elif tag in _CONTAINER_TAGS:
                self.containers.append(block)
            elif tag == "p":
                self.named_paragraphs.append(block)
            parent.content.append(block)
        self._stack.append((tag, block))
        self._open[tag] += 1

    def _describe(self, tag: str, raw_attrs: str) -> tuple[str, str]:
        """Return an element's class names (falling back to its id) and the boilerplate type its attributes imply."""
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attrs)
        }
        classes = sorted(
            name
            for name in attributes.get("class", "").split()
            if not _MODIFIER.fullmatch(name)
        )
        names = " ".join(classes) or attributes.get("id", "")
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            return names, "hidden"
        if attributes.get("role") in _BOILERPLATE_ROLES:
            return names, attributes["role"]
        if (
            tag in _HEADING_TAGS
            or tag == "main"
            or self._open["pre"]
            or self._open["code"]
        ):
            return names, ""
        words = map(str.lower, _WORD.findall(f"{names} {attributes.get('id', '')}"))
        return names, min(_BOILERPLATE_WORDS.intersection(words), default="")

    def _end(self, tag: str) -> None:
        innermost = self._stack[-1][0]
        # A misplaced inline end tag must not close block elements opened after its start tag.
        if self._open[tag] and (tag not in _INLINE_TAGS or innermost in _INLINE_TAGS):
            while self._pop() != tag:
                pass
        if tag not in _INLINE_TAGS:
            self._stack[-1][1].content.append(" ")

    def _pop(self) -> str:
        tag, block = self._stack.pop()
        self._open[tag] -= 1
        parent = self._stack[-1][1]
        if block is parent:
            return tag
        if (
            block.furniture == "header"
            and block.titled
            and (self._open["article"] or self._open["main"])
        ):
            block.furniture, block.heading_chars = "", block.chars
        elif (
            tag != "p"
            and block.links > 1
            and block.link_chars > _MENU_LINK_DENSITY * block.chars
            and not block.heading_chars
        ):
            block.furniture = "menu"
        if not block.furniture and block.chars:
            is_title_only = (
                block.titled and block.heading_chars == block.chars and tag != "article"
            )
            is_part_of_parent = (
                is_title_only
                or tag not in _CONTAINER_TAGS
                or (tag == "section" and not block.names)
            )
            parent.credit += block.credit * (
                1 if is_part_of_parent else _SHARE_FOR_PARENT
            )
            parent.titled |= is_title_only
            parent.chars += block.chars
            parent.link_chars += block.link_chars
            parent.links += block.links
            parent.heading_chars += block.heading_chars
            parent.digest = zlib.crc32(block.digest.to_bytes(4), parent.digest)
        return tag
