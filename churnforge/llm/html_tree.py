"""Parse an HTML page into text blocks and the hashed subtrees that contain them.

Like a browser, the parser is lenient: it infers omitted end tags and ignores unmatched ones. It is iterative, so
nesting depth is unlimited.
"""

import re
from collections import Counter
from html import unescape

import xxhash

ARTICLE = "article"
MAIN = "main"
CHROME = "chrome"

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*"""
# Matches non-content markup (comments, raw text elements, declarations), or a tag's slash, name and attributes.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"|[!?][^>]*>?"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")

_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture q rp rt "
    "ruby s samp small span strike strong sub sup svg time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
# Open elements that each start tag implicitly closes. In addition, every block-level start tag closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
    "body": ("head",),
}
# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "share sidebar social sponsor sponsored subscribe".split()
)
# Prefixes of class names that describe an element's state or topic rather than its role.
_STATE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")


class Subtree:
    """An element spanning the text blocks from `first` to `stop` (exclusive).

    `slot` is a hash of the tag and class path from the root. `digest` is a hash of that path and all descendant
    text. `role` is the role inferred from the markup, if any.
    """

    __slots__ = ("tag", "role", "slot", "digest", "first", "stop")

    def __init__(self, tag: str, role: str | None, slot: int, first: int):
        self.tag = tag
        self.role = role
        self.slot = slot
        self.digest = slot
        self.first = first
        self.stop = first


class Page:
    """A parsed page: text `blocks` in document order, their link-only flags (`links`), and non-empty `subtrees`.

    `ends[n]` is the cumulative length of the first `n` blocks.
    """

    def __init__(self, html: str):
        self.blocks: list[str] = []
        self.links: list[bool] = []
        self.ends = [0]
        self.subtrees: list[Subtree] = []
        self._open = [Subtree("", None, 0, 0)]
        self._open_tags = Counter()
        self._pieces = []
        self._in_link = False
        self._has_prose = False
        # State for skipping inline boilerplate: its tag, that tag's nesting count, and the enclosing block's depth.
        self._muted_tag = ""
        self._muted_count = 0
        self._muted_depth = 0

        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._handle_tag(tag.lower(), attributes, bool(slash))
            if text:
                self._add_text(text)
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def chars(self, subtree: Subtree) -> int:
        return self.ends[subtree.stop] - self.ends[subtree.first]

    def _add_text(self, text: str) -> None:
        if not self._muted_count:
            self._pieces.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._has_prose = (
                self._has_prose
                or not self._in_link
                and any(map(str.isalnum, self._pieces[-1]))
            )

    def _handle_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        in_svg = (
            self._muted_count and self._muted_tag == "svg" and not self._open_tags[tag]
        )
        if tag in _INLINE_TAGS:
            self._handle_inline(tag, attributes, is_end_tag)
        elif tag not in _VOID_TAGS and not in_svg:
            self._end_block()
            if is_end_tag and self._open_tags[tag]:
                while self._close() != tag:
                    pass
            elif not is_end_tag and tag not in _BREAK_TAGS:
                self._start(tag, attributes)

    def _handle_inline(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        if attributes.endswith("/") and tag != "a":
            return
        if self._muted_count:
            self._muted_count += (tag == self._muted_tag) * (-1 if is_end_tag else 1)
        elif (
            not is_end_tag
            and _parse_role_and_classes(tag, attributes)[0] == CHROME
            and not self._open_tags["pre"]
        ):
            self._muted_tag, self._muted_count, self._muted_depth = (
                tag,
                1,
                len(self._open),
            )

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        role, classes = _parse_role_and_classes(tag, attributes)
        path_hash = xxhash.xxh3_64_intdigest(
            f"{tag} {classes}".encode(), self._open[-1].slot
        )
        self._open.append(Subtree(tag, role, path_hash, len(self.blocks)))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        subtree = self._open.pop()
        self._open_tags[subtree.tag] -= 1
        self._in_link = False
        if len(self._open) < self._muted_depth:
            self._muted_count = 0
        subtree.stop = len(self.blocks)
        if subtree.first < subtree.stop:
            self.subtrees.append(subtree)
            self._absorb(subtree.digest.to_bytes(8, "little"))
        return subtree.tag

    def _end_block(self) -> None:
        if self._pieces and (block := " ".join("".join(self._pieces).split())):
            self.blocks.append(block)
            self.ends.append(self.ends[-1] + len(block))
            self.links.append(not self._has_prose and any(map(str.isalnum, block)))
            self._absorb(block.encode())
        self._pieces, self._has_prose = [], False

    def _absorb(self, content: bytes) -> None:
        parent = self._open[-1]
        parent.digest = xxhash.xxh3_64_intdigest(content, parent.digest)


def _parse_role_and_classes(tag: str, attributes: str) -> tuple[str | None, str]:
    """Return an element's role and class names. Digits are stripped because they are often page-specific."""
    if tag in ("html", "body"):
        return None, ""
    attr_values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    classes = attr_values.get("class", "")
    role = attr_values.get("role")
    # Ignore heading ids: they are generated from the heading text and do not indicate a role.
    names = classes.split() + (
        [] if re.fullmatch("h[1-6]", tag) else attr_values.get("id", "").split()
    )
    words = [
        word
        for name in names
        if not name.startswith(_STATE_PREFIXES)
        for word in re.findall("[a-z]+", name)
    ]
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    normalized_classes = re.sub(r"\d+", "", classes) if classes else ""
    if tag == MAIN or role == MAIN:
        return MAIN, normalized_classes
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or is_hidden
        or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    ):
        return CHROME, normalized_classes
    return (
        ARTICLE
        if ARTICLE in (tag, role) or attr_values.get("itemprop") == "articlebody"
        else None
    ), normalized_classes
