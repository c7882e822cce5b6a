"""Parse HTML into a tree of block elements with text leaves, and extract features for each node."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# In a labelled page this attribute is "main" or "other", and is inherited by descendants.
LABEL_ATTRIBUTE = "data-label"

# Class names and ids that sites commonly use for each part of a page.
PART_NAMES = {
    "article": "article article-body content entry entry-content main post post-body story text",
    "wrapper": "container layout main page row site wrap wrapper",
    "nav": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    "header": "banner header masthead site-header top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer legal site-footer",
    "aside": "complementary popular rail recommended related side sidebar widget",
    "notice": "alert consent cookie cookie-banner cookies dialog gdpr hidden modal notice popup",
    "advert": "ad ad-slot ads adsbygoogle advert advertisement promo sponsor sponsored",
    "form": "login newsletter search signup subscribe",
    "share": "share sharing social tags toolbar",
    "comments": "comment comment-list comments discussion disqus replies reply responses",
}
_ROLES = {
    name: "holder" if part in ("article", "wrapper") else "clutter"
    for part, names in PART_NAMES.items()
    for name in names.split()
}
# Words that sites concatenate with those names, as in "commentlist" or "rightsidebar".
AFFIXES = "area bar block box item left links list panel right section slot thread unit".split()
_NAME_WORD = f"({'|'.join([*_ROLES, *AFFIXES])})"
_COMPOUND_NAME = re.compile(f"{_NAME_WORD * 3}?")
_ARTICLE_NAMES, _THREAD_NAMES = (
    set(PART_NAMES[part].split()) for part in ("article", "comments")
)
# Common comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? )?(comments?|kommentare?|commentaires?|comentarios?)( \(\d+\))?"
    r"|\d+ (repl(y|ies)|responses?)|leave a (comment|reply)"
)

# HTML elements that start a block, that only split one, and whose text is never prose.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre search section summary table tbody td tfoot th thead tr ul".split()
)
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_BREAK_TAGS = frozenset(["br", "hr"])
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Void elements and elements that span the whole page, neither of which delimits a part of it.
_NON_CONTAINER_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Blocks in which every inline element is part of the running text.
_TEXT_TAGS = frozenset(
    "caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# The open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_COMMENT_END = re.compile(r"--(!|\s*)>")


@dataclass
class Node:
    """An element or a block of ``text``. A parent always precedes its children in the node list."""

    tag: str
    parent: int
    depth: int
    labelled_main: bool = False
    names: list[str] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    has_title: bool = False
    in_thread: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1, 0)]
        self._open, self._open_tags = [0], Counter()
        # Counts of open inline elements nested inside a container with the same tag.
        self._nested = Counter()
        self._unread, self._unread_tags = [], Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _SKIPPED_TAGS or (
            self._unread and (tag in _BLOCK_TAGS or tag == self._unread[0])
        ):
            self._skip(tag)
        elif self._unread:
            return
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while self.nodes[self._open[-1]].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close()
            self._open_box(tag, dict(attrs))
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif tag not in _NON_CONTAINER_TAGS:
            self._start_inline(tag, dict(attrs))

    def _start_inline(self, tag: str, attributes: dict) -> None:
        """Skip a hidden inline element; open a container for a standalone one named as boilerplate."""
        if _is_hidden(attributes):
            self._skip(tag)
            return
        is_standalone = (
            not self._pieces and self.nodes[self._open[-1]].tag not in _TEXT_TAGS
        )
        if self._open_tags[tag]:
            self._nested[tag] += 1
        elif is_standalone and "clutter" in map(
            _ROLES.get, _extract_name_tokens(tag, attributes)
        ):
            self._open_box(tag, attributes)
        self._in_link |= tag == "a"

    def _skip(self, tag: str) -> None:
        self._unread.append(tag)
        self._unread_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if depth := self._unread_tags.get(tag):
            while self._unread_tags[tag] == depth:
                self._unread_tags[self._unread.pop()] -= 1
        elif self._nested[tag] and not self._unread:
            self._nested[tag] -= 1
        elif tag in _BLOCK_TAGS or (self._open_tags[tag] and not self._unread):
            # Closing a block also closes any link or control that was left open inside it.
            self.end_block()
            self._in_link, self._unread = False, []
            self._unread_tags.clear()
            while self._open_tags[tag] and self._close() != tag:
                pass
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unread and (self._pieces or data.strip()):
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._in_link

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown marked sections."""
        return self.parse_bogus_comment(start)

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Skip a comment, including one with a malformed terminator that browsers accept."""
        end_match = _COMMENT_END.search(self.rawdata, start + 2)
        return end_match.end() if end_match else -1

    def close(self) -> None:
        """Finish parsing. As in browsers, an unterminated tag or comment runs to the end of input.

        The base class would retry at every later ``<``, which takes quadratic time.
        """
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            node = self._add("#text")
            node.text, node.chars = text, len(text)
            node.link_chars = min(self._link_chars, len(text))
            if self.nodes[node.parent].tag in _SUBHEADING_TAGS:
                self._name_by_heading(node.parent, text.lower())
        self._pieces, self._link_chars = [], 0

    def _name_by_heading(self, heading_idx: int, text: str) -> None:
        """Tag a comment section by its heading, or drop uninformative heading-derived id tokens."""
        heading = self.nodes[heading_idx]
        container = (
            self.nodes[heading.parent]
            if 0 < heading.parent == heading_idx - 1
            else heading
        )
        words = set(_NAME_PARTS.findall(text))
        if _COMMENTS_HEADING.fullmatch(text):
            container.names = sorted({*container.names, "comments"})
        elif words - _ROLES.keys():
            for node in (heading, container):
                if node.tag in (heading.tag, "section") and words.issubset(node.names):
                    node.names = [name for name in node.names if name not in words]

    def _add(self, tag: str) -> Node:
        parent = self._open[-1]
        self.nodes.append(
            Node(tag, parent, len(self._open), self.nodes[parent].labelled_main)
        )
        return self.nodes[-1]

    def _close(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        self._nested.pop(tag, None)
        return tag

    def _open_box(self, tag: str, attributes: dict) -> None:
        node = self._add(tag)
        node.has_title, node.names = tag == "h1", _extract_name_tokens(tag, attributes)
        if _is_hidden(attributes) or attributes.get("aria-hidden") == "true":
            node.names.append("hidden")
        if LABEL_ATTRIBUTE in attributes:
            node.labelled_main = attributes[LABEL_ATTRIBUTE] == "main"
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1


def _is_hidden(attributes: dict) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE.search(style))


def _extract_name_tokens(tag: str, attributes: dict) -> list[str]:
    """Tokenize an element's class, id, role, itemprop, one-word aria-label and custom or dialog tag."""
    is_descriptive_tag = "-" in tag or tag == "dialog"
    if not attributes and not is_descriptive_tag:
        return []
    label = attributes.get("aria-label") or ""
    raw_names = [*map(attributes.get, ("class", "id", "role", "itemprop"))]
    raw_names += [is_descriptive_tag and tag, " " not in label and label]
    tokens = {"ad" for name in attributes if f"{name}-".startswith("data-ad-")}
    for part in map(str.lower, _NAME_PARTS.findall(" ".join(filter(None, raw_names)))):
        compound = part not in _ROLES and _COMPOUND_NAME.fullmatch(part)
        tokens.update(filter(None, compound.groups()) if compound else [part])
    return sorted(tokens)


def parse_page(html: str) -> list[Node]:
    """Parse possibly malformed HTML into nodes in document order, each with its subtree totals."""
    builder = _TreeBuilder()
    # Truncate numeric character references: int() limits digits, and no code point has over seven.
    builder.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    builder.close()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.has_title |= node.has_title
    for node in nodes[1:]:
        node.in_thread = nodes[node.parent].in_thread or _is_comment_section(node)
    return nodes


def _is_comment_section(node: Node) -> bool:
    """Return whether a node is named as a comment section, not an article that allows comments."""
    if _THREAD_NAMES.isdisjoint(node.names):
        return False
    return not node.has_title and _ARTICLE_NAMES.isdisjoint(node.names)


def node_features(nodes: list[Node]) -> list[list[str]]:
    """Return each node's features: markup, length, link density and share of non-link text."""
    page_prose_chars = nodes[0].chars - nodes[0].link_chars + 1
    all_features = []
    for node in nodes:
        features = [f"tag {node.tag}", *(f"name {name}" for name in node.names)]
        features += sorted(
            {f"named as {_ROLES[name]}" for name in node.names if name in _ROLES}
        )
        kind = "text" if node.text else "paragraph" if node.tag == "p" else "box"
        features.append(f"{kind} length {min(node.chars.bit_length() // 2, 6)}")
        features.append(f"{kind} links {4 * node.link_chars // (node.chars + 1)}")
        features.append(
            f"{kind} share {5 * (node.chars - node.link_chars) // page_prose_chars}"
        )
        if node.has_title:
            features.append("title")
        if node.in_thread:
            # Comments look like prose, so a long thread would otherwise outweigh its container's name.
            features.append("in thread")
        all_features.append(features)
    return all_features
