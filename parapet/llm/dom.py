"""Parse a batch of HTML pages into a forest of block-level DOM nodes and compute node features."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

from parapet.llm.words import run_start_mask

# Block-level tags, grouped by the node kind used by the model. Other tags are inline and only contribute their text.
_TAGS_BY_KIND = {
    "text": "",
    "page": "",
    "article": "article",
    "main": "main",
    "header": "header",
    "margin": "nav aside footer menu dialog",
    "form": "form fieldset legend",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p pre blockquote figure figcaption address",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "box": "div section center details summary",
}
_KIND = {
    tag: kind
    for kind, tags in enumerate(_TAGS_BY_KIND.values())
    for tag in tags.split()
}
TEXT, _PAGE, _ARTICLE, _MAIN, _HEADER, _MARGIN, _FORM, _TITLE, _HEADING, _PARAGRAPH = (
    range(10)
)

# Tags whose content is not rendered as body text, and tags that count as form controls.
_SKIPPED_TAGS = {
    *"script style title template noscript svg iframe object canvas select textarea button".split()
}
_CONTROL_TAGS = {"input", "select", "textarea", "button"}
_BREAK_TAGS = {"br", "hr"}
# Start tag -> (open tags it implicitly closes, scope tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_MAX_IMPLIED_ENDS = 32

# Keywords in class, id and role attributes, grouped by hint category.
HINT_WORDS = {
    "content": "article content main post story entry body text prose",
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tabs",
    "frame": "header masthead topbar footer foot colophon copyright legal contentinfo",
    "sidebar": "sidebar side aside widget related recommended popular trending rail complementary",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo banner",
    "notice": "cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login search share social",
    "comments": "comment comments reply replies discussion respond responses",
    "hidden": "hidden",
}
_HINT_BIT = {
    word: 1 << bit
    for bit, words in enumerate(HINT_WORDS.values())
    for word in words.split()
}
_ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_UNFINISHED_TAG = re.compile("<[A-Za-z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#0*+[0-9]{8,};?|(&#)0+(?=[0-9])")


@lru_cache(maxsize=4096)
def _hints(name: str, value: str | None) -> int:
    if (
        name == "hidden"
        or (name, value) == ("aria-hidden", "true")
        or name == "style"
        and _HIDDEN_STYLE.search(value or "")
    ):
        return _HINT_BIT["hidden"]
    words = (
        _ATTRIBUTE_WORD.findall(value or "")
        if name in ("class", "id", "role", "itemprop")
        else []
    )
    return sum({_HINT_BIT.get(word.lower(), 0) for word in words})


class _PageParser(HTMLParser):
    """Appends a page's nodes to ``nodes`` in document order, as [parent, depth, kind, hints, linked, controls, text]."""

    def __init__(self, nodes: list[list]):
        super().__init__()
        self._nodes = nodes
        self._open = [("", len(nodes))]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._unread = None
        nodes.append([len(nodes), 0, _PAGE, 0, 0, 0, ""])

    def read(self, html: str) -> None:
        # HTMLParser raises on marked sections and overlong numeric character references, so treat them as browsers do.
        html = _OVERLONG_REFERENCE.sub(
            lambda match: match[1] or "\ufffd", html.replace("<![", "<!-[")
        )
        self.feed(html.removeprefix("\ufeff"))
        if not _UNFINISHED_TAG.match(
            self.rawdata
        ):  # If the page is truncated mid-tag, discard the incomplete tag.
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._unread:
            return
        self._nodes[self._open[-1][1]][5] += tag in _CONTROL_TAGS
        if tag in _SKIPPED_TAGS:
            self._unread = tag
        elif tag == "a":
            self._in_link = True
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _KIND:
            self._end_block()
            self._end_implied(tag)
            hints = 0
            for attribute in attrs:
                hints |= _hints(*attribute)
            self._nodes.append(
                [self._open[-1][1], len(self._open), _KIND[tag], hints, 0, 0, ""]
            )
            self._open.append((tag, len(self._nodes) - 1))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._unread:
            self._unread = (
                None if tag in (self._unread, "head", "form") else self._unread
            )
        elif tag == "a":
            self._in_link = False
        if not self._unread and tag in _KIND:
            self._end_block()
            if self._open_tags[tag]:
                self._end_through(tag)

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            self._linked += len(data) * self._in_link

    def _end_block(self) -> None:
        if text := self._pieces and " ".join("".join(self._pieces).split()):
            self._nodes.append(
                [
                    self._open[-1][1],
                    len(self._open),
                    TEXT,
                    0,
                    min(self._linked, len(text)),
                    0,
                    text,
                ]
            )
        self._pieces, self._linked = [], 0

    def _end_implied(self, tag: str) -> None:
        if self._open[-1][0] == "p":
            self._end_through("p")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            ancestors = (name for name, _ in reversed(self._open[-_MAX_IMPLIED_ENDS:]))
            if (
                nearest := next(
                    (
                        name
                        for name in ancestors
                        if name in tags_to_close or name in scope_tags
                    ),
                    None,
                )
            ) in tags_to_close:
                self._end_through(nearest)

    def _end_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1


class DomForest:
    """One DOM tree per page, with block elements as nodes and text blocks as leaves. Each root is its own parent."""

    def __init__(self, pages: Iterable[str | None]):
        nodes = []
        for html in pages:
            _PageParser(nodes).read(html or "")
        *numeric_fields, self.texts = zip(*nodes)
        (
            self.parent,
            self.depth,
            self.kind,
            self._hints,
            self._linked,
            self._controls,
        ) = np.array(numeric_fields)
        self.page = np.cumsum(self.depth == 0) - 1
        by_depth = np.argsort(self.depth, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.flatnonzero(np.diff(self.depth[by_depth])) + 1
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for level in reversed(self.levels):
            group_starts = np.flatnonzero(run_start_mask(self.parent[level]))
            sums[self.parent[level[group_starts]]] += np.add.reduceat(
                sums[level], group_starts
            )
        return sums

    def _from_nearest(self, masks: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each column of ``masks``, return the value of each node's nearest matching ancestor-or-self, or -1."""
        inherited = np.where(masks, values[:, None], -1)
        for level in self.levels:
            inherited[level] = np.where(
                masks[level], inherited[level], inherited[self.parent[level]]
            )
        return inherited

    def features(self) -> np.ndarray:
        """Return one row per node of tag, hint, subtree density, sibling, position and ancestor features."""
        parent = self.parent
        root = self.roots[self.page]
        kind = self.kind
        char_counts = np.array([len(text) for text in self.texts])
        punct_counts = np.array(
            [text.count(".") + text.count(",") for text in self.texts]
        )
        kinds = kind[:, None] == np.arange(len(_TAGS_BY_KIND))
        hints = self._hints[:, None] >> np.arange(len(HINT_WORDS)) & 1 == 1
        markup_masks = np.column_stack((kinds[:, _ARTICLE:_PARAGRAPH], hints))
        is_content = kinds[:, _ARTICLE] | kinds[:, _MAIN] | hints[:, 0]
        is_boilerplate = kinds[:, _MARGIN] | kinds[:, _FORM] | hints[:, 1:].any(axis=1)

        node_stats = (
            char_counts,
            self._linked,
            punct_counts,
            self._controls,
            kinds[:, TEXT],
            kinds[:, _TITLE],
            is_content,
            kind >= 0,
        )
        chars, link_chars, punct_chars, controls, blocks, titles, contents, nodes = (
            self.subtree_sums(np.column_stack(node_stats)).T
        )
        size = np.maximum(chars, 1)
        link_density = link_chars / size
        page_fraction = chars / size[root]
        subtree = [
            chars,
            page_fraction,
            link_density,
            punct_chars / size,
            chars / nodes,
            chars / np.maximum(blocks, 1),
        ]
        subtree += [blocks, controls, titles, contents]

        order = np.lexsort((self.depth, parent))
        is_first = run_start_mask(parent[order], self.depth[order])
        sibling_group = np.cumsum(is_first) - 1
        siblings = np.empty((5, len(order)))
        siblings[:, order] = (
            np.arange(len(order)) - np.flatnonzero(is_first)[sibling_group],
            np.bincount(sibling_group)[sibling_group],
            chars[order]
            / np.maximum.reduceat(size[order], np.flatnonzero(is_first))[sibling_group],
            np.where(is_first, -1, np.roll(chars[order], 1)),
            np.where(np.roll(is_first, -1), -1, np.roll(chars[order], -1)),
        )

        def sum_preceding(counts: np.ndarray) -> np.ndarray:
            prefix_sums = np.cumsum(counts) - counts
            return prefix_sums - prefix_sums[root]

        position = [
            self.depth,
            sum_preceding(char_counts) / size[root],
            sum_preceding(kinds[:, _TITLE]),
            titles[root],
            contents[root],
        ]
        ancestors = [
            values[idx]
            for idx in (parent, parent[parent])
            for values in (link_density, page_fraction, titles, controls)
        ]
        class_masks = np.column_stack((is_content, is_boilerplate))
        content_depth, boilerplate_depth = self._from_nearest(class_masks, self.depth).T
        enclosing = [
            self._from_nearest(
                np.column_stack((markup_masks, class_masks)), page_fraction
            ),
            content_depth - boilerplate_depth,
        ]
        enclosing.append(
            self._from_nearest(class_masks, titles + contents - is_content)
        )
        return np.column_stack(
            (kinds, hints, *subtree, *siblings, *position, *ancestors, *enclosing)
        ).astype(np.float32)
