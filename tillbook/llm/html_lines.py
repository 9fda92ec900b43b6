"""Parse HTML into lines of visible text and classify each line by its markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Void elements, inline elements, and elements that contain prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark q "
    "s samp script small span strong style sub sup time tt u var wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)

# Tags, ARIA roles and class or id keywords that mark boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(ads?|advert\w*|banner|breadcrumbs?|comments?|consent"
    r"|cookies?|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related"
    r"|share|sidebar|social|sponsor(ed)?|subscribe|widget)(?![a-z])"
)
_HEADER_NAMES = re.compile(r"(?<!\S)((site|page)[-_])?header(?!\S)")
# An article's classes also list its topics, so only these exact names mark it as a user comment.
_COMMENT_NAMES = re.compile(
    r"(?<!\S)((reader|user)[-_])?comment([-_](body|item|\d+))?(?!\S)"
)
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class ContentConfidence(IntEnum):
    """Confidence, based on markup, that a line belongs to the main text."""

    OUTSIDE = 0
    UNDECIDED = 1
    ARTICLE_PROSE = 2


class _BoilerplateReason(IntEnum):
    """Why an element is classified as boilerplate, from the weakest reason to the strongest."""

    NOT = 0
    FORM = 1
    NAMED = 2
    CERTAIN = 3


# Some sites wrap the whole page in a form, or in a layout element named after its sidebar. This
# maps an element's focus level to the strongest inherited boilerplate reason that it overrides.
_OVERRIDDEN_REASON_BY_FOCUS = {
    0: _BoilerplateReason.NOT,
    1: _BoilerplateReason.NAMED,
    2: _BoilerplateReason.FORM,
}


class _ElementContext(NamedTuple):
    tag: str = ""
    furniture: _BoilerplateReason = _BoilerplateReason.NOT
    # 2 inside an article, 1 inside the main element but outside any article, otherwise 0.
    focus: int = 0
    prose: bool = False


def _classify_boilerplate(
    parent: _ElementContext, tag: str, attributes: dict, focus: int
) -> _BoilerplateReason:
    if (
        tag in _BOILERPLATE_TAGS
        or (tag == "header" and parent.focus < 2)
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
    ):
        return _BoilerplateReason.CERTAIN
    if attributes and focus != 1 and tag not in ("html", "body"):
        class_and_id = (
            f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()
        )
        if (
            (_COMMENT_NAMES if focus else _BOILERPLATE_NAMES).search(class_and_id)
            or (max(focus, parent.focus) < 2 and _HEADER_NAMES.search(class_and_id))
            or _NOT_DISPLAYED.search(attributes.get("style") or "")
        ):
            return _BoilerplateReason.NAMED
    return _BoilerplateReason.FORM if tag == "form" else _BoilerplateReason.NOT


def _enter_element(
    parent: _ElementContext, tag: str, attributes: dict[str, str | None]
) -> _ElementContext:
    role = attributes.get("role")
    focus = 2 if "article" in (tag, role) else int("main" in (tag, role))
    inherited = (
        parent.furniture
        if parent.furniture > _OVERRIDDEN_REASON_BY_FOCUS[focus]
        else _BoilerplateReason.NOT
    )
    reason = max(inherited, _classify_boilerplate(parent, tag, attributes, focus))
    return _ElementContext(
        tag, reason, max(focus, parent.focus), parent.prose or tag in _PROSE_TAGS
    )


class _LineReader(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[tuple[str, _ElementContext]] = []
        self._path = [_ElementContext()]
        self._open = Counter()
        self._parts: list[str] = []

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append((text, self._place))
        self._parts.clear()

    def handle_data(self, data: str) -> None:
        if not self._path[-1].furniture:
            self._parts.append(data)
            self._place = self._path[-1]

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in ("p", "li") and self._path[-1].tag == tag:
            self.handle_endtag(tag)
        if tag not in _INLINE_TAGS:
            self.end_line()
        if tag not in _VOID_TAGS:
            self._path.append(_enter_element(self._path[-1], tag, dict(attributes)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the element and any unclosed descendants. An unmatched end tag closes nothing."""
        if tag not in _INLINE_TAGS:
            self.end_line()
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            self._open[self._path.pop().tag] -= 1


def read_lines(html: str) -> tuple[list[str], list[int]]:
    """Return each block's text and ``ContentConfidence``, skipping scripts, styles and boilerplate.

    Character references are decoded, whitespace is collapsed, and malformed HTML is tolerated.
    """
    reader = _LineReader()
    # Some Python versions raise on marked sections, which browsers parse as comments.
    reader.feed(html.replace("<![", "<!"))
    reader.close()
    reader.end_line()
    max_focus = max((context.focus for _, context in reader.lines), default=0)

    def classify_line(context: _ElementContext) -> ContentConfidence:
        if context.focus < max_focus:
            return ContentConfidence.OUTSIDE
        return (
            ContentConfidence.ARTICLE_PROSE
            if max_focus == 2 and context.prose
            else ContentConfidence.UNDECIDED
        )

    return [text for text, _ in reader.lines], [
        int(classify_line(context)) for _, context in reader.lines
    ]
