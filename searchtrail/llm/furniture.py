"""Markup-based detection of page boilerplate, such as menus, ads and comments."""

import re
from itertools import accumulate

from searchtrail.llm.dom import CONTAINER_TAGS, HEADING_TAGS, Page

# Tags, roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav noscript object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright discussion disqus footer gdpr masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# A headline followed by less text than this may just be the site name and tagline.
MIN_ARTICLE_CHARS = 160
_MAX_SIGNATURE_CHARS = 40

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def furniture(page: Page, own_chars: list[int]) -> list[bool]:
    """Flag boilerplate elements and their descendants, given each element's direct text length."""
    char_counts = page.totals(own_chars)
    roles = list(map(page.role, page.elements))
    headline = page.tags.index("h1") if "h1" in page.tags else 0
    char_offsets = list(accumulate(own_chars, initial=0))
    in_article = page.inherited([role in ("article", "main") for role in roles])
    h1_counts = page.totals([tag == "h1" for tag in page.tags])
    main_counts = page.totals(
        [
            role == "main" or (role == "article" and n > 0)
            for role, n in zip(roles, h1_counts)
        ]
    )

    def is_boilerplate(element: int) -> bool:
        tag = page.tags[element]
        attrs = page.attributes[element]
        if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article[element]):
            return True
        follows_article = (
            char_offsets[element] - char_offsets[headline] >= MIN_ARTICLE_CHARS
        )
        if (
            tag in CONTAINER_TAGS
            and follows_article
            and _is_thread(page, char_counts, element)
        ):
            return True
        if not attrs and tag != "form":
            return False
        if roles[element] in _BOILERPLATE_ROLES or _is_hidden(attrs):
            return True
        raw_words = _NAME_WORD_PATTERN.findall(
            f"{attrs.get('class', '')} {attrs.get('id', '')}"
        )
        words = {word.lower() for word in raw_words}
        if "header" in words and not in_article[element]:
            return not h1_counts[element] or words <= {"header", "site", "page"}
        # Some sites wrap the whole page in a form, or in a class such as `has-sidebar`.
        wraps_page = main_counts[element] or (
            h1_counts[element] and 2 * char_counts[element] > char_counts[0]
        )
        return (
            tag == "form" or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        ) and not wraps_page

    return page.inherited(list(map(is_boilerplate, page.elements)))


def _is_thread(page: Page, char_counts: list[int], element: int) -> bool:
    """Return whether an element is a comment thread: posts that start with a short byline."""

    def has_byline(post: int) -> bool:
        first, *rest = page.children[post] or [post]
        is_byline = (
            page.tags[first] not in ("p", *HEADING_TAGS)
            and 0 < char_counts[first] < _MAX_SIGNATURE_CHARS
        )
        return is_byline and any(page.tags[sibling] in ("div", "p") for sibling in rest)

    posts = [
        child
        for child in page.children[element]
        if page.tags[child] not in HEADING_TAGS
    ]
    return sum(map(has_byline, posts)) >= max(2, len(posts) - 1)


def _is_hidden(attrs: dict[str, str]) -> bool:
    hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return hidden or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
