"""Tags, attribute keywords and headings that identify boilerplate in web pages."""

import re
from functools import lru_cache

# Tags that indicate boilerplate, and the keywords that do so in class names, ids and roles.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts".split()
)
BOILERPLATE_WORDS = (BOILERPLATE_TAGS | ADVERT_WORDS).union(
    "alertdialog banner breadcrumb breadcrumbs byline comment commentlist comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer disqus foot form gdpr login masthead "
    "modal navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Keywords for containers that may wrap the whole page, e.g. "content-sidebar-wrap".
WRAPPER_WORDS = frozenset(
    "container content form layout main page wrap wrapper".split()
)
# Headings that introduce a comment section or a list of related pages.
APPENDIX_HEADING_PATTERN = re.compile(
    r"(\d+ |readers?'? |user )?(comments?|replies|responses)( \(\d+\))?:?"
    r"|leave a (comment|reply)|(related|more) (articles|posts|stories)|read (more|next)",
    re.IGNORECASE,
)

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Matches the words in a name like "top-navBar2", but not letters in a generated one like "3ad7f".
_NAME_WORD_PATTERN = re.compile(r"(?:[A-Z]|(?<![^\W_]))[a-z]++(?!\d[^\W_])")
# Class names with these prefixes describe a layout or topic, e.g. "has-sidebar" or "tag-cookies".
_MODIFIER_PREFIXES = (
    "category-",
    "has-",
    "has_",
    "long-",
    "no-",
    "tag-",
    "with-",
    "with_",
)
# Class names with these suffixes describe a setting, e.g. "share-enabled".
_MODIFIER_SUFFIXES = ("-disabled", "-enabled", "-free")


def extract_name_words(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Tokenize an element's tag and naming attributes.

    ``aria-label`` is included only if it is a single word, to avoid matching on titles.
    """
    if not attributes:
        return _tokenize_name(tag)
    names = [
        tag,
        *(
            name
            for key in _NAMING_ATTRIBUTES
            for name in attributes.get(key, "").split()
        ),
    ]
    if (label := attributes.get("aria-label", "")).isalpha():
        names.append(label)
    return frozenset().union(*map(_tokenize_name, names))


@lru_cache(maxsize=4096)
def _tokenize_name(name: str) -> frozenset[str]:
    if name.startswith(_MODIFIER_PREFIXES) or name.endswith(_MODIFIER_SUFFIXES):
        return frozenset()
    return frozenset(
        map(
            str.lower,
            _NAME_WORD_PATTERN.findall(name.lower() if name.isupper() else name),
        )
    )
