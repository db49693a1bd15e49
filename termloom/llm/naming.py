"""Boilerplate detection based on an HTML element's class, id and role."""

import re

# Element labels: no boilerplate signal, ambiguous (boilerplate or article content), and explicit boilerplate.
PLAIN, SUSPECT, FURNITURE = range(3)

# Words that indicate boilerplate but can also be the topic of an article section.
_AMBIGUOUS_WORDS = frozenset(
    "discussion related replies reply respond responses share social".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies responses".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = (_AMBIGUOUS_WORDS | COMMENT_WORDS | ADVERT_WORDS).union(
    "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer gdpr header masthead"
    " menu modal nav navbar navigation newsletter notice pagination paywall popup sidebar subscribe toolbar"
    " widget".split()
)
# Words that only describe an element's position or structure.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content entry form icons inner item items"
    " left links list main media outer page panel post posts reader right section signup site slot stories story"
    " text thread title top unit user wrap wrapper".split()
)

_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_COMPOUND_WORD_PATTERN = re.compile(
    f"({'|'.join(sorted(_BOILERPLATE_WORDS))})({'|'.join(sorted(_BOILERPLATE_WORDS | _LAYOUT_WORDS))})"
)
# Modifier classes such as has-comments describe a property of the element, not its type.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())


def classify_element_names(classes: str, element_id: str) -> tuple[frozenset[str], int]:
    """Return the words in an element's classes and id, and its label: ``PLAIN``, ``SUSPECT`` or ``FURNITURE``.

    ``cookie-bar``, ``cookieBanner`` and ``commentlist`` are boilerplate (``FURNITURE``). Ids often derive from
    titles, so the ids ``discussion`` and ``cookie-dough`` are only ``SUSPECT``, as is a class like ``social-impact``.
    """
    all_words, label = set(), PLAIN
    for name, is_id in [
        *((name, False) for name in classes.split()),
        (element_id, True),
    ]:
        words = _split_name(name)
        if len(words) > 1 and words[0] in _MODIFIER_WORDS:
            continue
        all_words.update(words)
        if matches := _BOILERPLATE_WORDS.intersection(words):
            ambiguity_flags = (
                is_id,
                matches <= _AMBIGUOUS_WORDS,
                not _LAYOUT_WORDS.issuperset(set(words) - matches),
            )
            label = max(label, SUSPECT if sum(ambiguity_flags) >= 2 else FURNITURE)
    return frozenset(all_words), label


def _split_name(name: str) -> list[str]:
    words = []
    for word in map(str.lower, _WORD_PATTERN.findall(name)):
        compound_match = _COMPOUND_WORD_PATTERN.fullmatch(word)
        words += compound_match.groups() if compound_match else [word]
    return words
