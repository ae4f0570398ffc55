"""Infer the role of an HTML element in a page from its attributes."""

import re
from enum import IntEnum
from typing import NamedTuple


def word_set(text: str) -> frozenset[str]:
    """Split a whitespace-separated string into a set of words."""
    return frozenset(text.split())


# ARIA roles that never contain the article.
BOILERPLATE_ROLES = word_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
# Class and id words for boilerplate that reads like prose and varies between pages, so it can only
# be detected by name.
STRONG_BOILERPLATE_WORDS = word_set(
    "ad ads adsbygoogle advert advertisement adverts comment commentlist comments disqus promo"
    " sidebar sponsored"
    # French, German and Spanish words for ads and comments.
    " publicite commentaire commentaires werbung kommentar kommentare publicidad comentario"
    " comentarios"
)
# Adds weaker boilerplate indicators, which can also be the topic of an article section.
BOILERPLATE_WORDS = STRONG_BOILERPLATE_WORDS | word_set(
    "advertising banner breadcrumb breadcrumbs consent cookie cookies copyright footer gdpr"
    " masthead menu modal nav navbar navigation newsletter notice pager pagination popup related"
    " replies reply respond share sharing signup social sponsor subscribe toolbar topbar widget"
)
# Name suffixes that only describe an element's structure or position, as in share-buttons.
STRUCTURAL_WORDS = word_set(
    "area articles bar block body bottom box button buttons container content cta form icons info"
    " inline inner item items left link links list main media message module overlay panel posts"
    " primary right secondary section slot stories text tools top unit wrap wrapper"
)
# Words that indicate a single article, extended with words for a page's main content.
STORY_WORDS = word_set("article entry post story")
ARTICLE_WORDS = STORY_WORDS | word_set("content main")
# Class prefixes that describe an element's state or topic, as in has-sidebar.
MODIFIER_WORDS = word_set("category has is no tag with without")

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_IDENTIFIER_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Names of layout wrappers that contain both the article and a sidebar.
_LAYOUT = re.compile(
    r"(content|layout|with|and|no) sidebar|sidebar (layout|content wrap)"
)


class BoilerplateLikelihood(IntEnum):
    """Boilerplate signal strength: ``social-impact`` is MENTIONED, ``social-links`` is NAMED."""

    NONE = 0
    MENTIONED = 1
    NAMED = 2


class ElementLabels(NamedTuple):
    """An element's detailed and outline path labels, plus signals derived from its attributes."""

    labels: tuple[str, str] = ("", "")
    words: frozenset[str] = frozenset()
    doubt: BoilerplateLikelihood = BoilerplateLikelihood.NONE
    hidden: bool = False

    @property
    def is_article(self) -> bool:
        """Whether a class or id exactly matches an article word, as in ``.comments-open.post``."""
        return not ARTICLE_WORDS.isdisjoint(re.split("[.#]", self.labels[0]))


def parse_element_labels(attributes: str) -> ElementLabels:
    """Parse the attributes of a start tag into element labels."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    likelihood = (
        BoilerplateLikelihood.NAMED
        if "comment" in values.get("itemprop", "").split()
        else BoilerplateLikelihood.NONE
    )
    selectors, words = [], set()
    for attribute, prefix in (("class", "."), ("id", "#")):
        for name in sorted(values.get(attribute, "").split()):
            parts = [part.lower() for part in _IDENTIFIER_WORD.findall(name)]
            if parts and parts[0] not in MODIFIER_WORDS:
                words.update(parts)
                selectors.append(prefix + name)
                likelihood = max(likelihood, _classify_boilerplate(parts))
    detailed_label = re.sub("[0-9]{3,}", "*", "".join(selectors))
    outline_label = "".join(
        name for name in selectors if not re.search("^#|[0-9]", name)
    )
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or values.get("role") in BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    )
    return ElementLabels(
        (detailed_label, outline_label), frozenset(words), likelihood, hidden
    )


def _classify_boilerplate(words: list[str]) -> BoilerplateLikelihood:
    """Classify a class or id by its last non-structural word or any strong boilerplate word."""
    if BOILERPLATE_WORDS.isdisjoint(words):
        return BoilerplateLikelihood.NONE
    head_word = next(word for word in reversed(words) if word not in STRUCTURAL_WORDS)
    is_named = (
        head_word in BOILERPLATE_WORDS or not STRONG_BOILERPLATE_WORDS.isdisjoint(words)
    )
    return (
        BoilerplateLikelihood.NAMED
        if is_named and not _LAYOUT.search(" ".join(words))
        else BoilerplateLikelihood.MENTIONED
    )
