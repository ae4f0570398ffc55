"""Parse a web page into text blocks within scored containers. Tolerates any malformed markup.

A class or id alone never hides content. An element that it labels as boilerplate becomes a
boundary (``fence``): its text is excluded from ancestor containers, but the article can still be
found inside it, with a lower score. An element whose label only mentions boilerplate is classified
by link density and by whether it repeats across its host. Text inline with prose is always kept.
"""

import re
from collections import defaultdict
from collections.abc import Collection
from hashlib import blake2b
from html import unescape
from itertools import accumulate

from covercast.llm.element_names import (
    ARTICLE_WORDS,
    STORY_WORDS,
    BoilerplateLikelihood,
    ElementLabels,
    parse_element_labels,
    word_set,
)

# In order: tags that can contain an article, start a new text block, have no content, are
# implicitly closed by the next tag of the same type, and never contain the article.
CONTAINER_TAGS = word_set("article body div main section td")
BLOCK_TAGS = CONTAINER_TAGS | word_set(
    "address aside blockquote br caption center dd details dialog dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li menu nav ol p pre summary table tbody"
    " tfoot th thead tr ul"
)
VOID_TAGS = word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
ITEM_TAGS = word_set("dd dt li td th tr")
BOILERPLATE_TAGS = word_set(
    "aside audio button canvas dialog footer menu nav object select video"
)

_MARKUP = re.compile(
    r"""
    <(?: !--.*?(?:-->|\Z)
       | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])
         (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
       | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
       | [!?/][^>]*(?:>|\Z)
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_EMPTY_LABELS = ElementLabels()

# Score multipliers for propagating to the parent container, for a label that mentions
# boilerplate, and for a container inside a boilerplate boundary.
_INHERITED, _DOUBTED, _FENCED = 0.6, 0.5, 0.1
# Inside a boilerplate boundary, a container without article hints needs this much prose to score.
_PARAGRAPH_CHARS = 200
_PATH_STEPS = 5
_MENU_LINKS = 3
_MENU_LINK_SHARE = 0.8


class Element:
    """An HTML element, with state inherited from its ancestors and statistics on its content.

    ``fence`` is the boilerplate boundary: the nearest element that looks like boilerplate. Its text
    is excluded from outer containers, but it may still contain an article, as in a page-wide form.
    """

    block = container = fence = None
    muted = in_link = in_article = in_story = in_code = in_label = False
    hinted = doubted = has_headline = is_menu = False
    steps = ()
    first_block = end_block = links = link_chars = chars = cells = 0
    prose = 0.0

    def __init__(self, tag: str, parent: "Element | None"):
        self.tag, self.parent = tag, parent
        if parent:
            self.block = parent.block
            self.container = parent.container
            self.fence = parent.fence
            self.muted = parent.muted
            self.in_link = parent.in_link
            self.in_label = parent.in_label
            self.in_article = parent.in_article
            self.in_story = parent.in_story
            self.in_code = parent.in_code or tag in ("code", "pre")

    @property
    def paths(self) -> tuple[str, ...]:
        """The detailed and generalised paths to this element, from the last few tags and classes.

        The detailed path also includes ids and omits only long numbers. The generalised path omits
        every name containing a digit, since those may vary between pages.
        """
        return tuple(map(" > ".join, zip(*self.steps)))

    @property
    def marked(self) -> bool:
        """Whether the container has an article hint: its tag, its labels or a headline."""
        return self.hinted or self.has_headline or self.tag in ("article", "main")

    @property
    def in_menu(self) -> bool:
        """Whether the container is a menu, or is inside one and has no article hints."""
        return self.is_menu or bool(
            self.fence and self.fence.is_menu and not self.marked
        )

    def score(self, has_open_article: bool) -> float:
        """Score the container by prose length, discounted by depth and boosted by article hints.

        A boilerplate boundary, or a container inside one without article hints, scores only if the
        page has no article outside all such boundaries.
        """
        if self.fence is self or (
            self.fence and self.fence.tag != "form" and not self.marked
        ):
            if has_open_article or self.in_menu or self.prose < _PARAGRAPH_CHARS:
                return 0.0
        if self.tag == "body":
            return self.prose
        bonus = 1 + (self.tag == "article") + self.has_headline + 0.25 * self.marked
        return (
            self.prose
            * bonus
            * (_FENCED if self.fence else _DOUBTED if self.doubted else 1)
        )


class PageLayout:
    """A parsed page: its ``containers`` in document order, and their text."""

    def __init__(self, html: str):
        self._current = root = Element("body", None)
        root.block = root.container = root
        root.steps = (("body", "body"),)
        self.containers = [root]
        self._blocks: list[tuple[str, Element]] = []
        self._block_elements: list[Element] = []
        self._headers: list[Element] = []
        self._pending: list[str] = []
        self._pending_is_prose = False
        self._last_headline = -1
        self._open: dict[str, list[Element]] = defaultdict(list)

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        self._close_through(root)
        self._settle_fences()

    def best_paths(self) -> tuple[str | None, ...]:
        """Return the paths of the highest-scoring container, breaking ties by document order."""
        has_open_article = any(
            not element.fence
            and (element.tag == "article" or (element.marked and element.prose))
            for element in self.containers[1:]
        )
        best = max(
            self.containers, key=lambda container: container.score(has_open_article)
        )
        return best.paths if best.score(has_open_article) else (None, None)

    def doubtful_parts(self) -> list[tuple[int, Element]]:
        """Return (text hash, element) pairs that count as boilerplate if repeated across the host.

        Candidates are elements whose label mentions boilerplate and, among containers that share a
        path only because they have no class or id, all but the one with the most prose.
        """
        unlabelled_by_path = defaultdict(list)
        for container in self.containers[1:]:
            if not re.search("[.#]", container.steps[-1][0]):
                unlabelled_by_path[container.steps].append(container)
        candidates = [element for element in self._block_elements if element.doubted]
        for group in unlabelled_by_path.values():
            candidates += sorted(group, key=lambda container: -container.prose)[1:]
        texts = (text for text, _ in self._blocks) if candidates else ()
        sums = list(accumulate(map(text_hash, texts), initial=0))
        spans = ((el.first_block, el.end_block, el) for el in candidates)
        return [
            ((sums[end] - sums[start]) % 2**63, el)
            for start, end, el in spans
            if start < end
        ]

    def text_at(self, path: str | None, repeated_hashes: Collection[int] = ()) -> str:
        """Return the text of all containers at ``path``, minus boilerplate and repeated parts."""
        depth_deltas = [0] * (len(self._blocks) + 1)
        for element_hash, element in self.doubtful_parts() if repeated_hashes else ():
            if element_hash in repeated_hashes:
                depth_deltas[element.first_block] += 1
                depth_deltas[element.end_block] -= 1
        blocks = list(zip(self._blocks, accumulate(depth_deltas)))
        lines, end = [], 0
        for container in self.containers:
            if (
                container.first_block >= end
                and path in container.paths
                and not container.in_menu
            ):
                end = container.end_block
                for (text, block), is_repeated in blocks[container.first_block : end]:
                    if block.fence is container.fence and not is_repeated:
                        lines.append(text)
        return "\n".join(lines)

    def _add_text(self, text: str) -> None:
        element = self._current
        if not element.muted:
            self._pending.append(_decode_references(text) if "&" in text else text)
            num_chars = len(text.strip())
            self._pending_is_prose |= num_chars > 0 and not element.in_label
            element.chars += num_chars
            if element.in_link:
                element.link_chars += num_chars
            elif element.fence is element.container.fence and not element.in_label:
                element.container.prose += num_chars

    def _end_block(self) -> None:
        """Flush pending text as a block, dropping it if it contains only inline boilerplate."""
        if self._pending_is_prose and (
            text := " ".join("".join(self._pending).split())
        ):
            if self._current.block.tag == "h1":
                self._last_headline = len(self._blocks)
            self._blocks.append((text, self._current.block))
        self._pending, self._pending_is_prose = [], False

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            block = self._current.block
            if (block.tag == "p" and tag != "br") or (
                block.tag == tag and tag in ITEM_TAGS
            ):
                self._close_through(block)
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        element = self._current = Element(tag, self._current)
        self._open[tag].append(element)
        labels = parse_element_labels(attributes) if attributes else _EMPTY_LABELS
        element.muted |= labels.hidden or tag in BOILERPLATE_TAGS
        if is_block:
            element.block = element
        if element.muted:
            return
        if is_block:
            self._start_block(element, labels)
        else:
            element.in_label |= (
                labels.doubt == BoilerplateLikelihood.NAMED and not element.in_code
            )
            if tag == "a" and "href" in attributes.lower():
                element.in_link, element.links = True, 1

    def _start_block(self, element: Element, labels: ElementLabels) -> None:
        tag = element.tag
        parent_container = element.container
        element.first_block = len(self._blocks)
        self._block_elements.append(element)
        is_main_content = tag == "main" or (tag == "article" and labels.is_article)
        is_trusted = element.in_code or (is_main_content and not element.in_article)
        likelihood = BoilerplateLikelihood.NONE if is_trusted else labels.doubt
        element.doubted = likelihood == BoilerplateLikelihood.MENTIONED
        element.in_story |= tag in ("article", "main") or not STORY_WORDS.isdisjoint(
            labels.words
        )
        if likelihood == BoilerplateLikelihood.NAMED or tag == "form":
            element.fence = element
        elif (tag == "header" or "header" in labels.words) and not element.in_story:
            element.fence = element
            if parent_container.parent:
                self._headers.append(element)
        if tag in CONTAINER_TAGS:
            # Give each table column its own path, even if its cells have no class or id.
            element.parent.cells += tag == "td"
            path_tag = f"td:{element.parent.cells}" if tag == "td" else tag
            boundary_prefix = "!" if element.fence is not parent_container.fence else ""
            segment = tuple(
                boundary_prefix + path_tag + label for label in labels.labels
            )
            element.steps = (*parent_container.steps, segment)[-_PATH_STEPS:]
            element.container, element.hinted = element, not ARTICLE_WORDS.isdisjoint(
                labels.words
            )
            element.in_article |= tag == "article"
            self.containers.append(element)

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        candidates = self._open[tag]
        if candidates and (
            tag in BLOCK_TAGS or candidates[-1].block is self._current.block
        ):
            self._close_through(candidates[-1])

    def _close_through(self, target: Element) -> None:
        """Close open elements up to and including ``target``, propagating counts to parents."""
        element = None
        while element is not target:
            element = self._current
            parent = self._current.parent
            if parent:
                self._open[element.tag].pop()
                self._current = parent
                element.is_menu = _is_menu(element)
                if element.fence is parent.fence and not element.is_menu:
                    parent.links += element.links
                    parent.link_chars += element.link_chars
                    parent.chars += element.chars
                    if element.fence is parent.container.fence:
                        parent.container.prose += _INHERITED * element.prose
                        parent.container.has_headline |= (
                            element.tag == "h1" and element.chars > 0
                        )
            element.end_block = len(self._blocks)

    def _settle_fences(self) -> None:
        """Finalise the boilerplate boundaries of menus and headers, which requires the full page.

        A header inside a container belongs to the article if it contains the page's last headline.
        """
        for header in self._headers:
            if header.first_block <= self._last_headline < header.end_block:
                header.fence = None
        for element in self._block_elements:
            if element.fence is not element:
                element.fence = (
                    element if element.is_menu else element.parent.block.fence
                )


def text_hash(text: str) -> int:
    """Return a 64-bit hash of ``text`` that is stable across processes."""
    return int.from_bytes(
        blake2b(text.encode(), digest_size=8).digest(), "little", signed=True
    )


def _decode_references(text: str) -> str:
    """Decode character references, even those with more digits than ``int`` accepts."""
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _is_menu(element: Element) -> bool:
    """Detect a menu by link density, using a lower threshold if its label mentions boilerplate."""
    if element.doubted:
        return 2 * element.link_chars > element.chars
    return (
        element.links >= _MENU_LINKS
        and element.link_chars > _MENU_LINK_SHARE * element.chars
        and element.tag in ("div", "dl", "ol", "section", "td", "ul")
    )
