"""Pages as trees of block elements, and a graphical model on them that tells content from the rest."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field, replace

import numpy as np

from topictally.llm.gradient import ascend

#: Elements whose text a page doesn't show as such.
HIDDEN = "script style noscript template title textarea select svg iframe object".split()
#: Elements that stand inside a line of text; all others are blocks.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an element of the same group ends if it is still open.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements and words of class, id or role that name what isn't the article.
ASIDE_TAGS = frozenset("nav footer header aside form menu dialog button fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs cmt comment comments complementary contentinfo"
    " cookie cookies discussion disqus feedback footer form header login masthead menu nav navbar navigation newsletter notice"
    " pager pagination popup promo related remarks replies reply respond search share sharing sidebar signup social sponsored"
    " subscribe toolbar widget".split()
)
#: Elements and words that name the article.
MAIN_TAGS = frozenset("article main".split())
MAIN_WORDS = frozenset("article content entry main post story text body".split())

#: A self-closed svg is empty. The slash of an unquoted value, as in width=9/, doesn't close it.
_EMPTY_SVG = r"""<svg(?=[\s/>])(?:\s++|[^\s"'>/=]++(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s"'>]++))?+)*+/>"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|{_EMPTY_SVG}"
    rf"|<(?P<hidden>{'|'.join(HIDDEN)})(?=[\s/>])[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
#: A tag that the page breaks off in, as looked for after its last ">".
_BROKEN_TAG = re.compile(r"<[a-z/!?]", re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
#: Words of names. What follows "has" or "no", as in "has-sidebar", tells of the surroundings and not of the element.
_WORD = re.compile(r"\b(?:has|no|with|without)[-_][\w-]*|([a-z]+)")


@dataclass
class Page:
    """Blocks in page order: parent, depth, tag, names, link text length, whether it is an aside and in the article; and runs of text by block."""

    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    links: list[int] = field(default_factory=lambda: [0])
    asides: list[bool] = field(default_factory=lambda: [False])
    article: list[bool] = field(default_factory=lambda: [False])
    runs: list[tuple[int, str]] = field(default_factory=list)


def _find_asides(page: Page) -> list[bool]:
    """Whether each block is by its own tag or names something else than the article.

    Elements around the whole text or around the article are frames and no asides, such as
    a form around the whole body. The article is looked for within asides only if none
    stands outside of them, and must have more text than all that does; so remarks and
    teasers that are articles of their own stay asides.
    """
    asides = [t in ASIDE_TAGS or bool(n & ASIDE_WORDS) for t, n in zip(page.tags, page.names)]
    held = [0] * len(asides)
    for block, words in page.runs:
        held[block] += len(words)
    own = held.copy()
    for i in range(len(held) - 1, 0, -1):
        held[page.parents[i]] += held[i]
    if not held[0]:
        return asides
    asides = [a and n < held[0] for a, n in zip(asides, held)]
    inside, article = [False], [0]  # whether an aside is around the block; its article, if no aside is between them
    for i in range(1, len(asides)):
        parent = page.parents[i]
        inside.append(asides[i] or inside[parent])
        article.append(0 if asides[i] else article[parent] or (i if page.tags[i] in MAIN_TAGS else 0))
    sizes: dict[int, int] = {}
    for n, a in zip(own, article):
        if n and a:
            sizes[a] = sizes.get(a, 0) + n
    if sizes and all(inside[a] for a in sizes):
        at = max(sizes, key=sizes.__getitem__)
        if sizes[at] > sum(n for n, i in zip(own, inside) if not i):
            while at:
                asides[at] = False
                at = page.parents[at]
    return asides


def _find_article(page: Page) -> list[bool]:
    """Whether each block is within what the page marks as its article, or names so if it marks none.

    Articles within a main element count for it if they have most of its text.
    """
    held = [0] * len(page.tags)
    for block, words in page.runs:
        held[block] += len(words)
    for i in range(len(held) - 1, 0, -1):
        held[page.parents[i]] += held[i]

    def within(starts: list[bool]) -> tuple[list[bool], int]:
        inside, size = [False] * len(starts), 0
        for i in range(1, len(starts)):
            outer = inside[page.parents[i]]
            inside[i] = outer or starts[i] and not page.asides[i]
            size += held[i] if inside[i] and not outer else 0
        return inside, size

    marked, size = within([t in MAIN_TAGS for t in page.tags])
    if size:
        articles, most = within([t == "article" for t in page.tags])
        return articles if most > size / 2 else marked
    return within([bool(n & MAIN_WORDS) for n in page.names])[0]


def parse(source: str) -> Page:
    """Read a page; open elements end with their parents, stray end tags are ignored.

    The head needs no end: what may stand in it has no text or is hidden, and any other
    text or element belongs to the body even if no tag says so. A tag that is never closed
    takes the rest of the page with it, as in browsers.
    """
    if broken := _BROKEN_TAG.search(source, source.rfind(">") + 1):
        source = source[: broken.start()]
    page, stack, pieces = Page(), [0], []
    open_tags = ["html"]
    in_link = False
    at = 0

    def text(piece: str) -> None:
        if piece:
            piece = html.unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            if in_link:
                page.links[stack[-1]] += len(piece.strip())

    def end_run() -> None:
        words = " ".join("".join(pieces).split())
        pieces.clear()
        if words:
            page.runs.append((stack[-1], words))

    def close(tag: str) -> None:
        while open_tags[-1] != tag:
            open_tags.pop()
            stack.pop()
        open_tags.pop()
        stack.pop()

    for m in _MARKUP.finditer(source):
        text(source[at : m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag in ("head", "body"):
            end_run()
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not m["close"]
            elif tag == "br":
                pieces.append(" ")
            continue
        end_run()
        in_link = False
        if m["close"]:
            if tag in open_tags[1:]:
                close(tag)
            continue
        if tag in VOID or tag == "html":
            continue
        if open_tags[-1] == "p" or open_tags[-1] in HEADINGS and tag in HEADINGS:
            close(open_tags[-1])
        if open_tags[-1] in ENDS.get(tag, "").split():
            close(open_tags[-1])
        page.parents.append(stack[-1])
        page.depths.append(len(stack))
        page.tags.append(tag)
        found = _NAMES.findall(m["rest"]) if "=" in m["rest"] else ()
        page.names.append(frozenset(w for n in found for w in _WORD.findall(n.lower()) if w))
        page.links.append(0)
        stack.append(len(page.parents) - 1)
        open_tags.append(tag)
    text(source[at:])
    end_run()
    page.asides = _find_asides(page)
    page.article = _find_article(page)
    return page


#: Columns of the features that training changes: in a marked article, aside, named as the article, outside of the article.
_MARKED, _ASIDE, _NAMED, _OUTSIDE = 1, 2, 3, 9


class Forest:
    """The blocks of many pages as arrays, with the features that the model sees."""

    def __init__(self, pages: list[Page]):
        sizes = [len(p.parents) for p in pages]
        self.offsets = np.cumsum([0, *sizes])
        self.parents = np.concatenate([np.array(p.parents) + o * (np.array(p.parents) >= 0) for p, o in zip(pages, self.offsets)])
        depths = np.concatenate([p.depths for p in pages])
        self.levels = np.split(np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1])
        tags, names = [t for p in pages for t in p.tags], [n for p in pages for n in p.names]
        length, sentence = np.zeros(len(tags)), np.zeros(len(tags))
        for p, o in zip(pages, self.offsets):
            for block, words in p.runs:
                length[o + block] += len(words)
                sentence[o + block] += words[-1] in ".!?…\"”"
        linked = np.array([n for p in pages for n in p.links])
        main = np.array([a for p in pages for a in p.article])
        marks = np.repeat([any(t in MAIN_TAGS for t in p.tags) for p in pages], sizes)
        has_article = np.repeat([any(p.article) for p in pages], sizes)
        self.aside = np.array([a for p in pages for a in p.asides])
        for rows in self.levels[1:]:
            self.aside[rows] |= self.aside[self.parents[rows]]
        #: Whether the page itself marks the block as part of its article, outside of what is marked as something else.
        self.marked = main & marks & ~self.aside
        self.features = np.column_stack(
            [
                np.ones(len(tags)),
                self.marked,
                self.aside,
                [bool(n & MAIN_WORDS) for n in names],
                [t in HEADINGS for t in tags],
                [t == "p" for t in tags],
                np.log1p(length) / 5,
                np.minimum(linked / np.maximum(length, 1), 1),
                sentence > 0,
                has_article & ~main,
            ]
        ).astype(float)


@dataclass(frozen=True)
class TreeField:
    """Weights of the content label per feature, and the score of each label below each label of the parent."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Sum-product: chance of content per block, and the summed chances of each pair of parent and child."""
        below = np.zeros((len(forest.parents), 2))
        below[:, 1] = forest.features @ self.weights
        message = np.zeros_like(below)
        for rows in reversed(forest.levels[1:]):  # upward: what a subtree says about its parent's label
            message[rows] = np.logaddexp(below[rows, :1] + self.pairs[:, 0], below[rows, 1:] + self.pairs[:, 1])
            np.add.at(below, forest.parents[rows], message[rows])
        belief, moved = below.copy(), np.zeros((2, 2))
        for rows in forest.levels[1:]:  # downward: what the rest of the page says about the subtree's root
            rest = belief[forest.parents[rows]] - message[rows]
            joint = rest[:, :, None] + self.pairs + below[rows][:, None, :]
            belief[rows] = np.logaddexp(joint[:, 0], joint[:, 1])
            chance = np.exp(joint - joint.max((1, 2), keepdims=True))
            moved += (chance / chance.sum((1, 2), keepdims=True)).sum(0)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700))), moved


#: Learned from 400 web pages that mark their article. The weights are in the order of the features.
LEARNED_BEFORE = TreeField(
    np.array([-2.13, 2.2, -2.97, 2.28, 2.95, 3.06, 1.66, -1.4, 0.91, -3.62]), np.array([[0.16, -0.91], [-0.71, 1.6]])
)


def _with_asides_inside(page: Page) -> Page:
    """The page with its menus, adverts and the like moved into its article."""
    main = next((i for i, t in enumerate(page.tags) if t in MAIN_TAGS), 0)
    above, at = set(), main
    while at >= 0:
        above.add(at)
        at = page.parents[at]
    parents = [main if a and i not in above else p for i, (a, p) in enumerate(zip(page.asides, page.parents))]

    def depth(i: int) -> int:
        steps = 0
        while parents[i] >= 0:
            i, steps = parents[i], steps + 1
        return steps

    return replace(page, parents=parents, depths=[depth(i) for i in range(len(parents))])


def fit_tree_field(pages: list[Page], prior: TreeField = LEARNED_BEFORE, steps: int = 200) -> TreeField:
    """The likeliest weights on pages that mark their article, held near those of ``prior``, which no pages leave as they are.

    Each page is also seen with its menus and adverts inside the article, and with nothing
    that names them. All forms are seen again with the article in a plain element that
    only has a telling name, so the model learns to do with either.
    """
    if not pages:
        return prior
    nameless = len(pages) * 2
    seen_as = [*pages, *map(_with_asides_inside, pages), *pages]
    forests = [Forest(seen_as), Forest(seen_as)]
    labels = forests[0].marked.astype(np.int64)
    forests[1].features[:, _MARKED] = 0
    forests[1].features[:, _NAMED] = [t in MAIN_TAGS for p in seen_as for t in p.tags]
    for forest in forests:
        rows = slice(forest.offsets[nameless], None)
        forest.features[rows, _ASIDE] *= 1 - forest.features[rows, _OUTSIDE]  # only those in the article keep their names
    child = np.flatnonzero(forests[0].parents >= 0)
    seen = np.bincount(labels[forests[0].parents[child]] * 2 + labels[child], minlength=4)
    start = np.r_[prior.weights, prior.pairs.ravel()]
    width = len(prior.weights)

    def gradient(change: np.ndarray) -> np.ndarray:
        value = start + change
        field, total = TreeField(value[:width], value[width:].reshape(2, 2)), 0.0
        for forest in forests:
            content, moved = field.marginals(forest)
            total = total + np.r_[(labels - content) @ forest.features, seen - moved.ravel()]
        return total / (2 * len(labels))

    value = start + ascend(len(start), gradient, steps, ridge=1e-4)
    return TreeField(value[:width], value[width:].reshape(2, 2))
