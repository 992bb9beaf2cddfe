"""Assign each text block to a page region based on the HTML markup."""

from tenderlens.llm.html.blocks import Element, Page

# Regions for blocks marked as boilerplate, inside the marked article, or outside it.
BOILERPLATE = "boilerplate"
ARTICLE = "article"
OUTSIDE = "outside"
# Inside the most text-dense element when the article is marked elsewhere.
COMPETING = "rival"
# For pages without article markup: inside or outside the most text-dense element.
BODY, MARGIN = "body", "margin"

# Tags and class, id and role tokens that identify boilerplate or an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion disqus foot footer gdpr header legal login masthead menu menubar "
    "modal nav navbar navigation newsletter notice notification pager pagination popup promo "
    "promotion recommended related replies reply respond responses search share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_PAGE_TAGS = frozenset(("", "body", "html"))
_CONTAINER_TAGS = _PAGE_TAGS | frozenset("article center div main section td".split())

# Weight of a block's text in the score of its container, then of that container's nearest ancestors.
_ANCESTOR_WEIGHTS = (1.0, 0.7, 0.45)


def assign_block_regions(page: Page) -> list[str]:
    """Return the region label of each block."""
    is_boilerplate = _mark_boilerplate(page)
    direct_chars = _count_direct_chars(page, is_boilerplate)
    in_article = _mark_article(page, direct_chars)
    in_body = _propagate_to_descendants(page, _mark_densest_element(page, direct_chars))

    def get_region(index: int) -> str:
        if is_boilerplate[index]:
            return BOILERPLATE
        if not in_article:
            return BODY if in_body[index] else MARGIN
        if in_article[index]:
            return ARTICLE
        return (
            COMPETING
            if in_body[index] and not in_body[first_article_index]
            else OUTSIDE
        )

    first_article_index = in_article.index(True) if in_article else 0
    return [get_region(block.element) for block in page.blocks]


def _mark_boilerplate(page: Page) -> list[bool]:
    """Return a mask of boilerplate elements and their descendants.

    Markers are ignored on wrappers, such as ``<div class="with-sidebar">``, that contain most of
    the text along with the title or the article. An article's own header is part of the article.
    """
    subtree_chars = _sum_subtrees(
        page, _count_direct_chars(page, [False] * len(page.elements))
    )
    landmark_counts = _sum_subtrees(
        page, [int(element.tag in ("h1", "main")) for element in page.elements]
    )
    paragraph_counts = _sum_subtrees(
        page, [int(element.tag == "p") for element in page.elements]
    )
    in_article = _propagate_to_descendants(
        page, [element.tag == "article" for element in page.elements]
    )

    def is_boilerplate(index: int, element: Element) -> bool:
        markers = ({element.tag} & _BOILERPLATE_TAGS) | (
            element.names & _BOILERPLATE_NAMES
        )
        if not markers or element.tag in _PAGE_TAGS:
            return False
        if landmark_counts[index] and markers == {"header"}:
            return not in_article[index]
        has_main_content = (
            landmark_counts[index] or element.tag == "article"
        ) and paragraph_counts[index]
        return not (has_main_content and 2 * subtree_chars[index] > subtree_chars[0])

    return _propagate_to_descendants(
        page, [is_boilerplate(*item) for item in enumerate(page.elements)]
    )


def _mark_article(page: Page, direct_chars: list[int]) -> list[bool] | None:
    """Return a mask of the elements inside the article, or None if no article is found.

    Uses the highest-priority marker that matches an element containing text.
    """
    subtree_chars = _sum_subtrees(page, direct_chars)
    predicates = (
        lambda element: element.tag == "article",
        lambda element: element.tag == "main",
        lambda element: element.names & _ARTICLE_NAMES
        and element.tag not in _PAGE_TAGS,
    )
    for predicate in predicates:
        mask = [
            bool(n_chars and predicate(element))
            for element, n_chars in zip(page.elements, subtree_chars)
        ]
        if any(mask):
            return _propagate_to_descendants(page, mask)
    return None


def _mark_densest_element(page: Page, direct_chars: list[int]) -> list[bool]:
    """Return a mask selecting the single element with the highest depth-weighted text length."""
    scores = [0.0] * len(direct_chars)
    for index, element in enumerate(page.elements):
        container = index if element.tag in _CONTAINER_TAGS else element.parent
        for weight in _ANCESTOR_WEIGHTS if direct_chars[index] else ():
            scores[container] += weight * direct_chars[index]
            if not container:
                break
            container = page.elements[container].parent
    best_index = scores.index(max(scores))
    return [index == best_index for index in range(len(direct_chars))]


def _count_direct_chars(page: Page, is_excluded: list[bool]) -> list[int]:
    """Count the non-link characters directly inside each element."""
    char_counts = [0] * len(page.elements)
    for block in page.blocks:
        if not is_excluded[block.element]:
            char_counts[block.element] += max(len(block.text) - block.link_chars, 0)
    return char_counts


def _sum_subtrees(page: Page, values: list[int]) -> list[int]:
    """Sum the values of each element and its descendants."""
    totals = list(values)
    for index in range(len(totals) - 1, 0, -1):
        totals[page.elements[index].parent] += totals[index]
    return totals


def _propagate_to_descendants(page: Page, mask: list[bool]) -> list[bool]:
    """Return the mask extended to all descendants of the marked elements."""
    propagated = list(mask)
    for index, element in enumerate(page.elements):
        propagated[index] = propagated[index] or propagated[element.parent]
    return propagated
