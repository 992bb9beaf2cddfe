"""Logistic regression classifier that estimates the log odds that a text block is content.

Weights for the shallow text features are trained on weak labels: blocks that the page's own
markup identifies as article or boilerplate. Each block's region adds a fixed offset.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np

from tenderlens.llm.html import regions
from tenderlens.llm.html.blocks import Block, Page

# Initial weights. Training regularises towards these values.
PRIOR_WEIGHTS = {
    "tiny": -1.5,
    "short": -0.75,
    "medium": 0.25,
    "long": 1.25,
    "very_long": 2.0,
    "few_links": 0.25,
    "many_links": -2.0,
    "mostly_links": -6.0,
    "title": 2.5,
    "heading": 0.5,
    "paragraph": 1.0,
    "item": 0.0,
    "loose_text": -0.5,
    "sentence": 0.5,
    "fragment": -0.5,
}

REGION_OFFSETS = {
    regions.BOILERPLATE: -25.0,
    regions.ARTICLE: 5.5,
    regions.OUTSIDE: -7.0,
    regions.COMPETING: -3.0,
    regions.BODY: 3.0,
    regions.MARGIN: -3.5,
}

# Weak labels are noisy, so their total weight is fixed at this effective sample size.
_LABEL_WEIGHT = 20.0
_TOLERANCE = 1e-9

_LENGTH_LIMITS = (20, 60, 150, 400)
_LENGTHS = ("tiny", "short", "medium", "long", "very_long")
_LINK_SHARES = ("few_links", "many_links", "mostly_links")
_ROLES = (
    {"h1": "title"}
    | dict.fromkeys(("h2", "h3", "h4", "h5", "h6"), "heading")
    | dict.fromkeys(("blockquote", "p", "pre"), "paragraph")
    | dict.fromkeys(("dd", "dt", "li", "td", "th"), "item")
)
_SENTENCE_ENDS = tuple('.!?:"…”»。！？')


def extract_block_features(page: Page, block: Block) -> tuple[str, ...]:
    """Return a block's feature names for length, link density, element role and end punctuation."""
    return (
        _LENGTHS[bisect_right(_LENGTH_LIMITS, len(block.text))],
        _LINK_SHARES[min(3 * block.link_chars // len(block.text), 2)],
        _ROLES.get(page.elements[block.element].tag, "loose_text"),
        "sentence" if block.text.endswith(_SENTENCE_ENDS) else "fragment",
    )


@dataclass(frozen=True)
class BlockClassifier:
    """A logistic regression model with one weight per feature."""

    weights: dict[str, float] = field(default_factory=lambda: dict(PRIOR_WEIGHTS))

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[Sequence[str], bool, int]]
    ) -> "BlockClassifier":
        """Fit MAP weights to (features, is_content, count) examples under a Gaussian prior."""
        examples = sorted(examples)
        if not examples:
            return cls()
        features, labels, counts = zip(*examples)
        design = np.array(
            [[name in row for name in PRIOR_WEIGHTS] for row in features], float
        )
        sample_weights = _LABEL_WEIGHT * np.array(counts) / sum(counts)
        prior = np.array(list(PRIOR_WEIGHTS.values()))
        # Using an upper bound on the Hessian guarantees that every step improves the objective.
        hessian_bound = design.T @ (design * sample_weights[:, None]) / 4 + np.eye(
            len(prior)
        )
        weights, step = prior, np.inf
        while np.abs(step).max() > _TOLERANCE:
            residuals = np.array(labels) - 1 / (1 + np.exp(-design @ weights))
            step = np.linalg.solve(
                hessian_bound,
                design.T @ (sample_weights * residuals) - (weights - prior),
            )
            weights = weights + step
        return cls(dict(zip(PRIOR_WEIGHTS, weights.tolist())))

    def log_odds(self, page: Page) -> list[float]:
        """Return the log odds for each block; positive values indicate content."""
        return [
            REGION_OFFSETS[region]
            + sum(map(self.weights.get, extract_block_features(page, block)))
            for block, region in zip(page.blocks, regions.assign_block_regions(page))
        ]
