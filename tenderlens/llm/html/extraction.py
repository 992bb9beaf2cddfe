"""Separate a page's content from its boilerplate using a minimum cut over its text blocks.

The classifier's log odds set the capacities between each block and the source and sink. Smoothness
edges penalise separating blocks that are adjacent or close in the element tree. An ambiguous block
therefore takes the label of its neighbours: an isolated link in an article is kept, and a long
line in a menu is dropped with the menu.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.html import regions
from tenderlens.llm.html.blocks import Page, parse_page
from tenderlens.llm.html.classifier import BlockClassifier, extract_block_features
from tenderlens.llm.html.mincut import find_min_cut_source_side
from tenderlens.llm.support.batches import rebatch_by_bytes, sanitise_utf8
from tenderlens.scale.parallel import repartition_small_scan

SAMPLE_PAGES = 2000

# Capacities are integers, in units of 0.01 log odds.
_CAPACITY_SCALE = 100
_NEXT_BLOCK = 40
_SAME_PARENT = 150
_SAME_GRANDPARENT = 40


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each input row.

    The text consists of the content blocks of the full ``html``, space-joined in document order.
    If no ``classifier`` is given, one is trained on ``pages``. Null, empty and all-boilerplate
    pages produce an empty string, and ties are classified as boilerplate. Duplicate rows, null ids
    and null URLs are preserved, other columns are dropped, and empty input produces empty output.
    """
    classifier = classifier or train_classifier(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "html"):
            texts = [
                extract_page_text(html, classifier)
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    sanitised = pages.select(
        F.col("page_id").cast("long"), "url", sanitise_utf8("html").alias("html")
    )
    texts = repartition_small_scan(sanitised).mapInArrow(
        extract, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def train_classifier(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES
) -> BlockClassifier:
    """Fit the classifier on weak labels from at most ``sample_pages`` pages, sampled by id hash."""
    hash_bucket = F.pmod(F.xxhash64("page_id"), F.lit(max(pages.count(), 1)))
    candidates = pages.filter(hash_bucket < sample_pages).select(
        "page_id", sanitise_utf8("html").alias("html")
    )
    sample = candidates.orderBy("page_id", "html").limit(sample_pages)
    examples = sample.mapInArrow(
        _count_training_examples, "features array<string>, label boolean, count long"
    )
    return BlockClassifier.fit(map(tuple, examples.collect()))


def extract_page_text(html: str, classifier: BlockClassifier) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    terminal_capacities = [
        round(_CAPACITY_SCALE * logit) for logit in classifier.log_odds(page)
    ]
    is_content = find_min_cut_source_side(
        terminal_capacities, build_smoothness_edges(page)
    )
    return " ".join(block.text for block, keep in zip(page.blocks, is_content) if keep)


def build_smoothness_edges(page: Page) -> Iterator[tuple[int, int, int]]:
    """Connect each block to its predecessor and the last blocks with its parent or grandparent."""
    last_child: dict[int, int] = {}
    last_grandchild: dict[int, int] = {}
    for index, block in enumerate(page.blocks):
        parent = page.elements[block.element].parent
        grandparent = page.elements[parent].parent
        if index:
            yield index - 1, index, _NEXT_BLOCK
        if parent in last_child:
            yield last_child[parent], index, _SAME_PARENT
        if grandparent in last_grandchild:
            yield last_grandchild[grandparent], index, _SAME_GRANDPARENT
        last_child[parent] = last_grandchild[grandparent] = index


def _count_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count weakly labelled blocks by features and label (at most a few hundred combinations)."""
    counts = Counter()
    for batch in rebatch_by_bytes(batches, "html"):
        for page in map(parse_page, batch["html"].to_pylist()):
            counts.update(
                (extract_block_features(page, block), region == regions.ARTICLE)
                for block, region in zip(
                    page.blocks, regions.assign_block_regions(page)
                )
                if region in (regions.ARTICLE, regions.BOILERPLATE)
            )
    if counts:
        features, labels = zip(*counts)
        yield pa.record_batch(
            {
                "features": list(features),
                "label": list(labels),
                "count": list(counts.values()),
            }
        )
