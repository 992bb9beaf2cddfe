"""Learn products and product families from free-text categories, without a reference taxonomy.

An item's *product* is the n-gram that ends a noun phrase and is most often tendered as a
standalone item: 'Made to order - Heavy Duty Kerb Stone 9"' is a 'KERB STONE', but a 'Paper
Shredder' is not 'PAPER'. Products are grouped into *families* by co-occurrence in bids.
All items in a category are used, regardless of order.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.functions.text import is_filled, item_names
from tenderlens.operators.columns import with_computed
from tenderlens.scale.components import connected_components
from tenderlens.scale.groups import find_hot_keys, lookup
from tenderlens.sources.tables import read_output, write_table
from tenderlens.workspace import materialize

# The portal truncates categories to this many characters.
PORTAL_WIDTH = 99

# Minimum fraction of a product's bids that must list another product for it to join that family.
MIN_SHARE = 0.1

# Matches a size or preposition, which starts a qualifier and ends the preceding noun phrase.
_QUALIFIER = r"^(?:\P{L}|.*[0-9]|(?:AT|BY|FOR|FROM|IN|OF|ON|PER|WITH|WITHOUT)$)"


def learn_vocabulary(tenders: DataFrame) -> DataFrame:
    """Return each ``phrase`` known to be a complete item, with its ``mentions`` and ``product``.

    Items seen only at the end of a maximum-length category may be truncated and are excluded.
    ``with_products`` resolves them against these phrases, so they still count like other items.
    """
    items = item_names("item_category")
    is_max_length = F.length("item_category").between(PORTAL_WIDTH - 1, PORTAL_WIDTH)
    maybe_truncated = is_max_length & (F.col("at") == F.size(items) - 1)
    phrases = materialize(
        tenders.groupBy("item_category")
        .count()
        .select("*", F.posexplode(items).alias("at", "phrase"))
        .groupBy("phrase")
        .agg(
            F.sum("count").alias("mentions"),
            F.bool_and(maybe_truncated).alias("is_doubtful"),
        )
        .filter(~F.col("is_doubtful"))
        .select("phrase", "mentions", F.col("phrase").alias("product"))
    )
    heads = _match_head_phrases(
        _tokenize_items(phrases.select(F.col("phrase").alias("item"))), phrases
    )
    joined = phrases.join(heads, F.md5("phrase") == F.col("item_id"))
    return materialize(
        joined.select("phrase", "mentions", F.col("head").alias("product"))
    )


def with_products(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a sorted, non-null ``products`` array for the items in each row's ``item_category``.

    Items with no known product fall back to prefix matching against the vocabulary. An item that
    matches several products gets none, and an item with no match becomes its own product.
    """
    categories = df.select("item_category").distinct()
    exploded = categories.withColumn("item", F.explode(item_names("item_category")))
    exploded = materialize(
        exploded.select(F.md5("item_category").alias("category_id"), "item")
    )
    items = _tokenize_items(exploded.select("item").distinct())
    fallback = F.when(F.isnull("completion"), F.col("item")).otherwise(
        F.col("completion.product")
    )
    resolved = (
        items.drop("words")
        .join(_match_head_phrases(items, vocabulary), "item_id", "left")
        .join(_find_completions(items, vocabulary), "item_id", "left")
        .select("item", F.coalesce("head", fallback).alias("product"))
    )
    products = lookup(exploded, resolved, ["item"]).groupBy("category_id")
    products = products.agg(F.sort_array(F.collect_set("product")).alias("products"))
    keyed = df.withColumn("category_id", F.md5("item_category"))
    joined = lookup(
        keyed, products, ["category_id"], "left", find_hot_keys(keyed, ["category_id"])
    )
    return joined.withColumn("products", F.coalesce("products", F.array())).drop(
        "category_id"
    )


@dataclass(frozen=True)
class Catalogue:
    """A vocabulary of items, and the ``family`` and number of ``bids`` of each ``product``."""

    vocabulary: DataFrame
    families: DataFrame

    @classmethod
    def learn(cls, tenders: DataFrame) -> Self:
        """Build a catalogue from one ``item_category`` per bid.

        Each product is linked to the one it co-occurs with most, if they share at least
        ``MIN_SHARE`` of its bids. Each connected component is a family, named after its most
        tendered product.
        """
        vocabulary = learn_vocabulary(tenders)
        itemsets = with_products(tenders.groupBy("item_category").count(), vocabulary)
        itemsets = materialize(
            itemsets.groupBy("products").agg(F.sum("count").alias("count"))
        )
        exploded = itemsets.withColumn("product", F.explode("products"))
        products = exploded.groupBy("product").agg(F.sum("count").alias("bids"))
        edges = (
            exploded.withColumn("partner", F.explode("products"))
            .filter("product != partner")
            .groupBy("product", "partner")
            .agg(F.sum("count").alias("shared"))
            .groupBy("product")
            .agg(F.max(F.struct("shared", "partner")).alias("best"))
            .join(products, "product")
            .filter(F.col("best.shared") >= MIN_SHARE * F.col("bids"))
        )
        components = connected_components(edges, "product", "best.partner").toDF(
            "product", "root"
        )
        members = products.join(components, "product", "left")
        members = materialize(members.withColumn("root", F.coalesce("root", "product")))
        family_names = members.groupBy("root").agg(
            F.max_by("product", F.struct("bids", "product")).alias("family")
        )
        return cls(
            vocabulary,
            lookup(members, family_names, ["root"]).select("product", "family", "bids"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a catalogue written by ``save``."""
        return cls(
            read_output(spark, folder, "vocabulary"),
            read_output(spark, folder, "families"),
        )

    def save(self, folder: str) -> None:
        """Write the catalogue as two tables."""
        write_table(self.vocabulary, folder, "vocabulary")
        write_table(self.families, folder, "families")

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the most common ``family`` among the products in each ``item_category``.

        ``product`` is the most tendered of the row's products in that family, and also breaks
        ties between families.
        """
        enriched = materialize(with_products(df, self.vocabulary))
        itemsets = enriched.select("products").distinct()
        exploded = itemsets.select(
            _product_list_id().alias("list_id"), F.explode("products").alias("product")
        )
        top_families = (
            lookup(exploded, self.families, ["product"])
            .groupBy("list_id", "family")
            .agg(
                F.count("*").alias("votes"),
                F.max(F.struct("bids", "product")).alias("top"),
            )
            .groupBy("list_id")
            .agg(F.max(F.struct("votes", "top", "family")).alias("winner"))
            .select("list_id", "winner.top.product", "winner.family")
        )
        keyed = enriched.withColumn("list_id", _product_list_id()).drop("products")
        hot_keys = find_hot_keys(keyed, ["list_id"])
        return lookup(keyed, top_families, ["list_id"], "left", hot_keys).drop(
            "list_id"
        )


def category_families(records: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the product, family and bid count for every category in either table."""
    columns = ("bid_id", "item_category")
    combined = records.select(*columns).union(listings.select(*columns))
    tenders = materialize(combined.filter(is_filled("item_category")).distinct())
    categories = tenders.groupBy("item_category").agg(
        F.count_if(is_filled("bid_id")).alias("bids")
    )
    return (
        Catalogue.learn(tenders)
        .classify(categories)
        .select(
            "item_category",
            F.coalesce("family", "item_category").alias("family"),
            F.coalesce("product", "item_category").alias("product"),
            "bids",
        )
    )


def _product_list_id() -> Column:
    return F.md5(F.array_join("products", ","))


def _tokenize_items(items: DataFrame) -> DataFrame:
    return with_computed(items, item_id=F.md5("item"), words=F.split("item", " "))


def _match_head_phrases(items: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return, per ``item_id``, the product of the most frequent phrase that ends a noun phrase.

    Tries n-grams of every length in the vocabulary; n lengths generate about n * n / 2 words.
    """
    (lengths,) = vocabulary.agg(F.collect_set(F.size(F.split("phrase", " ")))).first()
    end, length = F.col("end"), F.col("length")
    ngrams = (
        items.withColumn("end", F.explode(F.sequence(F.lit(1), F.size("words"))))
        .filter(F.coalesce(F.get("words", end).rlike(_QUALIFIER), F.lit(True)))
        .withColumn("length", F.explode(F.lit(sorted(lengths)).cast("array<int>")))
        .filter(length <= end)
        .select(
            "item_id", F.array_join(F.slice("words", end - length + 1, length), " ")
        )
        .toDF("item_id", "phrase")
    )
    sort_key = F.struct("mentions", F.length("phrase"), "phrase")
    matches = lookup(ngrams, vocabulary, ["phrase"])
    return matches.groupBy("item_id").agg(F.max_by("product", sort_key).alias("head"))


def _find_completions(items: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return, per ``item_id``, the completion of its longest suffix that is a phrase prefix.

    A suffix must be the whole item or at least two words long.
    """
    prefix_lengths = F.sequence(
        F.lit(1), F.least(F.length("phrase"), F.lit(PORTAL_WIDTH))
    )
    unique_product = F.when(
        F.min("product") == F.max("product"), F.min("product")
    ).alias("product")
    prefixes = (
        vocabulary.withColumn("size", F.explode(prefix_lengths))
        .groupBy(F.left("phrase", "size").alias("stem"))
        .agg(F.struct(unique_product).alias("completion"))
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - 1, F.lit(1)))
    suffixes = (
        items.filter(F.length("item") <= PORTAL_WIDTH)
        .withColumn("start", F.explode(starts))
        .withColumn(
            "stem", F.array_join(F.slice("words", "start", F.size("words")), " ")
        )
    )
    matches = lookup(suffixes, prefixes, ["stem"]).groupBy("item_id")
    return matches.agg(F.min_by("completion", "start").alias("completion"))
