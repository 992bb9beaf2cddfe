"""Detect markets: communities of vendors that mostly compete with each other.

Community detection runs on the bipartite vendor-bid graph, which has one edge per offer, rather
than on vendor pairs. It optimizes bipartite modularity (Barber, 2007): the fraction of edge weight
within markets minus the fraction expected by chance. Each bid starts in its own market. Vendors
and bids are then alternately reassigned to their best market, with smaller markets merged into
larger ones between iterations, until modularity stops improving.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.bids import aggregate_bid_vendors
from tenderlens.scale.groups import lookup, bitmap_prefilter
from tenderlens.scale.sequences import with_row_number
from tenderlens.workspace import IntermediateTables

# Modularity gains below this tolerance are treated as rounding error.
_GAIN_TOLERANCE = 1e-9

# Above this fraction of moved nodes, a full recompute is cheaper than an incremental update.
_MOVED_FRACTION_THRESHOLD = 1 / 3


def markets(records: DataFrame) -> DataFrame:
    """Assign each vendor to a market, named after the member with the most bids.

    ``inside_share`` is the fraction of a vendor's competitors, counted per bid, in its own market.
    A vendor with no competitors forms a singleton market and has a null ``inside_share``.
    """
    bid = F.xxhash64("bid_id").alias("bid")
    # Weight grows sublinearly with the number of competitors so that a few huge bids do not
    # dominate. Integer weights keep the result independent of summation order.
    weight = F.floor(10 * F.sqrt("rivals"))
    with IntermediateTables(records.sparkSession) as tables:
        bid_vendors = tables.store(
            aggregate_bid_vendors(records).select("vendor_name", bid)
        )
        bid_vendors = bid_vendors.withColumn("hash", F.xxhash64("vendor_name"))
        rival_counts = (
            bid_vendors.groupBy("bid")
            .agg((F.count("*") - 1).alias("rivals"))
            .filter("rivals > 0")
        )
        # Sequential ids shuffle much more cheaply than hashes and keep the same tie-breaking order.
        bids = with_row_number(rival_counts, ["bid"], "number")
        offers = lookup(bid_vendors, bids, ["bid"]).selectExpr(
            "number AS bid", "hash", "rivals"
        )
        offers = tables.store(offers).withColumn("weight", weight)
        vendors = offers.groupBy("hash").agg(F.sum("weight").alias("vendor_strength"))
        vendors = tables.store(
            vendors.withColumn("vendor", F.monotonically_increasing_id())
        )
        edges = tables.store(lookup(offers, vendors, ["hash"]).drop("hash"))
        edges = edges.withColumn(
            "bid_strength", (F.col("rivals") + 1) * F.col("weight")
        )
        vendor_stats = bid_vendors.groupBy("hash", "vendor_name").agg(
            F.count("*").alias("bids")
        )
        vendor_stats = vendor_stats.join(vendors, "hash", "left").select(
            "vendor", "vendor_name", "bids"
        )
        return tables.keep(
            _describe_markets(
                tables, vendor_stats, edges, _optimize_modularity(tables, edges)
            )
        )


def _optimize_modularity(tables: IntermediateTables, edges: DataFrame) -> DataFrame:
    """Iterate until modularity stops improving and return each vendor's market."""
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    bid_weights = _MarketWeights(tables, edges, "bid")
    vendor_weights = _MarketWeights(tables, edges, "vendor")
    weights = edges.selectExpr(
        "vendor", "vendor_strength AS strength", "bid AS market", "weight"
    )
    vendor_markets = tables.store(_select_best_markets(weights, total_weight))
    modularity = _modularity(vendor_markets, total_weight)
    while True:
        merged = tables.store(
            _merge_markets(tables, vendor_markets, weights, total_weight)
        )
        bid_markets = tables.store(
            _select_best_markets(bid_weights.to(merged), total_weight).drop("gain")
        )
        weights = vendor_weights.to(bid_markets)
        new_markets = tables.store(_select_best_markets(weights, total_weight))
        if (
            new_modularity := _modularity(new_markets, total_weight)
        ) <= modularity + _GAIN_TOLERANCE:
            return vendor_markets.drop("gain")
        vendor_markets = new_markets
        modularity = new_modularity


def _modularity(vendor_markets: DataFrame, total_weight: int) -> float:
    return (vendor_markets.agg(F.sum("gain")).first()[0] or 0.0) / total_weight


class _MarketWeights:
    """Tracks the edge ``weight`` from each node on one ``side`` to each ``market`` on the other.

    ``strength`` is the node's weighted degree. Few nodes move in later iterations, so updates
    become incremental: only their edges are shuffled, to transfer weight to the new markets.
    """

    def __init__(self, tables: IntermediateTables, edges: DataFrame, side: str) -> None:
        self._steps = tables
        self._edges = edges.withColumnRenamed(f"{side}_strength", "strength")
        self._node = [side, "strength"]
        self._settled = self._ties = None

    def to(self, assignments: DataFrame) -> DataFrame:
        """Update and return the weights, given the other side's materialized market assignments."""
        grouped = self._parts(assignments).groupBy(*self._node, "market")
        weights = self._steps.store(
            grouped.agg(F.sum("weight").alias("weight")).filter("weight > 0")
        )
        self._settled, self._ties = assignments, weights
        return weights

    def _parts(self, assignments: DataFrame) -> DataFrame:
        join_key = assignments.columns[0]
        if self._ties is not None:
            joined = assignments.join(self._settled.toDF(join_key, "former"), join_key)
            moved = self._steps.store(joined.filter("market != former"))
            if moved.count() <= _MOVED_FRACTION_THRESHOLD * assignments.count():
                moved_edges = lookup(
                    bitmap_prefilter(self._edges, moved, join_key), moved, [join_key]
                )
                delta_expr = "stack(2, market, weight, former, -weight)"
                return self._ties.union(moved_edges.selectExpr(*self._node, delta_expr))
        return lookup(self._edges, assignments, [join_key])


def _select_best_markets(weights: DataFrame, total_weight: int) -> DataFrame:
    """Select the market with the highest gain (observed minus expected weight) for each node."""
    node_col = weights.columns[0]
    volumes = weights.groupBy("market").agg(F.sum("weight").alias("volume"))
    gain = F.col("weight") - F.col("strength") * (F.col("volume") / total_weight)
    return (
        lookup(weights, volumes, ["market"])
        .groupBy(node_col)
        .agg(F.max(F.struct(gain.alias("gain"), "market")).alias("best"))
        .select(node_col, "best.market", "best.gain")
    )


def _merge_markets(
    tables: IntermediateTables,
    vendor_markets: DataFrame,
    weights: DataFrame,
    total_weight: int,
) -> DataFrame:
    """Merge each market into the one with the highest modularity gain, if that market is larger."""
    flows = lookup(
        weights.withColumnRenamed("market", "partner"), vendor_markets, ["vendor"]
    )
    # Store each pair of markets once, with the lower id as ``market``.
    is_outgoing = F.col("market") <= F.col("partner")
    weight = F.col("weight")
    endpoints = F.least("market", "partner"), F.greatest("market", "partner")
    pairs = tables.store(
        flows.select(*endpoints, F.when(is_outgoing, weight).otherwise(0), weight)
        .toDF("market", "partner", "sent", "weight")
        .groupBy("market", "partner")
        .agg(F.sum("sent").alias("sent"), F.sum("weight").alias("weight"))
    )
    endpoint_weights = pairs.selectExpr(
        "stack(2, market, sent, weight - sent, partner, weight - sent, sent) AS (market, sent, got)"
    )
    sums = (F.sum(name).alias(name) for name in ("sent", "got"))
    volumes = tables.store(endpoint_weights.groupBy("market").agg(*sums))
    pairs = lookup(pairs.filter("market != partner").drop("sent"), volumes, ["market"])
    pairs = lookup(pairs, volumes.toDF("partner", "its_sent", "its_got"), ["partner"])

    out_weight = F.col("sent").cast("double")
    in_weight = F.col("got").cast("double")
    gain = (
        weight
        - (out_weight * F.col("its_got") + in_weight * F.col("its_sent")) / total_weight
    )
    is_smaller = F.array("sent", "got", "market") < F.array(
        "its_sent", "its_got", "partner"
    )
    candidates = (
        pairs.select(
            "market", "partner", gain.alias("gain"), is_smaller.alias("is_smaller")
        )
        .filter("gain > 0")
        .selectExpr(
            "gain",
            "stack(2, market, partner, is_smaller, partner, market, !is_smaller)",
        )
        .toDF("gain", "market", "partner", "is_smaller")
    )
    target = F.max_by(
        F.when(F.col("is_smaller"), F.col("partner")), F.struct("gain", "partner")
    )
    merges = (
        candidates.groupBy("market")
        .agg(target.alias("target"))
        .filter(F.isnotnull("target"))
    )
    joined = lookup(vendor_markets, merges, ["market"], "left")
    return joined.select("vendor", F.coalesce("target", "market").alias("market"))


def _describe_markets(
    tables: IntermediateTables,
    vendors: DataFrame,
    edges: DataFrame,
    vendor_markets: DataFrame,
) -> DataFrame:
    vendors = vendors.select("vendor", "vendor_name", "bids")
    vendors = tables.store(vendors.join(vendor_markets, "vendor", "left"))
    market_stats = (
        vendors.filter(F.col("market").isNotNull())
        .groupBy("market")
        .agg(
            F.min_by("vendor_name", F.struct(-F.col("bids"), "vendor_name")).alias(
                "market_name"
            ),
            F.count("*").alias("market_size"),
        )
    )
    market_edges = lookup(edges, vendor_markets, ["vendor"])
    shares = (
        lookup(
            market_edges,
            market_edges.groupBy("bid", "market").count(),
            ["bid", "market"],
        )
        .groupBy("vendor")
        .agg((F.sum(F.col("count") - 1) / F.sum("rivals")).alias("inside_share"))
    )
    return lookup(
        vendors.join(shares, "vendor", "left"), market_stats, ["market"], "left"
    ).select(
        "vendor_name",
        F.coalesce("market_name", "vendor_name").alias("market_name"),
        F.coalesce("market_size", F.lit(1)).alias("market_size"),
        "bids",
        "inside_share",
    )
