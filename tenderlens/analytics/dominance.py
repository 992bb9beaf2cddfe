"""PageRank on the loser-to-winner graph, so beating strong rivals outweighs uncontested wins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tenderlens.operators.bids import aggregate_bid_vendors
from tenderlens.scale.groups import lookup
from tenderlens.workspace import IntermediateTables

# A bid with more joint winners than this (a mass tie) is never expanded into loser-winner pairs.
MASS_TIE_THRESHOLD = 16


@dataclass(frozen=True)
class _DefeatGraph:
    """Weighted loser-to-winner graph. ``share`` is an edge's fraction of the loser's score.

    ``direct`` holds ``loser`` to ``winner`` edges. Mass ties are routed through a bid node instead,
    via ``into_ties`` and ``out_of_ties``, so their cost scales with rows rather than pairs.

    Vendors with no wins all have the same score, so their direct edges are pre-aggregated per
    winner in ``from_winless``. Only the rest, ``from_winners``, are joined in every iteration.
    """

    direct: DataFrame
    from_winners: DataFrame
    from_winless: DataFrame
    into_ties: DataFrame
    out_of_ties: DataFrame
    has_ties: bool

    def pass_on(self, received: DataFrame, score: Column) -> DataFrame:
        """Sum each winner's next contributions, evaluating ``score`` on the last ``received``."""
        losers = received.withColumnRenamed("winner", "loser")

        def compute_contributions(edges: DataFrame, target_col: str) -> DataFrame:
            scored_edges = lookup(edges, losers, ["loser"], "left")
            return scored_edges.select(
                target_col, (F.col("share") * score).alias("flow")
            )

        winless_edges = self.from_winless.withColumn("received", F.lit(0.0))
        contributions = compute_contributions(self.from_winners, "winner")
        contributions = contributions.union(
            winless_edges.select("winner", F.col("share") * score)
        )
        if self.has_ties:
            tie_totals = (
                compute_contributions(self.into_ties, "bid_id")
                .groupBy("bid_id")
                .agg(F.sum("flow").alias("flow"))
            )
            contributions = contributions.union(
                lookup(self.out_of_ties, tie_totals, ["bid_id"]).select(
                    "winner", "flow"
                )
            )
        return contributions.groupBy("winner").agg(F.sum("flow").alias("received"))

    def rivals_beaten(self) -> DataFrame:
        """Count the distinct vendors that each winner has beaten.

        Winners of the same set of mass ties form a cohort, keyed by a 128-bit digest of those
        bids, so the losers are enumerated only once per cohort.
        """
        digest = F.struct(
            *[F.bit_xor(F.xxhash64(F.lit(seed), "bid_id")) for seed in (1, 2)]
        )
        cohorts = self.out_of_ties.groupBy("winner").agg(digest.alias("cohort"))
        representatives = cohorts.groupBy("cohort").agg(F.min("winner").alias("winner"))
        cohort_bids = lookup(self.out_of_ties, representatives, ["winner"])
        cohort_losers = (
            lookup(self.into_ties, cohort_bids, ["bid_id"])
            .select("cohort", "loser")
            .distinct()
        )
        tie_loser_counts = lookup(
            cohorts, cohort_losers.groupBy("cohort").count(), ["cohort"]
        ).drop("cohort")
        direct_edges = lookup(self.direct, cohorts, ["winner"], "left")
        direct_only_edges = lookup(
            direct_edges, cohort_losers, ["cohort", "loser"], "left_anti"
        )
        loser_counts = tie_loser_counts.union(
            direct_only_edges.select("winner", F.lit(1))
        )
        return loser_counts.groupBy("winner").agg(F.sum("count").alias("rivals_beaten"))


def dominance(
    records: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    mass_tie_above: int = MASS_TIE_THRESHOLD,
) -> DataFrame:
    """Compute each vendor's PageRank ``score`` and ``rivals_beaten`` count. Scores sum to 1.

    A vendor distributes its score to the first-ranked vendors of the bids it lost, once per bid.
    A vendor that never lost (a dangling node) distributes its score evenly across all vendors.
    """
    with IntermediateTables(records.sparkSession) as tables:
        bid_vendors = tables.store(
            aggregate_bid_vendors(records).select("bid_id", "vendor_name", "is_first")
        )
        # Use numeric surrogate keys to avoid shuffling vendor names in every iteration.
        vendor_ids = bid_vendors.select("vendor_name").distinct()
        vendor_ids = tables.store(
            vendor_ids.withColumn("vendor", F.monotonically_increasing_id())
        )
        bid_vendors = tables.store(
            lookup(bid_vendors, vendor_ids, ["vendor_name"]).drop("vendor_name")
        )
        graph = _build_defeat_graph(tables, bid_vendors, mass_tie_above)
        vendors = vendor_ids.select(F.col("vendor").alias("winner"))
        scores = _compute_dominance_scores(tables, vendors, graph, iterations, damping)
        return tables.keep(vendor_ids.join(scores, "vendor").drop("vendor"))


def _compute_dominance_scores(
    tables: IntermediateTables,
    vendors: DataFrame,
    graph: _DefeatGraph,
    iterations: int,
    damping: float,
) -> DataFrame:
    vendor_count = max(vendors.count(), 1)

    # Score mass not propagated along an edge (initially all of it) is split evenly across vendors.
    def build_score(propagated_mass: float) -> Column:
        return (1 - damping * propagated_mass) / vendor_count + damping * F.zeroifnull(
            "received"
        )

    received, propagated_mass = vendors.limit(0).withColumn("received", F.lit(0.0)), 0.0
    for _ in range(iterations):
        observation = Observation()
        contributions = graph.pass_on(received, build_score(propagated_mass))
        received = tables.store(
            contributions.observe(observation, F.sum("received").alias("passed_on"))
        )
        propagated_mass = observation.get["passed_on"] or 0.0

    return (
        vendors.join(received, "winner", "left")
        .join(graph.rivals_beaten(), "winner", "left")
        .select(
            F.col("winner").alias("vendor"),
            build_score(propagated_mass).alias("score"),
            F.zeroifnull("rivals_beaten").alias("rivals_beaten"),
        )
    )


def _build_defeat_graph(
    tables: IntermediateTables, bid_vendors: DataFrame, mass_tie_above: int
) -> _DefeatGraph:
    wins = bid_vendors.filter("is_first").select(
        "bid_id", F.col("vendor").alias("winner")
    )
    losses = bid_vendors.filter("not is_first").select(
        "bid_id", F.col("vendor").alias("loser")
    )
    winner_counts = wins.groupBy("bid_id").agg(F.count("*").alias("winners"))
    losses = lookup(losses, winner_counts, ["bid_id"])
    shares = losses.groupBy("loser").agg((1 / F.sum("winners")).alias("share"))
    losses = lookup(losses, shares, ["loser"])

    is_mass_tie = F.col("winners") > mass_tie_above
    has_ties = not winner_counts.filter(is_mass_tie).isEmpty()

    def materialize_tie_edges(edges: DataFrame) -> DataFrame:
        return tables.store(edges.filter(is_mass_tie)) if has_ties else edges.limit(0)

    grouped_pairs = lookup(losses.filter(~is_mass_tie), wins, ["bid_id"]).groupBy(
        "loser", "winner"
    )
    vendors_with_wins = wins.select(
        F.col("winner").alias("loser"), F.lit(True).alias("has_won")
    ).distinct()
    edges = grouped_pairs.agg(F.sum("share").alias("share"))
    direct_edges = tables.store(lookup(edges, vendors_with_wins, ["loser"], "left"))
    grouped_winless_edges = direct_edges.filter(F.isnull("has_won")).groupBy("winner")
    return _DefeatGraph(
        direct=direct_edges.drop("has_won"),
        from_winners=direct_edges.filter("has_won").drop("has_won"),
        from_winless=tables.store(
            grouped_winless_edges.agg(F.sum("share").alias("share"))
        ),
        into_ties=materialize_tie_edges(losses).drop("winners"),
        out_of_ties=materialize_tie_edges(lookup(wins, winner_counts, ["bid_id"])).drop(
            "winners"
        ),
        has_ties=has_ties,
    )
