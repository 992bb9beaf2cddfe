"""Test vendor network analytics against brute-force references and synthetic graphs."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tenderlens.analytics.collusion import rings, rotation_pairs
from tenderlens.analytics.dominance import dominance
from tenderlens.analytics.names import one_slip_apart
from tenderlens.models.markets import markets
from tenderlens.plans import sql
from tests.support import to_sorted_tuples, table


def create_offer_records_df(spark, bids):
    rows = [
        {"bid_id": f"B{i}", "vendor_name": v} for i, bid in enumerate(bids) for v in bid
    ]
    return table(spark, "offer_records", rows)


def brute_force_dominance(offers, iterations):
    vendors = {vendor for _, vendor, _ in offers}
    weights = defaultdict(Counter)
    for bid, loser, is_winner in offers:
        for other_bid, winner, other_is_winner in offers:
            if bid == other_bid and other_is_winner and not is_winner:
                weights[loser][winner] += 1
    scores = dict.fromkeys(vendors, 1 / len(vendors))
    for _ in range(iterations):
        contributions = Counter()
        for vendor, score in scores.items():
            targets = weights.get(vendor) or Counter(vendors)
            for target, weight in targets.items():
                contributions[target] += score * weight / targets.total()
        scores = {
            vendor: 0.15 / len(vendors) + 0.85 * contributions[vendor]
            for vendor in vendors
        }
    in_degrees = Counter(winner for winners in weights.values() for winner in winners)
    return [(vendor, scores[vendor], in_degrees[vendor]) for vendor in vendors]


def test_dominance_is_uniform_without_winners(spark):
    scores_df = dominance(create_offer_records_df(spark, ["AB", [None]]), iterations=2)
    assert to_sorted_tuples(scores_df) == [("A", 0.5, 0), ("B", 0.5, 0)]


def test_matches_names_at_edit_distance_one(spark):
    rng = Random(2)
    alphabet = "AAÉक\N{GRINNING FACE}"
    names = {"".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(200)}
    long_names = ["A" * 3000, "A" * 3001]

    def generate_edits(name):
        splits = [(name[:i], name[i:]) for i in range(len(name) + 1)]
        insertions = {head + char + tail for head, tail in splits for char in alphabet}
        return insertions | {
            head + char + tail[1:] for head, tail in splits for char in [*alphabet, ""]
        }

    expected = [
        (name, other)
        for name in names
        for other in generate_edits(name) & names
        if name < other
    ]
    pairs_df = one_slip_apart(create_offer_records_df(spark, [names, long_names]))
    assert to_sorted_tuples(pairs_df, "name_a", "name_b") == sorted(
        [*expected, tuple(long_names)]
    )


def test_rings_group_transitively_linked_vendors(spark):
    bids = ["AB"] * 4 + ["BC"] * 4 + ["AC", "AZ"] + ["XY"] * 3 + ["X"] * 5
    expected = [("A", "A", 3, 1, 9), ("B", "A", 3, 2, 9), ("C", "A", 3, 1, 9)]
    assert to_sorted_tuples(rings(create_offer_records_df(spark, bids))) == expected


def test_market_detection_is_robust_to_hub_vendor(spark):
    rng = Random(1)
    bids = [
        [f"{market}{member}" for member in rng.sample(range(12), 4)]
        + ["Everywhere"] * (rng.random() < 0.3)
        for market in "ABCDE"
        for _ in range(40)
    ]
    assignments = markets(
        create_offer_records_df(spark, [*bids, ["Loner"], [None]])
    ).collect()
    members = defaultdict(set)
    for vendor in assignments:
        members[vendor.market_name].add(vendor.vendor_name)
    expected = [{f"{market}{member}" for member in range(12)} for market in "ABCDE"] + [
        {"LONER"}
    ]
    assert sorted(map(sorted, expected)) == sorted(
        sorted(market - {"EVERYWHERE"}) for market in members.values()
    )
    assert all(
        vendor.market_size == len(members[vendor.market_name]) for vendor in assignments
    )
