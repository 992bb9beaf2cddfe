"""Test the models against holdout data, simple baselines and synthetic data with known patterns."""

import json
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tenderlens.functions.dates import portal_time
from tenderlens.models.catalogue import category_families
from tenderlens.models.outliers import score_bid_outliers
from tenderlens.models.predictions import rejection_risk
from tenderlens.models.segments import segment_vendors
from tenderlens.plans import models, sql
from tenderlens.scale.parallel import run_concurrently
from tenderlens.sources.tables import read_output
from tests.support import to_sorted_tuples, run_sql, table

PREDICTORS = ("predict_rejection", "predict_competition", "predict_winning_price")
JOBS = (*PREDICTORS, "recommend_vendors", "vendor_segments", "unusual_bid_scores")


def run_jobs(spark, data_dir, job_names):
    actions = [
        lambda job=job: getattr(models, job)(spark, data_dir).toPandas()
        for job in job_names
    ]
    return dict(zip(job_names, run_concurrently(spark, *actions)))


def load_relation(name, data_dir):
    columns, rows = run_sql(
        sql.with_relations(f"-- uses: {name}\nFROM {name}"), data_dir
    )
    return pd.DataFrame(rows, columns=columns)


def split(df):
    cutoff = pd.Timestamp(models.CUTOFF)
    return df[df.award_date < cutoff], df[df.award_date >= cutoff]


def join_scores(holdout, scores, key):
    assert sorted(holdout[key]) == sorted(scores[key])
    return holdout.merge(scores, on=key, suffixes=("", "_returned"))


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


@pytest.fixture(scope="module")
def scored(spark, sample_dir):
    return run_jobs(spark, sample_dir, (*PREDICTORS, "recommend_vendors"))


def test_rejection_model_beats_vendor_rate_baseline(scored, sample_dir):
    offers = load_relation("offers", sample_dir)
    is_decided = offers.rejected | (
        offers.status_flag.str.strip().str.lower() == "qualified"
    )
    training, holdout = split(offers[is_decided])
    holdout = join_scores(holdout, scored["predict_rejection"], "record_id")
    vendor_rates = training.groupby("vendor_name").rejected.mean()
    baseline = holdout.vendor_name.map(vendor_rates).fillna(training.rejected.mean())
    assert (
        holdout.rejected.equals(holdout.rejected_returned)
        and holdout.risk.between(0, 1).all()
    )
    assert roc_auc(holdout.rejected, holdout.risk) > roc_auc(holdout.rejected, baseline)


def test_competition_model_beats_category_rate_baseline(scored, sample_dir):
    training, holdout = split(
        load_relation("bids", sample_dir).eval("busy = offers > 3")
    )
    holdout = join_scores(holdout, scored["predict_competition"], "bid_id")
    category_rates = training.groupby("item_category").busy.mean()
    baseline = holdout.item_category.map(category_rates).fillna(training.busy.mean())
    assert (
        holdout.busy.equals(holdout.above_3_bidders)
        and holdout.chance.between(0, 1).all()
    )
    assert roc_auc(holdout.busy, holdout.chance) > roc_auc(holdout.busy, baseline)


def test_price_model_beats_category_median_baseline(scored, sample_dir):
    purchases = load_relation("bids", sample_dir).eval("unit_price = paid / units")
    training, holdout = split(purchases.dropna(subset="unit_price"))
    holdout = join_scores(holdout, scored["predict_winning_price"], "bid_id")
    medians = training.groupby("item_category").unit_price.median()
    baseline = holdout.units * holdout.item_category.map(medians).fillna(
        training.unit_price.median()
    )

    def mean_abs_log_error(predicted):
        return np.log(predicted / holdout.paid).abs().mean(skipna=False)

    assert mean_abs_log_error(holdout.predicted_price) < 0.7 * mean_abs_log_error(
        baseline
    )


def test_recommendations_beat_popularity_baseline(scored, sample_dir):
    training, holdout = split(load_relation("bids", sample_dir))
    entries = load_relation("entries", sample_dir)
    recommended = scored["recommend_vendors"]
    popularity = entries[
        entries.bid_id.isin(training.bid_id)
    ].vendor_name.value_counts()
    baseline_hits = entries.bid_id.isin(holdout.bid_id) & entries.vendor_name.isin(
        popularity.index[:10]
    )
    ranks = (
        recommended.drop_duplicates(["bid_id", "vendor_name"])
        .groupby("bid_id")
        .place.agg(set)
    )
    assert ranks.to_dict() == dict.fromkeys(holdout.bid_id, set(range(1, 11)))
    assert recommended.vendor_name.isin(popularity.index).all()
    assert len(recommended.merge(entries)) > 2 * baseline_hits.sum()


def test_empty_input_returns_no_rows(spark, empty_dir):
    results = run_jobs(
        spark, empty_dir, (*JOBS, "market_communities", "category_families")
    )
    assert all(result.empty for result in results.values())


def test_segments_are_compact(spark, sample_dir, tmp_path):
    vendors = models.vendor_segments(spark, sample_dir, str(tmp_path)).toPandas()
    features = vendors[["win_rate", "rejection_rate"]].assign(
        activity=np.log(vendors.bids)
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(vendors.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.activity.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == vendors.segment).mean() > 0.99
    assert distances.min(axis=1).sum() < 0.4 * (features.to_numpy() ** 2).sum()
    profiles = read_output(spark, tmp_path, "segment_profiles")
    assert (
        dict(to_sorted_tuples(profiles, "segment", "vendors"))
        == vendors.segment.value_counts().to_dict()
    )


def test_handles_fewer_profiles_than_segments(spark):
    records = [
        {"bid_id": bid_id, "vendor_name": name}
        for bid_id, name in ("1A", "1B", "1C", "2C")
    ]
    segmented = segment_vendors(table(spark, "offer_records", records))
    assert to_sorted_tuples(segmented, "vendor_name", "segment") == [
        ("A", 0),
        ("B", 0),
        ("C", 1),
    ]


def test_injected_outliers_score_highest(spark):
    rng = Random(1)

    def bid(bid_id, level=1000, spread=0.3, winner=0):
        base_price = level * rng.uniform(0.8, 1.25)
        quotes = [
            base_price * (1 + spread * (idx + rng.random()) / 4) for idx in range(4)
        ]
        bid_fields = {"bid_id": bid_id, "item_category": "Ink Pad", "quantity": "1"}
        bid_fields["winner_price"] = str(quotes[winner])
        return [
            bid_fields
            | {
                "vendor_name": f"V{rank}",
                "vendor_rank": f"L{rank}",
                "vendor_price": str(quote),
            }
            for rank, quote in enumerate(quotes, 1)
        ]

    records = [record for idx in range(200) for record in bid(f"B{idx}")]
    records += (
        bid("dear", level=50_000)
        + bid("agreed", spread=0.001)
        + bid("favoured", winner=3)
    )
    scores = score_bid_outliers(table(spark, "offer_records", records))
    assert to_sorted_tuples(
        scores.orderBy(F.desc("score")).limit(3), "bid_id", "main_trait"
    ) == [
        ("agreed", "quote_spread"),
        ("dear", "unit_price"),
        ("favoured", "winner_premium"),
    ]


def test_variants_and_truncated_lists_map_to_product_family(spark):
    truncated_list = ("Heavy Duty Box File," + "Ink Pad," * 9 + "Heavy Duty Ink Pad")[
        :99
    ]
    expected = {
        "Ink Pad": ("INK PAD", "INK PAD"),
        "INK  PAD ": ("INK PAD", "INK PAD"),
        'Made to order - Ink Pad 9" for the yard': ("INK PAD", "INK PAD"),
        "Box File": ("INK PAD", "BOX FILE"),
        truncated_list: ("INK PAD", "INK PAD"),
        "Kerb Stone": ("KERB STONE", "KERB STONE"),
        "Heavy Duty Kerb Stone": ("KERB STONE", "KERB STONE"),
    }
    frequent = ["Ink Pad"] * 5 + ["Box File", "Kerb Stone", "", None] * 3
    records, listings = (
        table(
            spark,
            name,
            [{"bid_id": f"{name}{idx}", "item_category": text} for idx, text in rows],
        )
        for name, rows in [
            ("offer_records", enumerate(frequent)),
            ("listings", enumerate(expected)),
        ]
    )
    actual = to_sorted_tuples(category_families(records, listings))
    assert {text: (family, product) for text, family, product, _ in actual} == expected


def test_families_keep_distinct_products_separate_and_use_all_list_items(spark):
    nine_word_name = "Self Propelled Twin Drum Vibratory Road Roller Spare Kit"
    padding = "X" * 70
    expected = {
        "Paper Shredder": "PAPER SHREDDER",
        "Cement": "CEMENT",
        f"Spare {nine_word_name} for the depot": nine_word_name.upper(),
        f"{padding} Extra Fine Granite Kerb Sto": "KERB STONE",
        "Sand Bag,Ink Pad,Kerb Stone": "KERB STONE",
        "Ink Pad,Kerb Stone,Sand Bag": "KERB STONE",
        f"{padding} Unique Whole Last Item Here": f"{padding} UNIQUE WHOLE LAST ITEM HERE",
    }
    frequent = [
        "Paper",
        "Laptop",
        "Cement",
        "Ink Pad",
        "Kerb Stone",
        nine_word_name,
    ] * 25
    texts = [
        *expected,
        *frequent,
        *["Paper Shredder"] * 4,
        "Laptop,Cement",
        *["Ink Pad"] * 9,
    ]
    rows = [
        {"bid_id": str(idx), "item_category": text} for idx, text in enumerate(texts)
    ]
    families = category_families(
        table(spark, "offer_records", rows), table(spark, "listings", [])
    )
    actual = {
        text: (family, product)
        for text, family, product, _ in to_sorted_tuples(families)
    }
    assert [actual[text] for text in expected] == [
        (name, name) for name in expected.values()
    ]
