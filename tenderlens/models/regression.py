"""Regression on high-cardinality categorical factors, such as vendors and offices.

Each level is target-encoded as its *effect*: the deviation of its labels from the global mean,
shrunk towards zero for rare levels. The effects stay in a DataFrame and MLlib fits only a few
coefficients, so nothing that grows with the data has to fit on one machine.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlens.functions.text import item_names
from tenderlens.models.catalogue import learn_vocabulary, with_products
from tenderlens.scale.groups import find_hot_keys, lookup
from tenderlens.scale.parallel import run_concurrently
from tenderlens.sources.tables import read_output, write_table
from tenderlens.workspace import prepare_output_path, materialize

_FOLDS = 10


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for predicting ``label`` per ``row_id`` with an MLlib GLM ``family``.

    ``factors`` and ``numbers`` name the categorical and numeric feature columns. The ``item`` and
    ``product`` factors are derived from ``item_category``; a row with multiple levels uses their
    mean effect. ``smoothing`` is the pseudo-count of rows at the global mean added to each level.
    A row with n levels of a factor is less informative about each, so it is weighted by
    ``n ** -dilution``.
    """

    row_id: str
    factors: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    family: str = "binomial"
    smoothing: float = 5.0
    dilution: float = 0.0


@dataclass(frozen=True)
class EffectsRegression:
    """A generalised linear model fitted on target-encoded factors and numeric features."""

    design: ModelSpec
    vocabulary: DataFrame
    effects: DataFrame
    weights: GeneralizedLinearRegressionModel

    @classmethod
    def fit(cls, spec: ModelSpec, train_df: DataFrame) -> Self:
        """Fit on rows with ``bid_id``, ``item_category``, ``label`` and the columns in ``spec``.

        Coefficients are fitted on out-of-fold effects, with folds assigned by bid, to avoid target
        leakage. Otherwise a level with a single row would seem to predict that row perfectly.
        """
        vocabulary = learn_vocabulary(train_df)
        global_mean = train_df.agg(F.avg("label")).first()[0] or 0.0
        with_folds = train_df.withColumn(
            "fold", F.pmod(F.xxhash64("bid_id"), F.lit(_FOLDS))
        )
        levels = _levels(spec, with_folds, vocabulary, "fold", "label")

        level_window = Window.partitionBy("factor", "level")
        row_weight = F.col("share")
        fold_stats = materialize(
            levels.filter(F.col("level").isNotNull())
            .groupBy("factor", "level", "fold")
            .agg(
                F.sum(row_weight * (F.col("label") - global_mean)).alias("excess"),
                F.sum(row_weight).alias("rows"),
            )
            .withColumns(
                {
                    f"all_{name}": F.sum(name).over(level_window)
                    for name in ("excess", "rows")
                }
            )
        )
        residual_sum = F.col("all_excess")
        smoothed_count = F.col("all_rows") + spec.smoothing
        effects = fold_stats.groupBy("factor", "level").agg(
            F.max(residual_sum / smoothed_count).alias("effect")
        )
        out_of_fold_effect = (
            (residual_sum - F.col("excess")) / (smoothed_count - F.col("rows"))
        ).alias("effect")
        join_keys = ["factor", "level", "fold"]
        hot_keys = find_hot_keys(levels, join_keys)
        encoded = lookup(
            levels,
            fold_stats.select(*join_keys, out_of_fold_effect),
            join_keys,
            "left",
            hot_keys,
        )

        examples = _assemble_features(spec, encoded, "label").select(
            "features", "label", F.lit(1.0)
        )
        glm = GeneralizedLinearRegression(
            family=spec.family, regParam=1e-4, tol=1e-3, weightCol="weight"
        )
        glm_model = glm.fit(
            materialize(_create_prior_rows(train_df.sparkSession, spec).union(examples))
        )
        return cls(spec, vocabulary, effects, glm_model)

    @classmethod
    def load(cls, spark: SparkSession, spec: ModelSpec, model_dir: str) -> Self:
        """Load a model written by ``save``."""
        return cls(
            spec,
            read_output(spark, model_dir, "vocabulary"),
            read_output(spark, model_dir, "effects"),
            GeneralizedLinearRegressionModel.load(f"{model_dir}/weights"),
        )

    def save(self, model_dir: str) -> None:
        """Write the vocabulary table, the effects table and the fitted MLlib model."""
        spark = self.effects.sparkSession
        run_concurrently(
            spark,
            lambda: write_table(self.vocabulary, model_dir, "vocabulary"),
            lambda: write_table(self.effects, model_dir, "effects"),
            lambda: self.weights.save(prepare_output_path(spark, model_dir, "weights")),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Return each row's id and ``prediction``. Unseen and missing levels count as average."""
        levels = _levels(self.design, df, self.vocabulary)
        join_keys = ["factor", "level"]
        encoded = lookup(
            levels, self.effects, join_keys, "left", find_hot_keys(levels, join_keys)
        )
        predictions = self.weights.transform(_assemble_features(self.design, encoded))
        return predictions.select(self.design.row_id, "prediction")


def _levels(
    spec: ModelSpec, df: DataFrame, vocabulary: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Explode each row by ``factor`` index and ``level``, so a single join encodes all factors.

    ``share`` is the row's weight in the level's effect.
    """
    multi_valued = {"item": item_names("item_category"), "product": F.col("products")}
    levels = F.array(*[multi_valued.get(name, F.array(name)) for name in spec.factors])
    columns = (spec.row_id, *spec.numbers, *passthrough_cols)
    with_levels = materialize(
        with_products(df, vocabulary).select(*columns, levels.alias("levels"))
    )
    by_factor = with_levels.select(
        *columns, F.posexplode("levels").alias("factor", "levels")
    )
    row_weight = F.pow(F.greatest(F.size("levels"), F.lit(1)), -spec.dilution).alias(
        "share"
    )
    return by_factor.select(
        *columns, "factor", row_weight, F.explode_outer("levels").alias("level")
    )


def _assemble_features(
    spec: ModelSpec, encoded: DataFrame, *passthrough_cols: str
) -> DataFrame:
    effects = [
        F.avg(F.when(F.col("factor") == factor_idx, F.col("effect")))
        for factor_idx in range(len(spec.factors))
    ]
    values = [F.coalesce(value, F.lit(0.0)) for value in (*effects, *spec.numbers)]
    return encoded.groupBy(spec.row_id, *spec.numbers, *passthrough_cols).agg(
        array_to_vector(F.array(*values)).alias("features")
    )


def _create_prior_rows(spark: SparkSession, spec: ModelSpec) -> DataFrame:
    """Create two near-zero-weight examples that keep the fit defined on empty or constant data."""
    zeros = F.array_repeat(F.lit(0.0), len(spec.factors) + len(spec.numbers))
    return spark.range(2, numPartitions=1).select(
        array_to_vector(zeros).alias("features"),
        F.col("id").cast("double").alias("label"),
        F.lit(0.001).alias("weight"),
    )
