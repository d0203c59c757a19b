"""Predict a listing's price from its neighbourhood, type and size.

Log price is modelled as a ridge regression on type and size plus a neighbourhood premium.
Neighbourhood cardinality grows with the data, so premiums are a lookup table, not coefficients.
"""

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, exp, expr, greatest, least, lit, log

from stayledger.operators.joins import skew_join
from stayledger.sources.scratch import materialize

# One listing in this many, chosen by id, is held out for testing.
HOLDOUT_FOLDS = 5

_CATEGORICAL_FEATURES = ("room_type", "property_type")
_SIZE_FEATURES = ("accommodates", "bedrooms", "bathrooms", "beds")

# Pseudo-count of zero-premium listings per neighbourhood, which shrinks premiums towards zero.
_PREMIUM_SMOOTHING = 3

_LOG_PRICE_RANGE = math.log(0.01), math.log(1e8)


def _with_baseline_price(listings: DataFrame, is_training: Column) -> DataFrame:
    """Add `baseline`, the log price predicted from type and size. Unseen categories contribute 0."""
    size_features = {
        f"log_{name}": expr(f"log1p(greatest({name}, 0))") for name in _SIZE_FEATURES
    }
    size_features |= {
        f"no_{name}": expr(f"double({name} IS NULL)") for name in _SIZE_FEATURES
    }
    features = listings.fillna("", list(_CATEGORICAL_FEATURES)).withColumns(
        size_features
    )
    # StringIndexer rejects empty names, so prefix every category.
    features = features.withColumns(
        {name: concat(lit("="), name) for name in _CATEGORICAL_FEATURES}
    )
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_FEATURES]
        for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=_CATEGORICAL_FEATURES, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *size_features], outputCol="features"
        ),
        LinearRegression(labelCol="log_price", predictionCol="baseline", regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(features.filter(is_training)).transform(features)


def _compute_neighbourhood_premiums(training: DataFrame) -> DataFrame:
    premium = expr(f"sum(log_price - baseline) / (count(*) + {_PREMIUM_SMOOTHING})")
    return training.groupBy("neighbourhood").agg(premium.alias("premium"))


def predict_prices(listings: DataFrame) -> DataFrame:
    """Predict each priced listing's `expected_price`, fitting on rows with `data_role` `train`."""
    output_cols = ["listing_id", "data_role", "price_per_night"]
    priced = materialize(
        listings.filter("listing_id IS NOT NULL AND price_per_night > 0")
        .withColumn(
            "data_role", expr(f"IF(listing_id % {HOLDOUT_FOLDS} = 0, 'test', 'train')")
        )
        .withColumn("log_price", log("price_per_night"))
        .select(
            *output_cols,
            "log_price",
            "neighbourhood",
            *_CATEGORICAL_FEATURES,
            *_SIZE_FEATURES,
        )
    )
    is_training = col("data_role") == "train"
    if priced.filter(is_training).isEmpty():
        return priced.select(
            *output_cols, lit(None).cast("double").alias("expected_price")
        )

    with_baseline = _with_baseline_price(priced, is_training)
    with_premium = skew_join(
        with_baseline,
        _compute_neighbourhood_premiums(with_baseline.filter(is_training)),
        ["neighbourhood"],
        "left",
        "listing_id",
    )
    lower_bound, upper_bound = map(lit, _LOG_PRICE_RANGE)
    log_price = least(
        greatest(expr("baseline + coalesce(premium, 0)"), lower_bound), upper_bound
    )
    return with_premium.select(*output_cols, exp(log_price).alias("expected_price"))
