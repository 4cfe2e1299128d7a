"""Auction clearing price prediction."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, least, lit, log

from adtally.analytics.pricing import filter_priced_wins
from adtally.models.features import save_and_reload, build_training_set

INVENTORY_COLUMNS = ("publisher_domain", "placement_type", "device_type", "geo_country")

# Clamp training prices to these quantiles to limit the effect of outliers, such as a price sent in the wrong unit.
_OUTLIER_QUANTILES = (0.005, 0.995)
# Regularization strength: each coefficient is shrunk as if it had this many extra wins at the average price.
_PRIOR_WINS = 0.5
_DEFAULT_PRICE = 1.0


def predict_prices(facts: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on wins before ``cutoff_date`` and predict the clearing price of each win on or after it.

    Price is modelled as the product of one factor per inventory column, fitted by ridge regression on
    log price. Wins are pre-aggregated by feature combination, which gives the same fit from far fewer rows.
    """
    wins = filter_priced_wins(facts)
    training_wins = wins.filter(col("event_date") < cutoff_date).withColumn(
        "log_price", log("clearing_price_cpm")
    )
    scoring_wins = wins.filter(col("event_date") >= cutoff_date).select(
        "event_id", *INVENTORY_COLUMNS, "clearing_price_cpm"
    )
    bounds = training_wins.approxQuantile(
        "log_price", _OUTLIER_QUANTILES, relativeError=0.001
    )
    if not bounds:
        return scoring_wins.withColumn("predicted_cpm", lit(_DEFAULT_PRICE))

    clamped = least(greatest("log_price", lit(bounds[0])), lit(bounds[1]))
    aggregated_wins = training_wins.groupBy(*INVENTORY_COLUMNS).agg(
        avg(clamped).alias("label"), count("*").alias("wins")
    )
    examples, encoder, totals = build_training_set(
        aggregated_wins, INVENTORY_COLUMNS, wins=F.sum("wins")
    )
    reg_param = _PRIOR_WINS / totals["wins"]
    estimator = LinearRegression(
        weightCol="wins",
        regParam=reg_param,
        standardization=False,
        solver="l-bfgs",
        maxIter=60,
        tol=1e-5,
    )
    scored = save_and_reload(facts.sparkSession, estimator.fit(examples)).transform(
        encoder.transform(scoring_wins)
    )
    return scored.select(
        *scoring_wins.columns, exp("prediction").alias("predicted_cpm")
    )
