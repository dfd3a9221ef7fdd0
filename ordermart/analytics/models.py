"""Models for customer segmentation, repeat purchase prediction and regional revenue forecasting."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.analytics.trends import REPORTING_END, REPORTING_START
from ordermart.functions import money
from ordermart.functions.dates import month_number, month_number_label
from ordermart.plans.mart import Mart
from ordermart.schemas import FCT_ORDERS, REGIONAL_AOV
from ordermart.sources.storage import snapshot_with_counts, snapshot

LAST_QUARTER_START = date(2025, 10, 1)
KMEANS_RESTARTS = 5


def assign_segments(customers: DataFrame, feature_cols: list[str], k: int) -> DataFrame:
    """Add a k-means `segment` column, fitted on log-transformed, standardized `feature_cols`."""
    stats_exprs = [
        f"array(avg(log1p({name})), stddev_pop(log1p({name})))" for name in feature_cols
    ]
    n_customers, *feature_stats = customers.selectExpr("count(*)", *stats_exprs).first()
    if not n_customers:
        return customers.withColumn("segment", F.lit(0))
    scaled_exprs = [
        f"(log1p({name}) - {mean!r}D) / {stddev!r}D" if stddev > 1e-12 else "0D"
        for name, (mean, stddev) in zip(feature_cols, feature_stats)
    ]
    features = customers.withColumn(
        "point", array_to_vector(F.array(*map(F.expr, scaled_exprs)))
    )

    kmeans = KMeans(
        k=k, featuresCol="point", predictionCol="segment", maxIter=100, tol=0.01
    )
    # With many duplicate vectors, initialization may need more steps to find k distinct centers.
    for attempt in range(KMEANS_RESTARTS):
        model = kmeans.setParams(seed=attempt, initSteps=2 + k * attempt).fit(features)
        if (
            all(model.summary.clusterSizes)
            or features.select(*feature_cols).distinct().count() < k
        ):
            break
    return model.transform(features).drop("point")


def customer_segments(
    spark: SparkSession,
    location: str,
    start: date = REPORTING_START,
    end: date = REPORTING_END,
    k: int = 5,
) -> DataFrame:
    """Segment the period's customers by recency, frequency and monetary value (RFM)."""
    customers = (
        Mart.at(spark, location)[FCT_ORDERS]
        .filter(
            f"customer_id IS NOT NULL AND order_date BETWEEN DATE '{start}' AND DATE '{end}'"
        )
        .groupBy("customer_id")
        .agg(
            F.expr(
                f"datediff(DATE '{end + timedelta(days=1)}', max(order_date)) AS recency_days"
            ),
            F.expr("count(*) AS n_rows"),
            money.exact_total("amount").alias("total_amount"),
        )
    )
    return assign_segments(
        snapshot(customers), ["recency_days", "n_rows", "total_amount"], k
    )


def _customer_features_sql(cutoff: str) -> str:
    """Return SQL for a customer's feature array, using only orders before the `cutoff` date."""
    prior_order_date = f"IF(order_date < {cutoff}, order_date, NULL)"
    feature_exprs = [
        f"datediff({cutoff}, max({prior_order_date}))",
        f"datediff({cutoff}, min({prior_order_date}))",
        f"count({prior_order_date})",
        *(
            f"count_if({prior_order_date} >= date_sub({cutoff}, {days}))"
            for days in (91, 182, 365)
        ),
    ]
    return f"array({', '.join(f'log1p({expr})' for expr in feature_exprs)})"


def predict_repeat_purchases(orders: DataFrame, quarter_start: date) -> DataFrame:
    """Return each existing customer's probability of ordering in the quarter, and the outcome.

    A logistic regression is trained on labels from the previous quarter and features from before
    it, then scores features as of `quarter_start`. Later orders never leak into features or labels.
    """
    start = f"DATE '{quarter_start}'"
    training_cutoff = f"add_months({start}, -3)"
    end = f"add_months({start}, 3)"
    customers = (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.expr(f"count_if(order_date < {start}) AS prior_rows"),
            F.expr(f"{_customer_features_sql(start)} AS habits"),
            F.expr(
                f"any(order_date >= {start} AND order_date < {end}) AS bought_again"
            ),
            F.expr(f"any(order_date < {training_cutoff}) AS trains"),
            F.expr(f"{_customer_features_sql(training_cutoff)} AS earlier_habits"),
            F.expr(
                f"double(any(order_date >= {training_cutoff} AND order_date < {start})) AS label"
            ),
        )
        .filter("prior_rows > 0")
    )
    customers, counts = snapshot_with_counts(
        customers, seen="trains", bought="trains AND label = 1"
    )

    if 0 < counts["bought"] < counts["seen"]:
        features = array_to_vector("earlier_habits")
        training_data = customers.filter("trains").withColumn("features", features)
        model = LogisticRegression(regParam=0.01).fit(training_data)
        # Round the coefficients because their last digits depend on task aggregation order.
        terms = [
            f"{weight:.5f}D * habits[{i}]"
            for i, weight in enumerate(model.coefficients)
        ]
        probability_sql = (
            f"1 / (1 + exp(-({model.intercept:.5f}D + {' + '.join(terms)})))"
        )
    else:
        probability_sql = f"{(counts['bought'] + 1) / (counts['seen'] + 2)}D"
    probability = f"{probability_sql} AS probability"
    return customers.selectExpr(
        "customer_id", "prior_rows", probability, "bought_again"
    )


def repeat_purchase_model(
    spark: SparkSession, location: str, quarter_start: date = LAST_QUARTER_START
) -> DataFrame:
    """Run `predict_repeat_purchases` on the full order fact table."""
    return predict_repeat_purchases(Mart.at(spark, location)[FCT_ORDERS], quarter_start)


def regional_revenue_forecast(
    spark: SparkSession,
    location: str,
    start: date = REPORTING_START,
    training_months: int = 21,
    horizon: int = 3,
) -> DataFrame:
    """Forecast `horizon` months of revenue per country by linear regression, alongside actuals.

    Months without orders count as 0 and add nothing to the sums, so no gap filling is needed.
    """
    if training_months < 2:
        raise ValueError("A line needs at least two months")
    first_month = start.year * 12 + start.month - 1
    x_mean = (training_months - 1) / 2
    x_sum_of_squares = sum((x - x_mean) ** 2 for x in range(training_months))
    training_filter = f"FILTER (WHERE x BETWEEN 0 AND {training_months - 1})"
    horizon_actuals_sql = ", ".join(
        f"struct({x} AS x, max(IF(x = {x}, total_order_amount, 0)) AS actual_amount)"
        for x in range(training_months, training_months + horizon)
    )
    return (
        Mart.at(spark, location)[REGIONAL_AOV]
        .filter("country IS NOT NULL")
        .withColumn("x", month_number("order_month") - first_month)
        .groupBy("country")
        .agg(
            F.expr(
                f"sum(total_order_amount) {training_filter} / {training_months} AS mean"
            ),
            F.expr(
                f"""sum((x - {x_mean}D) * total_order_amount) {training_filter} / {x_sum_of_squares}D
                       AS monthly_slope"""
            ),
            F.expr(f"array({horizon_actuals_sql}) AS coming"),
        )
        .filter("mean IS NOT NULL")
        .selectExpr("*", "inline(coming)")
        .select(
            "country",
            month_number_label(f"x + {first_month}").alias("order_month"),
            F.expr(f"mean + monthly_slope * (x - {x_mean}D) AS forecast_amount"),
            "monthly_slope",
            "actual_amount",
        )
    )
