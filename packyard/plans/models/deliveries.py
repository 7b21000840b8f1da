"""Predict the first arrival of a purchase line from features known at order time.

The strongest signal is the supplier's delivery history. There are too many suppliers to one-hot
encode, so the supplier is target-encoded as a single feature with an aggregate and a join. This
keeps the model size independent of the number of suppliers.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, month

from packyard.functions.dates import timestamp_ntz_literal
from packyard.operators.joins import null_safe_join, lookup
from packyard.plans.mart.lines import get_goods_rows, get_purchase_lines, with_arrivals
from packyard.sources.extracts import Extracts
from packyard.sources.folders import materialize

# Target encoding smoothing: each supplier gets this many pseudo-observations at the global mean.
PRIOR_LINES = 2
NUM_FOLDS = 5

# Delays more than this many standard deviations from the mean are mostly standing orders and
# mistyped dates. By default, training labels are clipped to this range.
CLIP_DEVIATIONS = 4

# Round predictions so that reruns match regardless of floating-point summation order.
PREDICTION_DECIMALS = 4

CATEGORICAL_FEATURES = ("due_month", "species_id", "grade_id", "treatment_id")
NUMERIC_FEATURES = {
    "order_size": "ln(1 + greatest(ordered_packs, 0L))",
    "price_level": "ln(1 + greatest(price_m3, 0))",
    "lead_time": "ln(1 + greatest(datediff(order_due_date, contract_sent_date), 0))",
}
NUM_HASH_FEATURES = 256


def compute_line_delays(src: Extracts) -> DataFrame:
    """Return purchase lines that have a due date, with their supplier and first-arrival `delay`."""
    contracts = src["trade_contract"].selectExpr(
        "id AS listed_contract_id",
        "account_id_supplier supplier_id",
        "sentdate contract_sent_date",
    )
    lines = with_arrivals(
        get_purchase_lines(src).filter("order_due_date IS NOT NULL"), src
    )
    return lookup(
        lines, contracts, "listed_contract_id", "order_line_id"
    ).withColumnRenamed("days_first_arrival_vs_due", "delay")


def build_order_features(src: Extracts, train_before: datetime) -> DataFrame:
    """Build model features per line, flagging lines due before `train_before` as `is_past`."""
    lines = lookup(
        compute_line_delays(src),
        get_goods_rows(src),
        "contract_goods_id",
        "order_line_id",
    )
    features = lines.withColumns(
        {
            "is_past": col("order_due_date") < timestamp_ntz_literal(train_before),
            "due_month": month("order_due_date"),
        }
    ).selectExpr(
        *("order_line_id", "supplier_id", "delay", "is_past", *CATEGORICAL_FEATURES),
        *(f"{expr} AS {name}" for name, expr in NUMERIC_FEATURES.items()),
    )
    return materialize(features, "order-history")


def predict_late_risk(features: DataFrame) -> DataFrame:
    """Return `was_late` and the predicted `late_probability` for lines not flagged `is_past`."""

    def fit_and_score(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
        logistic_regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, tol=1e-3, predictionCol="score"
        )
        return logistic_regression.fit(train_df).transform(scoring_df)

    return _predict(
        features, F.expr("double(delay > 0)"), fit_and_score, default=0.5
    ).selectExpr("order_line_id", "delay > 0 AS was_late", "score AS late_probability")


def predict_delay(
    features: DataFrame, clip_deviations: float = CLIP_DEVIATIONS
) -> DataFrame:
    """Return `actual_delay_days` and `predicted_delay_days` for lines not flagged `is_past`.

    Outliers stay in the training set, with their delay clipped to `clip_deviations` standard
    deviations from the mean.
    """

    def fit_and_score(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
        regression = LinearRegression(
            regParam=0.05, solver="normal", predictionCol="score"
        )
        return regression.fit(train_df).transform(scoring_df)

    margin = f"{clip_deviations} * stddev_pop(delay)"
    bounds = f"floor(avg(delay) - {margin})", f"ceil(avg(delay) + {margin})"
    low, high = features.filter("is_past").selectExpr(*bounds).first()
    clipped_delay = greatest(least("delay", lit(high)), lit(low)).cast("double")
    return _predict(features, clipped_delay, fit_and_score, default=0.0).selectExpr(
        "order_line_id",
        "bigint(delay) AS actual_delay_days",
        "score AS predicted_delay_days",
    )


def _predict(
    features: DataFrame,
    label: Column,
    fit_and_score: Callable[[DataFrame, DataFrame], DataFrame],
    default: float,
) -> DataFrame:
    """Train on the `is_past` lines and return the remaining lines with a `score`.

    If the label is constant, that value is the score. With no training data, `default` is used.
    """
    train_df = features.filter("is_past AND delay IS NOT NULL").withColumn(
        "label", label
    )
    scoring_df = features.filter("NOT is_past")
    global_mean, has_variance = train_df.selectExpr(
        "avg(label)", "min(label) < max(label)"
    ).first()
    if not has_variance:
        return scoring_df.withColumn(
            "score", lit(default if global_mean is None else global_mean)
        )

    train_df = train_df.withColumn(
        "fold", F.expr(f"pmod(hash(order_line_id), {NUM_FOLDS})")
    )
    supplier_encodings = _target_encode_suppliers(train_df, global_mean)
    hasher = FeatureHasher(
        inputCols=["supplier_record", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES],
        categoricalCols=list(CATEGORICAL_FEATURES),
        numFeatures=NUM_HASH_FEATURES,
        outputCol="features",
    )

    def add_feature_vector(lines: DataFrame) -> DataFrame:
        encoded = null_safe_join(
            lines, supplier_encodings, ["supplier_id", "fold"], "left"
        )
        return hasher.transform(encoded.fillna({"supplier_record": global_mean}))

    predictions = fit_and_score(
        materialize(
            add_feature_vector(train_df).select("label", "features"), "training"
        ),
        add_feature_vector(scoring_df.withColumn("fold", lit(NUM_FOLDS))),
    )
    return predictions.withColumn("score", F.round("score", PREDICTION_DECIMALS))


def _target_encode_suppliers(train_df: DataFrame, global_mean: float) -> DataFrame:
    """Compute each supplier's out-of-fold mean label, smoothed towards the global mean.

    Excluding a line's own fold prevents target leakage, which would make the model overfit to
    small suppliers. The extra fold `NUM_FOLDS` excludes nothing and is used for scoring.
    """
    supplier_window = Window.partitionBy("supplier_id")

    def sum_out_of_fold(col_name: str) -> Column:
        return F.sum(col_name).over(supplier_window) - col(col_name)

    smoothed_mean = (sum_out_of_fold("labels") + PRIOR_LINES * global_mean) / (
        sum_out_of_fold("lines") + PRIOR_LINES
    )
    return (
        train_df.filter("supplier_id IS NOT NULL")
        .selectExpr(
            "supplier_id",
            f"stack(2, fold, label, 1, {NUM_FOLDS}, 0D, 0) (fold, label, line)",
        )
        .groupBy("supplier_id", "fold")
        .agg(F.sum("label").alias("labels"), F.sum("line").alias("lines"))
        .select("supplier_id", "fold", smoothed_mean.alias("supplier_record"))
    )
