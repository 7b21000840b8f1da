"""Tests for sketch error bounds and for model accuracy against baselines on holdout data."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from packyard.operators.profiling import frequent_values
from packyard.plans.audit import handling
from packyard.plans.audit.queries import frequent_descriptions, packs_handled
from packyard.plans.mart.packs import get_purchased_packs
from packyard.plans.models import consumption, deliveries, queries, segments
from packyard.sources.extracts import ParquetExtracts
from tests.support import (
    make_line,
    make_pack,
    run_sql,
    get_sample_dir,
    make_literal_df,
    values,
)

PROFILE_COLUMNS = "supplier_id, mean_delay, delay_stddev, late_share"


@pytest.fixture(params=["sample", "messy"])
def source(request, messy_dir):
    return get_sample_dir("sf0.1") if request.param == "sample" else messy_dir


@pytest.fixture(scope="module")
def history(spark):
    src = ParquetExtracts(spark, get_sample_dir("sf0.1"))
    return deliveries.build_order_features(src, queries.TRAIN_BEFORE)


def held_out(features_df, predictions_df, label_expr):
    """Return predictions for delivered order lines, with their labels and a baseline.

    The baseline column, `simple`, is the supplier's mean label in the training set.
    """
    lines_pdf = (
        features_df.where("delay IS NOT NULL")
        .withColumn("label", expr(label_expr))
        .toPandas()
    )
    train_pdf = lines_pdf[lines_pdf.is_past]
    supplier_means = train_pdf.groupby("supplier_id").label.mean()
    lines_pdf["simple"] = lines_pdf.supplier_id.map(supplier_means).fillna(
        train_pdf.label.mean()
    )
    return lines_pdf.merge(predictions_df.toPandas(), on="order_line_id")


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_frequent_descriptions_are_within_error_bounds(spark, source):
    descriptions = run_sql(
        "SELECT description FROM product_log WHERE description NOTNULL", source
    )
    exact_counts = Counter(descriptions["description"].to_pylist())
    num_entries = descriptions.num_rows
    actual = values(frequent_descriptions(spark, source))
    assert {text for text, n in exact_counts.items() if n >= 0.005 * num_entries} <= {
        row[0] for row in actual
    }
    for text, estimate, total in actual:
        assert total == num_entries and exact_counts[text] >= 0.004 * num_entries
        assert abs(estimate - exact_counts[text]) <= 0.001 * num_entries


def test_frequent_value_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    notes_df = spark.range(0, 400_000, 1, 8).selectExpr(
        "IF(id % 200 = 0, 'wet', string(id)) AS note"
    )
    ((note, estimate, total),) = values(frequent_values(notes_df, "note", 0.0045))
    assert (note, total) == ("wet", 400_000) and abs(estimate - 2000) <= 400


def test_packs_handled_estimate_is_within_five_percent(spark, source):
    exact_counts_sql = """
        SELECT period, count(*), count(DISTINCT product_id) FROM product_log,
        unnest([strftime(wr_created, '%Y-%m'), strftime(wr_created, '%Y'), 'all']) t(period)
        WHERE product_id NOTNULL AND wr_created NOTNULL GROUP BY period ORDER BY period
    """
    assert values(packs_handled(spark, source)) == [
        (period, entries, pytest.approx(packs, rel=0.05, abs=2))
        for period, entries, packs in map(
            dict.values, run_sql(exact_counts_sql, source).to_pylist()
        )
    ]


def test_duplicate_monthly_summary_adds_entries_but_not_distinct_packs(spark):
    log_df = make_literal_df(
        spark, "product_id, wr_created", "1L, TIMESTAMP_NTZ '2024-12-31 23:30'"
    )
    summary_df = handling.build_monthly_summaries(log_df)
    periods = values(handling.packs_handled(summary_df.union(summary_df)))
    assert periods == [("2024", 2, 1), ("2024-12", 2, 1), ("all", 2, 1)]


def test_late_risk_auc_beats_supplier_late_rate_baseline(history):
    test_pdf = held_out(
        history, deliveries.predict_late_risk(history), "int(delay > 0)"
    )
    assert len(test_pdf) > 1000 and not test_pdf.is_past.any()
    assert compute_roc_auc(test_pdf.label, test_pdf.late_probability) > compute_roc_auc(
        test_pdf.label, test_pdf.simple
    )


def test_delay_mae_beats_supplier_mean_baseline(history):
    test_pdf = held_out(history, deliveries.predict_delay(history), "delay")
    mae = (test_pdf.predicted_delay_days - test_pdf.delay).abs().mean()
    assert mae < (test_pdf.simple - test_pdf.delay).abs().mean()


def test_predictions_are_deterministic_and_ignore_holdout_labels(history):
    relabeled_df = history.withColumn(
        "delay", expr("IF(is_past, delay, 500)")
    ).repartition(5)
    first, second = (
        values(deliveries.predict_late_risk(df), "order_line_id", "late_probability")
        for df in (history, relabeled_df)
    )
    assert first == second


def test_every_holdout_line_has_actual_delay_and_prediction(spark, messy_dir):
    actual_delays_sql = """
        SELECT line.id, min(ifnull(arrival_date, sentdate))::DATE - due::DATE AS delay
        FROM contract_delivery line
        LEFT JOIN product ON purchase_contract_row_id = line.id
        LEFT JOIN purchase_waybill note ON note.id = purchase_waybill_id
        WHERE purchase AND due >= '2024-10-01' GROUP BY line.id, due ORDER BY line.id
    """
    expected = [
        tuple(row.values()) for row in run_sql(actual_delays_sql, messy_dir).to_pylist()
    ]
    delays = values(queries.arrival_delay_estimate(spark, messy_dir))
    risks = values(queries.late_delivery_risk(spark, messy_dir))
    assert [row[:2] for row in delays] == expected
    assert [row[:2] for row in risks] == [
        (n, None if d is None else d > 0) for n, d in expected
    ]
    assert np.isfinite([row[2] for row in delays]).all()
    assert all(0 <= row[2] <= 1 for row in risks)


def test_empty_training_set_gives_neutral_predictions(spark, extracts):
    source = extracts(contract_delivery=[make_line(1, due="2025-01-01")])
    assert values(queries.late_delivery_risk(spark, source)) == [(1, None, 0.5)]
    assert values(queries.arrival_delay_estimate(spark, source)) == [(1, None, 0.0)]


def test_identical_training_features_predict_mean_label(spark, extracts):
    source = extracts(
        contract_delivery=[
            make_line(n, due=f"{2023 + n // 3}-01-10") for n in (1, 2, 6)
        ],
        purchase_waybill=[
            {"id": 1, "sentdate": "2023-01-08"},
            {"id": 2, "sentdate": "2023-01-16"},
        ],
        product=[
            make_pack(n, purchase_contract_row_id=n, purchase_waybill_id=n)
            for n in (1, 2)
        ],
    )
    assert values(queries.late_delivery_risk(spark, source)) == [(6, None, 0.5)]
    assert values(queries.arrival_delay_estimate(spark, source)) == [(6, None, 2.0)]


def test_segments_have_lower_inertia_than_tertiles_and_are_ordered_by_delay(spark):
    segments_pdf = queries.supplier_segments(spark, get_sample_dir("sf0.1")).toPandas()
    segments_pdf = segments_pdf.sort_values(["mean_delay", "supplier_id"])
    features = segments_pdf[list(segments.FEATURE_COLUMNS)].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    by_segment = [
        scaled_features[segments_pdf.segment == segment] for segment in (1, 2, 3)
    ]
    assert compute_inertia(by_segment) < compute_inertia(
        np.array_split(scaled_features, 3)
    )
    assert segments_pdf.groupby("segment").mean_delay.mean().is_monotonic_increasing


def test_supplier_profiles_require_three_non_null_delays(spark):
    delays = [
        "1, -2",
        "1, 0",
        "1, 0",
        "1, 6",
        "2, 1",
        "2, 1",
        "2, NULL",
        *["NULL, 1"] * 3,
    ]
    profiles_df = segments.build_supplier_profiles(
        make_literal_df(spark, "supplier_id, delay", *delays)
    )
    assert values(profiles_df) == [(1, 4, 1.0, 3.0, 0.25)]


@pytest.mark.parametrize(
    ("delays", "expected"),
    [
        ([5], [1]),
        ([0.1] * 7, [1] * 7),
        ([9, 1, 9, 9], [2, 1, 2, 2]),
        ([0] * 10 + [50, 51], [1] * 10 + [2, 3]),
    ],
)
def test_identical_profiles_share_a_segment_and_distinct_profiles_use_all_segments(
    spark, delays, expected
):
    profiles_df = make_literal_df(
        spark, PROFILE_COLUMNS, *(f"{n}, {d}D, 1D, 0.5D" for n, d in enumerate(delays))
    )
    actual = values(segments.segment_suppliers(profiles_df), "supplier_id", "segment")
    assert actual == list(enumerate(expected))


def test_forecast_error_is_at_most_ten_percent_above_recent_mean_baseline(spark):
    source = get_sample_dir("sf0.1")
    weekly_df = consumption.aggregate_weekly_consumption(
        get_purchased_packs(ParquetExtracts(spark, source))
    )
    recent_df = weekly_df.where("week_start BETWEEN '2024-12-30' AND '2025-03-17'")
    means = dict(
        values(recent_df.groupBy("species_id").agg(expr("double(sum(m3)) / 12")))
    )
    rows = values(queries.consumption_forecast(spark, source))
    assert {row[1] for row in rows} == {
        date(2025, 3, 24) + timedelta(weeks=n) for n in range(12)
    }
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert error <= 1.1 * sum(
        abs(actual - means.get(species_id, 0)) for species_id, _, actual, _ in rows
    )


def test_forecast_extends_constant_history_and_ignores_future_data(spark, extracts):
    start = datetime(2025, 3, 24)
    weekly_packs = [
        make_pack(n, volume=2, actual_used=start - timedelta(weeks=n))
        for n in range(1, 40)
    ]
    edge_case_packs = [
        make_pack(100, volume=500, actual_used=start),
        make_pack(101, volume=-3, species_id=1, actual_used="2025-03-23 23:59"),
        make_pack(102, volume=9, species_id=2, actual_used=start),
    ]
    forecast_df = queries.consumption_forecast(
        spark, extracts(product=weekly_packs + edge_case_packs)
    )
    assert Counter(values(forecast_df, "species_id", "actual_m3", "forecast_m3")) == {
        (None, 500, 2): 1,
        (None, 0, 2): 11,
        (1, 0, 0): 12,
    }
