"""Tests for model quality on held-out data and for data leakage past the training cutoff."""

from datetime import datetime

import numpy
import pandas
import pytest

from tests.helpers import (
    assert_same_rows,
    expected,
    read_csv_export,
    generated,
    lines,
    make_raw_df,
    read_stored_rows,
    to_tuples,
    write_tables,
)
from tillbook.models.attribution import (
    attribute_invoices,
    attribute_missing_customers,
    invoice_items,
)
from tillbook.models.customer_value import customer_value_model
from tillbook.models.forecast import daily_sales_forecast
from tillbook.models.learning import load_model
from tillbook.models.return_risk import ReturnRisk, return_risk_model
from tillbook.models.routing import route_tickets, ticket_category_model
from tillbook.models.segments import Segments, customer_segments, train_segment_model
from tillbook.plans.cleaning import clean_lines

SEPTEMBER = datetime(2024, 9, 1)


def area_under_roc(labels: pandas.Series, scores: pandas.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.fixture(scope="module")
def data_dir():
    return generated("sf0.01")


@pytest.fixture(scope="module")
def cleaned(data_dir) -> pandas.DataFrame:
    return expected(data_dir, "cleaned_lines").to_pandas()


@pytest.fixture(scope="module")
def other_future(data_dir, cleaned, tmp_path_factory):
    """The same lines in reverse order, with half of those from the September cutoff on dropped."""
    dropped = set(cleaned.src_pos[cleaned.invoice_date >= SEPTEMBER].iloc[::2])
    rows = [
        row
        for row in read_stored_rows(data_dir, "invoice_lines")
        if row["src_pos"] not in dropped
    ]
    return write_tables(tmp_path_factory.mktemp("future"), invoice_lines=rows[::-1])


def test_segments_are_compact_deterministic_and_reloadable(spark, data_dir, tmp_path):
    result = customer_segments(spark, data_dir, tmp_path)
    features = result.drop("segment")
    profiles = expected(data_dir, "customer_purchase_profile")
    assert_same_rows(features, profiles.select(features.columns))
    pdf = result.toPandas()
    points = numpy.log1p(pdf[features.columns[1:]].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = numpy.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.99
    assert ((points - centroids[pdf.segment]) ** 2).sum() <= 0.3 * (points**2).sum()

    loaded_model = Segments.load(spark, f"{tmp_path}/customer_segments/model")
    assert_same_rows(loaded_model.assign(features), result)
    single_partition_model, multi_partition_model = (
        train_segment_model(features.repartition(n), seed_customers=300) for n in (1, 7)
    )
    assert single_partition_model == multi_partition_model
    rows = read_stored_rows(data_dir, "invoice_lines")
    reordered_dir = write_tables(tmp_path / "in", invoice_lines=rows[::-1])
    assert_same_rows(customer_segments(spark, reordered_dir), result)


def test_customer_value_ranks_next_quarter_sales_without_leakage(
    spark, data_dir, cleaned, other_future, tmp_path
):
    result = customer_value_model(spark, data_dir, tmp_path)
    pdf = result.toPandas().set_index("customer_id")
    sales = cleaned[
        (cleaned.transaction_status == "Completed") & ~cleaned.is_missing_customer_id
    ]
    days_from_cutoff = (sales.invoice_date - SEPTEMBER).dt.days
    holdout_sales = (
        sales[days_from_cutoff.between(0, 89)]
        .groupby("customer_id")
        .line_revenue.sum()
        .astype(float)
    )
    assert set(pdf.index) == set(sales.customer_id[days_from_cutoff < 0])
    assert (pdf.bought_again == pdf.index.isin(holdout_sales.index)).all()
    assert numpy.allclose(
        pdf.actual_sales, holdout_sales.reindex(pdf.index, fill_value=0), atol=0.0051
    )

    auc = area_under_roc(pdf.bought_again, pdf.repeat_probability)
    assert auc >= 0.65
    assert pdf.predicted_sales.rank().corr(pdf.actual_sales.rank()) >= 0.3
    [metrics] = read_csv_export(tmp_path / "customer_value_model", "quality")
    assert float(metrics["area_under_roc"]) == pytest.approx(auc, abs=0.005)
    prediction_cols = ["customer_id", "repeat_probability", "predicted_sales"]
    perturbed_result = customer_value_model(spark, other_future).select(
        *prediction_cols
    )
    assert_same_rows(perturbed_result, result.select(*prediction_cols))


def test_return_risk_ranks_holdout_sales_without_leakage(
    spark, data_dir, cleaned, other_future, tmp_path
):
    pdf = return_risk_model(spark, data_dir, tmp_path).toPandas()
    known = cleaned[(cleaned.customer_id != "UNKNOWN") & cleaned.stock_code.notna()]
    holdout = known[
        (known.transaction_status == "Completed") & (known.invoice_date >= SEPTEMBER)
    ]
    returns = known[known.transaction_status == "Cancelled/Return"]
    pairs = holdout.merge(
        returns, on=["customer_id", "stock_code"], suffixes=("", "_back")
    )
    delay = pairs.invoice_date_back - pairs.invoice_date
    returned = pairs.src_pos[
        delay.between(pandas.Timedelta(0), pandas.Timedelta(days=30))
    ]
    assert sorted(pdf.src_pos) == sorted(holdout.src_pos)
    assert set(pdf.src_pos[pdf.was_returned]) == set(returned)
    assert area_under_roc(pdf.was_returned, pdf.return_probability) >= 0.65

    perturbed_result = return_risk_model(spark, other_future).select(
        "src_pos", "return_probability"
    )
    assert set(to_tuples(perturbed_result)) < set(
        zip(pdf.src_pos, pdf.return_probability)
    )
    unseen = spark.sql(
        "SELECT 'new' AS customer_id, 'new' AS stock_code, 2 AS quantity, 3 AS unit_price"
    )
    scored = ReturnRisk.load(spark, f"{tmp_path}/return_risk_model/model").score(unseen)
    assert 0 < scored.first().return_probability < 0.1


def test_forecast_beats_four_week_mean_baseline(spark, tmp_path):
    pdf = daily_sales_forecast(spark, generated("sf0.1"), tmp_path).toPandas()
    assert set(pdf.groupby("country").sales_date.nunique()) == {28}
    [metrics] = read_csv_export(tmp_path / "daily_sales_forecast", "quality")
    absolute_error = (pdf.forecast_sales - pdf.actual_sales).abs().sum()
    assert absolute_error == pytest.approx(float(metrics["forecast_absolute_error"]))
    assert absolute_error <= 0.7 * float(metrics["yardstick_absolute_error"])
    totals = pandas.DataFrame(
        read_csv_export(tmp_path / "daily_sales_forecast", "period_totals")
    )
    totals = totals.set_index("country").astype(float)
    sparse_countries = totals.loc[pdf.groupby("country").forecast_sales.sum() == 0]
    assert len(sparse_countries) > 10 and (sparse_countries.expected_sales > 0).all()
    assert (
        1 / 3
        < sparse_countries.expected_sales.sum() / sparse_countries.actual_sales.sum()
        < 3
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark, tmp_path
):
    days = pandas.date_range("2024-09-17", "2024-11-11")
    history = [
        {"invoicedate": str(day), "quantity": str(day.weekday())} for day in days
    ]
    outliers = [
        {"invoicedate": day, "unitprice": "9000"}
        for day in ("2024-11-06", "2024-11-13")
    ]
    new_country_line = {"invoicedate": "2024-11-12", "country": "Ilvane"}
    input_dir = write_tables(
        tmp_path, invoice_lines=lines(*history, *outliers, new_country_line)
    )
    expected_rows = [
        ("Aldermark", day.date(), 18000 * (day.day == 13), 3 * day.weekday())
        for day in pandas.date_range("2024-11-12", periods=28)
    ]
    assert_same_rows(daily_sales_forecast(spark, input_dir), expected_rows)


def test_ticket_category_is_predicted_from_text(spark, data_dir, tmp_path):
    pdf = ticket_category_model(spark, data_dir, tmp_path).toPandas().dropna()
    assert len(pdf) >= 100
    assert (pdf.actual_category == pdf.predicted_category).mean() >= 0.8
    loaded_model = load_model(spark, f"{tmp_path}/ticket_category_model/model")
    blank_ticket = spark.sql(
        "SELECT string(NULL) AS issue_summary, '' AS reported_symptom"
    )
    assert route_tickets(blank_ticket, loaded_model).first().predicted_category in set(
        pdf.actual_category
    )


def test_anonymous_invoices_are_attributed_by_invoice_basket_and_country(
    spark, tmp_path
):
    def make_order(invoice_no, customer_id, stock_codes, day="2024-03-07", **overrides):
        shared = {
            "invoiceno": invoice_no,
            "customerid": customer_id,
            "invoicedate": day,
            **overrides,
        }
        return [{"stockcode": code, **shared} for code in stock_codes]

    overrides = [
        *make_order("split", "3", "Z"),
        *make_order("split", None, "Y"),
        *make_order("usual", None, "ABCD"),
    ]
    overrides += make_order("abroad", None, "A", country="Ilvane")
    for i in range(12):
        day = "2024-11-20" if i < 2 else "2024-03-07"
        overrides += make_order(f"a{i}", "1", "ABCD", day) + make_order(
            f"b{i}", "2", "EFGH", day
        )
    input_dir = write_tables(tmp_path / "in", invoice_lines=lines(*overrides))
    result = attribute_missing_customers(spark, input_dir, tmp_path)
    assert_same_rows(
        result.select(
            "invoice_no", "anonymous_lines", "suggested_customer_id", "is_confident"
        ),
        [("split", 1, "3", True), ("usual", 4, "1", True), ("abroad", 1, None, False)],
    )
    [metrics] = read_csv_export(tmp_path / "attribute_missing_customers", "quality")
    assert (metrics["invoices"], metrics["accuracy"]) == ("4", "1.0")


def test_attribution_picks_best_basket_match_despite_ranking_second_per_product(spark):
    orders = (
        [("all", "ABC")] * 9 + [(code, code) for code in "ABC"] * 10 + [(None, "ABCX")]
    )
    overrides = [
        {"invoiceno": str(invoice_no), "customerid": customer_id, "stockcode": code}
        for invoice_no, (customer_id, stock_codes) in enumerate(orders)
        for code in stock_codes
    ]
    overrides += [
        {"invoiceno": f"x{n}", "customerid": "x", "country": "Ilvane"}
        for n in range(40)
    ]
    suggestions = attribute_invoices(
        invoice_items(clean_lines(make_raw_df(spark, *overrides)))
    )
    assert to_tuples(suggestions.select("suggested_customer_id")) == [("all",)]


def test_attribution_beats_top_buyer_baseline(spark, data_dir, tmp_path):
    pdf = attribute_missing_customers(spark, data_dir, tmp_path).toPandas()
    assert pdf.suggested_customer_id.isna().mean() > 0.5
    [metrics] = read_csv_export(tmp_path / "attribute_missing_customers", "quality")
    assert float(metrics["coverage"]) > 0.05
    assert float(metrics["accuracy"]) > float(metrics["biggest_buyer_accuracy"]) + 0.3


@pytest.mark.parametrize(
    "model, estimate",
    [
        (customer_segments, "segment"),
        (customer_value_model, "repeat_probability + predicted_sales"),
        (return_risk_model, "return_probability"),
        (daily_sales_forecast, "forecast_sales"),
        (ticket_category_model, "length(predicted_category)"),
        (attribute_missing_customers, "anonymous_lines"),
    ],
)
def test_models_handle_edge_case_minimal_and_empty_inputs(
    spark, odd_dir, empty_dir, tmp_path, model, estimate
):
    minimal_dir = write_tables(
        tmp_path,
        invoice_lines=lines(
            {"invoicedate": "2024-08-30"},
            {"invoicedate": "2024-09-02"},
            {"customerid": None},
        ),
        support_tickets=[
            {
                "ticket_id": "old",
                "created_date": SEPTEMBER.date(),
                "category": "Totals",
            },
            {"ticket_id": "new"},
        ],
    )
    for input_dir in (odd_dir, minimal_dir):
        predictions = (
            model(spark, input_dir).selectExpr(estimate).toPandas().to_numpy(float)
        )
        assert (
            len(predictions)
            and numpy.isfinite(predictions).all()
            and (predictions >= 0).all()
        )
    assert model(spark, empty_dir).count() == 0
