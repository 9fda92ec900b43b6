"""Attribute anonymous invoices to known customers.

Invoices are matched on these features: invoice number, exact basket, products, order line size
and country. A customer's share of a feature is their smoothed fraction of the invoices that have
it, and ``confidence`` is the weighted mean of their shares over the invoice's features. The top
candidate is suggested only if confidence meets a threshold and exceeds their prior (their share of
all invoices), which is the accuracy of an uninformed guess.

Anonymous buyers may not be known customers at all, so most invoices get no suggestion. The job
backtests its suggestions on known invoices with the customer masked.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import measures as m
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.measures import summarize
from tillbook.functions.money import cast_decimals_to_double, cents, zero_if_null
from tillbook.jobs.running import resolve_output_folder
from tillbook.operators.joins import attach_scalar_columns, lookup, union_all
from tillbook.operators.sieve import prefilter_by_keys
from tillbook.plans.cleaning import read_by_invoice
from tillbook.sources.exchange import export_csv
from tillbook.sources.scratch import materialize

CUTOFF = date(2024, 11, 1)
HIGH_CONFIDENCE_THRESHOLD = 0.5
MIN_CONFIDENCE = 0.2

# A matching invoice number is almost conclusive. Other feature types are weighted equally.
_WEIGHT = "if(basis = 'same_invoice', 100, 1)"

# Pseudocount of invoices from unseen customers, to avoid overconfidence in rare features.
_SMOOTHING = "if(basis = 'same_invoice', 0.01, 5)"

# A customer's smoothed share of the invoices with a feature, and the maximum over customers.
_SHARE = f"(count / (total + {_SMOOTHING}))"
_MAX_SHARE = f"(most / (total + {_SMOOTHING}))"

_FEATURE_KEY = ["basis", "clue"]
_BUYER_COLUMNS = ("invoice_no", "customer_id", "country")
_INVOICE_FEATURES = {
    "same_invoice": "xxhash64(invoice_no)",
    "same_basket": "xxhash64(country, basket)",
    "order_size": "xxhash64(country, round(log_quantity))",
    "country": "xxhash64(country)",
}


def invoice_items(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions to one row per invoice, customer, country and product."""
    return summarize(
        transactions.filter("invoice_no IS NOT NULL"),
        *_BUYER_COLUMNS,
        "stock_code",
        invoice_date="min(invoice_date)",
        quantity="max(abs(quantity))",
        line_count=m.LINE_COUNT,
        completed_sales_amount=m.COMPLETED_SALES,
    )


def _extract_features(items: DataFrame) -> DataFrame:
    """Return one ``(invoice_no, customer_id, basis, clue)`` row per invoice feature.

    ``basis`` is the feature type and ``clue`` is the hashed feature value.
    """
    invoices = summarize(
        items,
        *_BUYER_COLUMNS,
        basket="bit_xor(xxhash64(stock_code))",
        log_quantity="avg(round(log2(quantity)))",
    )
    stack_args = ", ".join(
        f"{to_sql_literals(basis)}, {expr}" for basis, expr in _INVOICE_FEATURES.items()
    )
    id_columns = ("invoice_no", "customer_id")
    return union_all(
        invoices.selectExpr(
            *id_columns,
            f"stack({len(_INVOICE_FEATURES)}, {stack_args}) AS (basis, clue)",
        ),
        items.selectExpr(
            *id_columns, "'products' AS basis", "xxhash64(country, stock_code) AS clue"
        ),
    )


def _count_customer_features(known_items: DataFrame) -> DataFrame:
    """Count invoices per feature and customer, as ``(basis, clue, candidate, count)``."""
    return (
        _extract_features(known_items)
        .groupBy(*_FEATURE_KEY, *to_aliased_columns(candidate="customer_id"))
        .count()
    )


def _match_known_features(anonymous_items: DataFrame, counts: DataFrame) -> DataFrame:
    """Keep features seen for known customers, with their summed (``total``) and max (``most``) counts."""
    totals = counts.groupBy(*_FEATURE_KEY).agg(
        *to_aliased_columns(total="sum(count)", most="max(count)")
    )
    return lookup(
        _extract_features(anonymous_items).drop("customer_id"),
        totals,
        _FEATURE_KEY,
        "inner",
    )


def _compute_feature_weights(features: DataFrame) -> DataFrame:
    """Return ``(invoice_no, basis, weight)``, normalized to sum to 1 over an invoice's features."""
    basis_counts = features.groupBy("invoice_no", "basis").count()
    weight = f"{_WEIGHT} / count / sum({_WEIGHT}) OVER (PARTITION BY invoice_no)"
    return derive(basis_counts, weight=weight).drop("count")


def _compute_customer_priors(known_items: DataFrame) -> DataFrame:
    """Return each customer's share of all invoices, as ``(candidate, prior)``."""
    counts = known_items.groupBy("customer_id").agg(
        *to_aliased_columns(invoices="count(DISTINCT invoice_no)")
    )
    return attach_scalar_columns(
        counts, counts.selectExpr("sum(invoices) AS total")
    ).selectExpr("customer_id AS candidate", "invoices / total AS prior")


def suggest_customers(
    anonymous_items: DataFrame,
    known_items: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the best customer for each anonymous invoice that has a qualifying candidate.

    Both inputs have the ``invoice_items`` schema.

    Joining on every shared feature would pair an invoice with all customers in its country, so
    candidates are pruned first. Shares below ``min_confidence / 2`` contribute less than that in
    total, so a qualifying candidate must get the other half from larger shares. Only the few that
    do are scored on all features. Shares are computed only where needed, so most counts never
    enter a join.
    """
    counts = materialize(_count_customer_features(known_items))
    features = materialize(_match_known_features(anonymous_items, counts))
    support = f"sum(CAST(weight * {_SHARE} AS decimal(16,15)))"
    prune_threshold = min_confidence / 2
    is_strong = f"{_MAX_SHARE} >= {prune_threshold}"
    weight_key = ["invoice_no", "basis"]
    weights = materialize(_compute_feature_weights(features))
    strong_features = materialize(
        lookup(features.filter(is_strong), weights, weight_key)
    )
    totals = strong_features.select(*_FEATURE_KEY, "total").distinct()
    shares = lookup(
        prefilter_by_keys(counts, strong_features, _FEATURE_KEY),
        totals,
        _FEATURE_KEY,
        "inner",
    )
    candidates = materialize(
        lookup(
            strong_features,
            shares.filter(f"{_SHARE} >= {prune_threshold}").drop("total"),
            _FEATURE_KEY,
            "inner",
        )
        .groupBy("invoice_no", "candidate")
        .agg(*to_aliased_columns(support=support))
        .filter(f"support >= {prune_threshold}")
        .drop("support")
    )
    weighted_features = lookup(
        prefilter_by_keys(features, candidates, ["invoice_no"]), weights, weight_key
    )
    candidate_features = materialize(
        lookup(
            weighted_features, candidates, ["invoice_no"], "inner", skewed_like=features
        )
    )
    join_key = [*_FEATURE_KEY, "candidate"]
    scores = (
        lookup(
            candidate_features,
            prefilter_by_keys(counts, candidate_features, join_key),
            join_key,
            "inner",
        )
        .groupBy("invoice_no", "candidate", "basis")
        .agg(*to_aliased_columns(support=support))
        .groupBy("invoice_no", "candidate")
        .agg(
            *to_aliased_columns(
                confidence="double(sum(support))",
                basis="max(struct(support, basis)).basis",
            )
        )
    )
    best_match = "min(struct(-confidence AS doubt, candidate, basis))"
    return (
        lookup(
            materialize(scores), _compute_customer_priors(known_items), ["candidate"]
        )
        .filter(f"confidence >= {min_confidence} AND confidence > prior")
        .groupBy("invoice_no")
        .agg(
            *to_aliased_columns(
                suggested_customer_id=f"{best_match}.candidate",
                confidence=f"round(-{best_match}.doubt, 4)",
                basis=f"{best_match}.basis",
            )
        )
    )


def attribute_invoices(
    items: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Aggregate anonymous line counts and sales per invoice, with the suggested customer if any."""
    anonymous_items = items.filter(m.LACKS_CUSTOMER)
    invoices = summarize(
        anonymous_items,
        "invoice_no",
        invoice_date="min(invoice_date)",
        anonymous_lines=m.LINE_COUNT,
        completed_sales_amount=cents(zero_if_null(m.COMPLETED_SALES)),
    )
    suggestions = suggest_customers(
        anonymous_items, items.filter(m.HAS_CUSTOMER), min_confidence
    )
    attributed = invoices.join(suggestions, "invoice_no", "left")
    return derive(
        attributed,
        is_confident=f"coalesce(confidence >= {HIGH_CONFIDENCE_THRESHOLD}, false)",
    )


def backtest(
    items: DataFrame, cutoff: date = CUTOFF, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Evaluate suggestions on known invoices on or after the cutoff, with the customer masked.

    Returns one row of metrics, including two baselines on the same invoices: always predicting
    the most frequent buyer overall, and the most frequent buyer in the invoice's country.
    """
    known_items = items.filter(m.HAS_CUSTOMER)
    is_holdout = f"invoice_date >= TIMESTAMP_NTZ '{cutoff} 00:00:00'"
    holdout = known_items.filter(is_holdout)
    train = known_items.filter(f"NOT {is_holdout}")

    def get_top_buyer(alias: str, *group_by: str) -> DataFrame:
        counts = train.groupBy(*group_by, "customer_id").agg(
            *to_aliased_columns(invoices="count(DISTINCT invoice_no)")
        )
        top_buyer = "min((-invoices, customer_id)).customer_id"
        return counts.groupBy(*group_by).agg(*to_aliased_columns(**{alias: top_buyer}))

    labels = summarize(
        holdout, "invoice_no", customer_id="min(customer_id)", country="min(country)"
    )
    with_baseline = lookup(
        labels, get_top_buyer("local", "country"), ["country"], skewed_like=holdout
    )
    suggestions = suggest_customers(holdout, train, min_confidence)
    predictions = attach_scalar_columns(with_baseline, get_top_buyer("biggest")).join(
        suggestions, "invoice_no", "left"
    )

    def build_accuracy_expr(
        prediction_column: str, condition: str = "confidence IS NOT NULL"
    ) -> str:
        return f"avg(CAST(customer_id <=> {prediction_column} AS int)) FILTER (WHERE {condition})"

    return predictions.agg(
        *to_aliased_columns(
            invoices="count(*)",
            coverage="try_divide(count(confidence), count(*))",
            mean_confidence="avg(confidence)",
            accuracy=build_accuracy_expr("suggested_customer_id"),
            confident_accuracy=build_accuracy_expr(
                "suggested_customer_id", f"confidence >= {HIGH_CONFIDENCE_THRESHOLD}"
            ),
            biggest_buyer_accuracy=build_accuracy_expr("biggest"),
            country_buyer_accuracy=build_accuracy_expr("local"),
        )
    )


def attribute_missing_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Suggest a known customer for each anonymous invoice, or null if no candidate qualifies."""
    items = materialize(read_by_invoice(spark, data_dir, invoice_items))
    folder = f"{resolve_output_folder(spark, output)}/attribute_missing_customers"
    export_csv(backtest(items, cutoff, min_confidence), folder, "quality")
    return cast_decimals_to_double(attribute_invoices(items, min_confidence))
