"""The risk that a sold item draws a complaint."""

from operator import mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    sqrt,
    try_divide,
    zeroifnull,
)

from tallymill.operators.joins import skew_join, add_group_aggregates
from tallymill.plans.manufacturing.ledger import (
    BATCH_ITEM_KEYS,
    INVOICE_ITEM_KEYS,
    count_complaints,
)
from tallymill.plans.manufacturing.lines import production_lines, sale_lines
from tallymill.sources.folders import materialize

# Invoices whose id is a multiple of this are scored, but never learned from.
HOLDOUT_MODULUS = 5
# An item's complaint rate is pulled toward the overall one as if by this many more cases.
_ITEM_SHRINKAGE = 20
_FEATURES = ("size", "item_discards", "batch_discards", "unlogged")


def predict_complaint_risk(
    logs: DataFrame, invoices: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Per sold invoice and item, whether it was `complained` of or `held_out`, and its `risk`.

    The risk is a logistic regression on the quantity, on how much of the batch was discarded, and
    on how often the item draws complaints. Only invoices that are not held out show their
    complaints.
    """
    cases = materialize(_build_examples(logs, invoices, complaints))
    # Features are coarse, so the training cases collapse into a small table of weighted cells.
    cells = materialize(
        cases.filter(~col("held_out")).groupBy("item", *_FEATURES, "label").count()
    )
    rate = cells.agg(_smoothed_complaint_rate()).first()[0] or 0.0
    scored = (
        _with_risk(cases, cells, rate)
        if 0 < rate < 1
        else cases.withColumn("risk", lit(rate))
    )
    return scored.select(
        *INVOICE_ITEM_KEYS, (col("label") == 1).alias("complained"), "held_out", "risk"
    )


def _build_examples(
    logs: DataFrame, invoices: DataFrame, complaints: DataFrame
) -> DataFrame:
    sales = sale_lines(invoices).filter(col("invoice_id").isNotNull())
    return (
        skew_join(sales, _compute_discard_rates(logs), BATCH_ITEM_KEYS, "left")
        .groupBy(*INVOICE_ITEM_KEYS)
        .agg(
            F.sum("quantity").alias("quantity"),
            F.max("item_discards").alias("item_discards"),
            F.max("batch_discards").alias("batch_discards"),
        )
        .join(count_complaints(complaints), list(INVOICE_ITEM_KEYS), "left")
        .select(
            *INVOICE_ITEM_KEYS,
            _discretize(log1p(greatest("quantity", lit(0))), 0.2).alias("size"),
            _discretize(sqrt(zeroifnull("item_discards")), 0.02).alias("item_discards"),
            _discretize(sqrt(zeroifnull("batch_discards")), 0.02).alias(
                "batch_discards"
            ),
            col("item_discards").isNull().cast("int").alias("unlogged"),
            col("complaint_rows").isNotNull().cast("int").alias("label"),
            (col("invoice_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
        )
    )


def _discretize(value: Column, step: float) -> Column:
    """The value as a whole number of steps."""
    return rint(value / step).cast("int")


def _compute_discard_rates(logs: DataFrame) -> DataFrame:
    """Per batch and item, the discarded share of that item and of the whole batch."""
    made = (
        production_lines(logs)
        .groupBy(*BATCH_ITEM_KEYS)
        .agg(
            F.sum("produced_count").alias("produced"),
            F.sum("discarded_by_name").alias("discarded"),
        )
    )
    whole_batch = _clamped_ratio(F.sum("discarded"), F.sum("produced"))
    return add_group_aggregates(made, ["batch_id"], batch_discards=whole_batch).select(
        *BATCH_ITEM_KEYS,
        _clamped_ratio(col("discarded"), col("produced")).alias("item_discards"),
        "batch_discards",
    )


def _clamped_ratio(part: Column, whole: Column) -> Column:
    return least(greatest(try_divide(part, whole), lit(0.0)), lit(1.0))


def _smoothed_complaint_rate(prior: float = 0.0, prior_cases: int = 0) -> Column:
    """The complained share of some cells, as if `prior_cases` more cases had the rate `prior`."""
    complained = F.sum(col("label") * col("count"))
    return (complained + prior * prior_cases) / (F.sum("count") + prior_cases)


def _with_risk(cases: DataFrame, cells: DataFrame, overall_rate: float) -> DataFrame:
    items = cells.groupBy("item").agg(
        _smoothed_complaint_rate(overall_rate, _ITEM_SHRINKAGE).alias("item_rate")
    )
    features = [*map(col, _FEATURES), log(coalesce("item_rate", lit(overall_rate)))]
    training = skew_join(cells, items, ["item"]).withColumn(
        "features", array_to_vector(array(features))
    )
    model = LogisticRegression(weightCol="count", tol=1e-5, regParam=1e-4).fit(training)
    # As an expression the model scores inside generated code, without a vector per row.
    log_odds = model.intercept + sum(
        map(mul, features, model.coefficients.toArray().tolist())
    )
    return skew_join(cases, items, ["item"], "left").withColumn(
        "risk", 1 / (1 + exp(-log_odds))
    )
