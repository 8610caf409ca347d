"""Customer recency, frequency and monetary value (RFM): measures, scores and history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import line_amount, safe_ratio, round_money
from tillroll.functions.calendar import dates_between, truncate_to_month
from tillroll.functions.columns import explode_records
from tillroll.operators.cleaning import filter_dated_lines, extract_sale_lines
from tillroll.operators.periods import build_validity_periods
from tillroll.operators.quantiles import compute_tile_boundaries
from tillroll.operators.rows import max_subquery, mark_new
from tillroll.schema import LINE_COLUMNS, normalize_column_names
from tillroll.sources.scratch import materialize

MEASURES = ("recency", "frequency", "monetary")


def aggregate_purchases(silver: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ``last_purchase``, ``frequency`` (lines, not invoices) and ``monetary`` by customer."""
    return silver.groupBy("customer_id", *extra_keys).agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count("*").alias("frequency"),
        F.sum(line_amount()).alias("monetary"),
    )


def merge_totals_aggregates() -> list[Column]:
    """Return aggregate expressions that merge a customer's ``aggregate_purchases`` rows."""
    sums = [F.sum(name).alias(name) for name in ("frequency", "monetary")]
    return [F.max("last_purchase").alias("last_purchase"), *sums]


def with_recency(totals: DataFrame) -> DataFrame:
    """Add ``recency``: calendar days from ``last_purchase`` to the latest purchase in the table."""
    recency = F.datediff(max_subquery(totals, "last_purchase"), "last_purchase").alias(
        "recency"
    )
    insert_index = totals.columns.index("last_purchase") + 1
    return totals.select(
        *totals.columns[:insert_index], recency, *totals.columns[insert_index:]
    )


def _rfm_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the RFM ``MEASURES`` from the output of ``aggregate_purchases``."""
    return with_recency(totals).select("customer_id", *MEASURES)


def compute_rfm(silver: DataFrame) -> DataFrame:
    """Compute RFM per customer. Recency is null if no line has a date, monetary if none has a price."""
    return _rfm_from_totals(aggregate_purchases(silver))


def compute_rfm_before_and_after(
    bronze: DataFrame, new_batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute RFM from raw lines before and after adding a new batch, in one cleaning pass."""
    existing, incoming = (
        normalize_column_names(lines).select(*LINE_COLUMNS)
        for lines in (bronze, new_batch)
    )
    totals = materialize(
        aggregate_purchases(extract_sale_lines(mark_new(existing, incoming)), "is_new")
    )
    combined = totals.groupBy("customer_id").agg(*merge_totals_aggregates())
    return _rfm_from_totals(totals.filter(~F.col("is_new"))), _rfm_from_totals(combined)


def _scoring_measures() -> dict[str, Column]:
    """Return the RFM measures as numeric expressions where higher is better."""
    return {
        "recency": -F.col("recency").cast("double"),
        "frequency": F.col("frequency").cast("double"),
        "monetary": round_money("monetary"),
    }


def _quintiles(customers: DataFrame) -> dict[str, Column]:
    """Build a quintile expression (1 to 5) per measure, fitted on the materialized ``customers``.

    Only the four exact cut points of each measure are collected to the driver.
    """
    measure_exprs = _scoring_measures()
    unpivoted = customers.select(
        explode_records(
            {"name": name, "merit": measure_exprs[name]} for name in MEASURES
        )
    )
    boundaries = dict(
        compute_tile_boundaries(unpivoted, ["name"], "merit", tiles=5).collect()
    )
    quintiles = {}
    for name, measure in measure_exprs.items():
        indicators = [
            (measure >= cutoff).cast("int")
            for cutoff in boundaries.get(name, [])
            if cutoff is not None
        ]
        quintiles[name] = F.when(measure.isNotNull(), sum(indicators, F.lit(1)))
    return quintiles


def with_quintile_scores(rfm: DataFrame) -> DataFrame:
    """Add ``r_score``, ``f_score`` and ``m_score``, from 1 (worst quintile) to 5 (best).

    Scores are rank-based, so a single outlier account can't distort them. Tied values get the
    same score.
    """
    customers = materialize(rfm.withColumn("monetary", round_money("monetary")))
    quintiles = _quintiles(customers)
    return customers.withColumns(
        {f"{name[0]}_score": quintiles[name] for name in MEASURES}
    )


def compute_quintile_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Measure the distribution drift of ``after`` across quintiles fitted on ``before``.

    Summing ``drift`` per ``feature`` gives its population stability index (PSI). Above about 0.25,
    a scaler or segmentation model fitted on ``before`` should be refitted. A quintile that is empty
    on one side has no finite drift and gets null.
    """
    baseline = materialize(before)
    quintiles = _quintiles(baseline)
    combined = baseline.withColumn("is_later", F.lit(False)).unionByName(
        after.withColumn("is_later", F.lit(True))
    )
    counts = (
        combined.select(
            "is_later",
            explode_records({"feature": n, "score": quintiles[n]} for n in MEASURES),
        )
        .filter(F.col("score").isNotNull())
        .groupBy("feature", "score")
        .agg(
            F.count_if(~F.col("is_later")).alias("before"),
            F.count_if("is_later").alias("after"),
        )
    )
    share_before, share_after = (
        safe_ratio(
            F.col(count_col), F.sum(count_col).over(Window.partitionBy("feature"))
        )
        for count_col in ("before", "after")
    )
    drift = (share_after - share_before) * F.log(safe_ratio(share_after, share_before))
    shares = share_before.alias("share_before"), share_after.alias("share_after")
    return counts.select("feature", "score", *shares, drift.alias("drift"))


def build_country_history(silver: DataFrame) -> DataFrame:
    """Build validity periods for each customer's country, with ``purchase_days`` per period."""
    lines_with_country = filter_dated_lines(silver).filter(F.col("country").isNotNull())
    return build_validity_periods(
        lines_with_country, "customer_id", "country", "purchase_days"
    )


def aggregate_monthly_purchases(silver: DataFrame) -> DataFrame:
    """Aggregate purchases by customer and ``month_start``, for months with a purchase.

    Windows over the result process one row per calendar month, however many lines a customer has.
    """
    return aggregate_purchases(
        filter_dated_lines(silver).withColumn("month_start", truncate_to_month()),
        "month_start",
    )


def build_month_end_snapshots(silver: DataFrame) -> DataFrame:
    """Compute each customer's RFM measures as of every month end since their first purchase."""
    monthly_totals = aggregate_monthly_purchases(silver)
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    month_before_next_purchase = F.add_months(
        F.lead("month_start").over(customer_window), -1
    )
    running_totals = monthly_totals.select(
        "customer_id",
        "month_start",
        "last_purchase",
        F.sum("frequency").over(customer_window).alias("frequency"),
        F.sum("monetary").over(customer_window).alias("monetary"),
        F.coalesce(
            month_before_next_purchase, max_subquery(monthly_totals, "month_start")
        ).alias("holds_until"),
    )
    snapshot_months = F.explode(
        dates_between(F.col("month_start"), F.col("holds_until"), "month")
    )
    return running_totals.withColumn("held_month", snapshot_months).select(
        "customer_id",
        F.last_day("held_month").alias("month_end"),
        F.datediff(F.last_day("held_month"), "last_purchase").alias("recency"),
        "frequency",
        "monetary",
    )
