"""Portfolio analytics: KPIs, distributions, cohorts, months on book and vintages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kpis(view: DataFrame) -> DataFrame:
    """applications, non-performing-loan rate by count (percent) and mean loan amount.
    Empty input gives 0, 0.0, 0.0; rows without any amount give a null mean."""
    agg = view.agg(
        F.count("*").alias("applications"),
        F.sum(F.when(F.col("is_default") == 1, 1).otherwise(0)).alias("_defaults"),
        F.sum(F.col("loan_amount").cast("decimal(38,2)")).alias("_amount"),
        F.count("loan_amount").alias("_amounts"),
    )
    return agg.select(
        "applications",
        F.when(F.col("applications") == 0, F.lit(0.0))
        .otherwise(F.col("_defaults").cast("double") * 100.0 / F.col("applications")).alias("npl_rate_pct"),
        F.when(F.col("applications") == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.col("_amount").cast("double"), F.col("_amounts").cast("double")))
        .alias("avg_loan_amount"),
    )


def score_distribution(view: DataFrame) -> DataFrame:
    return (
        view.where(F.col("bureau_score").isNotNull())
        .groupBy("bureau_score")
        .agg(F.count("*").alias("applications"))
        .orderBy("bureau_score")
    )


def _bin_start(col: str, width) -> F.Column:
    """Start of the bin of width ``width`` holding the value, by exact integer floor
    division on cents (a decimal quotient could be rounded to a coarser scale)."""
    cents = (F.col(col).cast("decimal(25,2)") * 100).cast("long")
    step = F.lit(int(round(float(width) * 100))).cast("long")
    k = (cents - F.pmod(cents, step)) / step
    return (k.cast("long") * step).cast("decimal(27,0)") / 100


def income_loan_profile(view: DataFrame, income_bin_width=10_000_000, loan_bin_width=5_000_000) -> DataFrame:
    """Row counts per (income bin, loan bin, default flag), with exact decimal bins."""
    rows = view.where(
        F.col("income_annual").isNotNull() & F.col("loan_amount").isNotNull() & F.col("is_default").isNotNull()
    )
    return rows.groupBy(
        _bin_start("income_annual", income_bin_width).cast("decimal(25,2)").alias("income_bin_start"),
        _bin_start("loan_amount", loan_bin_width).cast("decimal(25,2)").alias("loan_bin_start"),
        F.col("is_default"),
    ).agg(F.count("*").alias("applications"))


def customer_concentration(fact: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` customers by total loan amount: (customer_id, applications, exposure,
    share_of_exposure), largest first.  The share is of all loans, also those without a
    known customer.  Per-customer totals aggregate map-side (a
    customer with a large share of all loans costs one partial row per task), and the
    top-k keeps ``top`` rows per partition before the final merge."""
    known = fact.where(F.col("customer_id").isNotNull())
    per_customer = known.groupBy("customer_id").agg(
        F.count("*").alias("applications"),
        F.sum(F.col("loan_amount").cast("decimal(38,2)")).alias("exposure"))
    total = fact.agg(F.sum(F.col("loan_amount").cast("decimal(38,2)")).alias("_total"))
    ranked = per_customer.orderBy(F.desc_nulls_last("exposure"), "customer_id").limit(top)
    return ranked.crossJoin(F.broadcast(total)).select(
        "customer_id", "applications", F.col("exposure").cast("double").alias("exposure"),
        F.try_divide(F.col("exposure").cast("double"), F.col("_total").cast("double")).alias("share_of_exposure"),
    )


def with_cohort(df: DataFrame, date_col: str = "application_date") -> DataFrame:
    return df.withColumn("cohort_month", F.trunc(date_col, "month"))


def cohort_originations(current: DataFrame) -> DataFrame:
    """Loans, exposure, defaults and default rate per application month."""
    return (
        with_cohort(current)
        .groupBy("cohort_month")
        .agg(
            F.count("*").alias("loans"),
            F.sum("loan_amount").alias("exposure"),
            F.sum(F.when(F.col("is_default") == 1, 1).otherwise(0)).cast("long").alias("defaults"),
        )
        .withColumn("default_rate", F.col("defaults") / F.col("loans"))
    )


def months_between_calendar(later: str, earlier: str) -> F.Column:
    return (F.year(later) * 12 + F.month(later)) - (F.year(earlier) * 12 + F.month(earlier))


def classify_default_reports(reports: DataFrame, current: DataFrame) -> DataFrame:
    """Each distinct report with its status: 'unknown_application', 'before_application',
    'counted' (earliest default_date of its application, ties by earliest reported_at)
    or 'superseded'.

    The earliest report per application comes from an aggregate (partial aggregation
    keeps an application with very many reports cheap) joined back on the key.
    """
    apps = current.select("application_id", "application_date")
    distinct = reports.distinct()
    joined = distinct.join(apps, "application_id", "left")
    eligible = joined.where(
        F.col("application_date").isNotNull() & (F.col("default_date") >= F.col("application_date"))
    )
    first = eligible.groupBy("application_id").agg(
        F.min(F.struct("default_date", "reported_at", "days_past_due")).alias("_first")
    )
    marked = joined.join(first, "application_id", "left")
    this = F.struct("default_date", "reported_at", "days_past_due")
    status = (
        F.when(F.col("application_date").isNull(), F.lit("unknown_application"))
        .when(F.col("default_date") < F.col("application_date"), F.lit("before_application"))
        .when(this == F.col("_first"), F.lit("counted"))
        .otherwise(F.lit("superseded"))
    )
    return marked.withColumn("status", status)


def default_mob(reports: DataFrame, current: DataFrame) -> DataFrame:
    """Months on book at the earliest counting default of each defaulted application."""
    apps = current.select("application_id", "application_date")
    counting = reports.select("application_id", "default_date").join(apps, "application_id").where(
        F.col("default_date") >= F.col("application_date")
    )
    first = counting.groupBy("application_id", "application_date").agg(
        F.min("default_date").alias("default_date")
    )
    mob = F.greatest(months_between_calendar("default_date", "application_date"), F.lit(1))
    return first.withColumn("default_mob", mob.cast("int"))


def cohort_sizes(current: DataFrame, segments: tuple[str, ...] = ()) -> DataFrame:
    return with_cohort(current.select("application_date", *segments)).groupBy("cohort_month", *segments).agg(
        F.count("*").alias("cohort_size"))


def default_counts(current: DataFrame, mobs: DataFrame, max_mob: int = 4,
                   segments: tuple[str, ...] = ()) -> DataFrame:
    """(cohort_month, [segments], mob, defaults): defaulted applications per cohort
    and months on book at default, for mob 1..max_mob."""
    apps = with_cohort(current.select("application_id", "application_date", *segments))
    return (
        apps.join(mobs.select("application_id", "default_mob"), "application_id")
        .where(F.col("default_mob") <= max_mob)
        .groupBy("cohort_month", *segments, F.col("default_mob").alias("mob"))
        .agg(F.count("*").alias("defaults"))
    )


def vintage_from_counts(sizes: DataFrame, counts: DataFrame, max_mob: int = 4, as_of=None,
                        segments: tuple[str, ...] = ()) -> DataFrame:
    """Cumulative default rates from cohort sizes and (cohort, [segments], mob, defaults)
    counts.  The accumulating window is partitioned by cohort (and segment) and runs
    over max_mob rows each.  Segments match null-safely: a null segment is a segment."""
    keys = ["cohort_month", *segments]
    grid = sizes.withColumn("mob", F.explode(F.sequence(F.lit(1), F.lit(max_mob)))).alias("g")
    found = counts.select(*keys, "mob", "defaults").alias("c")
    on = [F.col(f"g.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys + ["mob"]]
    cells = grid.join(found, on, "left").select("g.*", F.col("c.defaults").alias("defaults"))
    w = Window.partitionBy(*keys).orderBy("mob").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("defaulted", F.sum(F.coalesce("defaults", F.lit(0))).over(w).cast("long"))
    out = cells.withColumn("cum_default_rate", F.col("defaulted") / F.col("cohort_size"))
    if as_of is not None:
        cell_end = F.last_day(F.add_months("cohort_month", F.col("mob")))
        open_cell = cell_end > F.lit(as_of).cast("date")
        out = out.withColumns({
            "defaulted": F.when(~open_cell, F.col("defaulted")),
            "cum_default_rate": F.when(~open_cell, F.col("cum_default_rate")),
        })
    return out.select("cohort_month", *segments, F.col("mob").cast("int"), "cohort_size", "defaulted",
                      "cum_default_rate")


def vintage_curve(current: DataFrame, mobs: DataFrame, max_mob: int = 4, as_of=None) -> DataFrame:
    """Cumulative default rate per cohort for months on book 1..max_mob.

    ``mobs`` holds (application_id, default_mob).  With ``as_of``, cells whose calendar
    month (cohort month plus mob months) ends after it are null: not yet observable.
    """
    return vintage_from_counts(cohort_sizes(current), default_counts(current, mobs, max_mob), max_mob, as_of)


def segmented_vintage_curve(current: DataFrame, mobs: DataFrame, segments: tuple[str, ...],
                            max_mob: int = 4, as_of=None) -> DataFrame:
    """The vintage curve per cohort and segment (for example the intake channel)."""
    return vintage_from_counts(cohort_sizes(current, segments), default_counts(current, mobs, max_mob, segments),
                               max_mob, as_of, segments)
