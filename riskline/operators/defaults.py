"""When loans default: months on book, vintage curves and their projection, survival.

A default report counts for an application when its default date is not before the
application date.  Loans find their reports by one join; everything after that works on
counts per cohort, so its size follows the number of months and not the number of loans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.operators.portfolio import months_between_calendar


def reports_by_application(reports: DataFrame) -> DataFrame:
    """(application_id, reports): each application's distinct default dates with the time
    they were first reported.  A list never outgrows the calendar, however often an
    application is reported."""
    dates = reports.groupBy("application_id", "default_date").agg(F.min("reported_at").alias("reported_at"))
    return dates.groupBy("application_id").agg(
        F.collect_list(F.struct("default_date", "reported_at")).alias("reports"))


def counting_reports(reports: str = "reports", application_date: str = "application_date") -> Column:
    """Those of an application's ``reports`` that count for it; null without any report."""
    return F.filter(reports, lambda r: r["default_date"] >= F.col(application_date))


def with_default_month(current: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``cohort_month`` and ``default_mob``, the months on book at the earliest counting
    default (at least 1; null for a loan that did not default).

    Both sides are grouped by application before they meet, so the join needs no further
    shuffle of the loans.
    """
    dated = current.join(reports_by_application(reports), "application_id", "left")
    first = F.array_min(F.transform(counting_reports(), lambda r: r["default_date"]))
    mob = F.when(F.col("_default").isNotNull(),
                 F.greatest(months_between_calendar("_default", "application_date"), F.lit(1)))
    return dated.withColumn("_default", first).withColumns({
        "cohort_month": F.trunc("application_date", "month"), "default_mob": mob.cast("int"),
    }).drop("_default", "reports")


def _defaulted_by(max_mob: int) -> list[Column]:
    return [F.count_if(F.col("default_mob") <= mob) for mob in range(1, max_mob + 1)]


def _ends_by(mob: Column | int, as_of: Column) -> Column:
    """Whether the calendar month ``mob`` months after the cohort's has ended by ``as_of``."""
    return F.last_day(F.add_months("cohort_month", mob)) <= as_of


def vintage_cells(loans: DataFrame, max_mob: int = 4, as_of=None, segments: tuple[str, ...] = ()) -> DataFrame:
    """Cumulative default rate per cohort (and segment) for months on book 1..max_mob, from
    loans with their default month: one aggregate, one row per cohort.  With ``as_of``,
    cells whose month ends after it are null: not yet observable."""
    cohorts = loans.groupBy("cohort_month", *segments).agg(
        F.count("*").alias("cohort_size"), F.array(*_defaulted_by(max_mob)).alias("_defaulted"))
    cells = cohorts.select("cohort_month", *segments, "cohort_size", F.posexplode("_defaulted").alias("_place", "defaulted"))
    cells = cells.withColumn("mob", F.col("_place") + 1)
    if as_of is not None:
        observed = _ends_by(F.col("mob"), F.lit(as_of).cast("date"))
        cells = cells.withColumn("defaulted", F.when(observed, F.col("defaulted")))
    return cells.select("cohort_month", *segments, "mob", "cohort_size", "defaulted",
                        (F.col("defaulted") / F.col("cohort_size")).alias("cum_default_rate"))


def _as_of(as_of) -> Column:
    """The given day, or the last day of the latest cohort's month.  To be used on counts per
    cohort: the window reads them all."""
    if as_of is not None:
        return F.lit(as_of).cast("date")
    return F.last_day(F.max("cohort_month").over(Window.partitionBy()))


def project_vintages(loans: DataFrame, max_mob: int = 4, as_of=None) -> DataFrame:
    """The vintage curve with its open cells filled in by development factors.

    A month's factor is how much the defaults of all cohorts observed in it grew over the
    month before (in month 1: over the cohorts' sizes).  An open cell is the cell before it
    times the factor, at most the cohort's size; it is null where no cohort tells the factor.
    """
    months = range(1, max_mob + 1)
    names = [f"_defaulted_{mob}" for mob in months]
    cohorts = loans.where(F.col("cohort_month").isNotNull()).groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size"), *[c.alias(n) for c, n in zip(_defaulted_by(max_mob), names)])
    cohorts = cohorts.withColumn("_as_of", _as_of(as_of))
    cohorts = cohorts.withColumns({n: F.when(_ends_by(mob, F.col("_as_of")), F.col(n)) for mob, n in zip(months, names)})

    everything = Window.partitionBy()   # one row per cohort
    factors = {}
    for mob, name, before in zip(months, names, ["cohort_size", *names]):
        base = F.sum(F.when(F.col(name).isNotNull(), F.col(before))).over(everything)
        factors[f"_factor_{mob}"] = F.try_divide(F.sum(name).over(everything).cast("double"), base.cast("double"))
    cohorts = cohorts.withColumns(factors)

    before = "cohort_size"
    for mob, name in zip(months, names):
        grown = F.col(before) * F.col(f"_factor_{mob}")
        open_cell = F.when(grown.isNotNull(), F.least(grown, F.col("cohort_size").cast("double")))
        before = f"_projected_{mob}"
        cohorts = cohorts.withColumn(before, F.coalesce(F.col(name).cast("double"), open_cell))
    cells = F.array(*[
        F.struct(F.lit(mob).alias("mob"), F.col(name).isNull().alias("projected"), F.col(f"_projected_{mob}").alias("defaulted"))
        for mob, name in zip(months, names)])
    return cohorts.select("cohort_month", "cohort_size", F.inline(cells)).select(
        "cohort_month", "mob", "cohort_size", "projected", "defaulted",
        (F.col("defaulted") / F.col("cohort_size")).alias("cum_default_rate"))


def survival(loans: DataFrame, group: str, as_of=None) -> DataFrame:
    """Product-limit estimate of surviving each month on book without default, per ``group``.

    A loan is observed for the whole calendar months after its application's month that
    have ended by ``as_of``.  It counts until it defaults or is no longer observed.  One row
    per month in which loans of the group default.
    """
    counts = loans.groupBy(group, "cohort_month", "default_mob").agg(F.count("*").alias("_loans"))
    counts = counts.withColumn("_open_month", F.trunc(F.date_add(_as_of(as_of), 1), "month"))
    observed = months_between_calendar("_open_month", "cohort_month") - 1
    counts = counts.withColumn("_observed", observed)
    defaulted = F.coalesce(F.col("default_mob") <= F.col("_observed"), F.lit(False))
    left = counts.select(
        group, F.when(defaulted, F.col("default_mob")).otherwise(F.col("_observed")).cast("int").alias("mob"),
        "_loans", F.when(defaulted, F.col("_loans")).otherwise(0).alias("_defaults"))
    months = left.groupBy(group, "mob").agg(F.sum("_loans").alias("_loans"), F.sum("_defaults").alias("defaults"))
    at_risk = F.sum("_loans").over(Window.partitionBy(group).orderBy(F.desc("mob")))
    steps = months.withColumn("at_risk", at_risk).where("defaults > 0")
    so_far = Window.partitionBy(group).orderBy("mob").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = F.product(1 - F.col("defaults") / F.col("at_risk")).over(so_far)
    return steps.select(group, "mob", "at_risk", "defaults", kept.alias("survival"))


def apply_reports(facts: DataFrame, reports: DataFrame) -> DataFrame:
    """``facts`` with every loan marked as defaulted that a report counts for.

    A report counts when one does that is as late as any of the application's, so only the
    latest default date of each application is joined.  Other facts stay as they are.
    """
    latest = reports.groupBy("application_id").agg(F.max("default_date").alias("_latest"))
    counts = F.col("_latest") >= F.col("application_date")
    return facts.join(latest, "application_id", "left").withColumns({
        "loan_status": F.when(counts, F.lit("Default")).otherwise(F.col("loan_status")),
        "is_default": F.when(counts, F.lit(1)).otherwise(F.col("is_default")),
    }).select(facts.columns)


def unmatched_reports(facts: DataFrame, reports: DataFrame) -> DataFrame:
    """The distinct reports that count for no fact, to be tried again after later loads."""
    earliest = facts.groupBy("application_id").agg(F.min("application_date").alias("_earliest"))
    found = reports.distinct().join(earliest, "application_id", "left")
    counts = F.coalesce(F.col("default_date") >= F.col("_earliest"), F.lit(False))
    return found.where(~counts).select(reports.columns)
