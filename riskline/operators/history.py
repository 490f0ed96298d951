"""What is known of a customer over time, from their applications in any order.

A customer may own a large share of all applications.  Everything is therefore brought
down to one row per customer and day first, so that the windows over a customer's history
sort no more rows than the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.money import to_money
from riskline.operators.defaults import counting_reports, reports_by_application
from riskline.settings import UNKNOWN_EMPLOYMENT

PROFILE = ("age", "income_annual", "employment_type", "housing_status")


def profile_history(applications: DataFrame) -> DataFrame:
    """Each customer's stretches of days with an unchanged profile, as ``valid_from`` and
    ``valid_to`` (the next stretch's first day; null for the last).

    The profile of a day is that of the latest application up to it (ties: greatest
    ``row_seq``).  A profile that returns later gets a stretch of its own.  Applications
    without a customer or a date are left out.
    """
    profile = F.struct(
        F.col("age").cast("int").alias("age"),
        to_money("income_annual").alias("income_annual"),
        F.coalesce("employment_type", F.lit(UNKNOWN_EMPLOYMENT)).alias("employment_type"),
        "housing_status",
    )
    known = applications.where(F.col("customer_id").isNotNull() & F.col("application_date").isNotNull())
    days = known.groupBy("customer_id", "application_date").agg(F.max_by(profile, "row_seq").alias("profile"))
    by_day = Window.partitionBy("customer_id").orderBy("application_date")
    changes = days.withColumn("_before", F.lag("profile").over(by_day)).where(~F.col("profile").eqNullSafe(F.col("_before")))
    return changes.select("customer_id", "profile.*", F.col("application_date").alias("valid_from"),
                          F.lead("application_date").over(by_day).alias("valid_to"))


def track_record(applications: DataFrame, reports: DataFrame) -> DataFrame:
    """What each application's customer had applied for, and defaulted on, as known before
    the day of the application.

    ``applications`` are current versions with ``customer_id`` and ``first_received``.  An
    earlier application is known from the later of its own date and the day it was first
    received, its default from the day it was first reported.  Adds ``prior_applications``,
    ``prior_defaults`` and ``days_since_previous``; all are null without a customer.
    """
    found = applications.join(reports_by_application(reports), "application_id", "left")
    known = F.greatest("application_date", F.to_date("first_received"))
    reported = F.to_date(F.array_min(F.transform(counting_reports(), lambda r: r["reported_at"])))
    facts = found.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "application_date", known.alias("_known"),
        F.when(reported.isNotNull(), F.greatest(known, reported)).alias("_defaulted"))
    # One event for the application's own day, which only asks, and one for each thing learnt.
    events = facts.select("customer_id", F.inline(F.array(
        F.struct(F.col("application_date").alias("day"), F.lit(0).alias("applied"), F.lit(0).alias("defaulted"),
                 F.lit(None).cast("date").alias("latest")),
        F.struct(F.col("_known").alias("day"), F.lit(1).alias("applied"), F.lit(0).alias("defaulted"),
                 F.col("application_date").alias("latest")),
        F.struct(F.col("_defaulted").alias("day"), F.lit(0).alias("applied"), F.lit(1).alias("defaulted"),
                 F.lit(None).cast("date").alias("latest")),
    ))).where(F.col("day").isNotNull())
    days = events.groupBy("customer_id", "day").agg(
        F.sum("applied").alias("applied"), F.sum("defaulted").alias("defaulted"), F.max("latest").alias("latest"))
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = days.select(
        "customer_id", F.col("day").alias("application_date"),
        F.coalesce(F.sum("applied").over(before), F.lit(0)).alias("prior_applications"),
        F.coalesce(F.sum("defaulted").over(before), F.lit(0)).alias("prior_defaults"),
        F.max("latest").over(before).alias("_latest"))
    return applications.join(past, ["customer_id", "application_date"], "left").withColumn(
        "days_since_previous", F.date_diff("application_date", "_latest")).drop("_latest")


def reidentification_risk(customers: DataFrame, attributes: tuple[str, ...] = PROFILE) -> DataFrame:
    """How many customers each combination of ``attributes`` singles out.

    One row per non-empty combination: ``attributes``, ``customers``, ``singled_out`` (with at
    least one row that looks like no other customer's) and ``smallest_group`` (fewest customers
    who share a look; null for an empty table).  Every row takes part in every combination, but
    equal looks of the same customer are merged before anything is counted.
    """
    looks = [[i for i in range(len(attributes)) if mask >> i & 1] for mask in range(1, 1 << len(attributes))]
    # The looks of a combination are kept apart from others' by its number, and each value is
    # kept as it is: nulls stay apart from texts that read the same.
    combinations = F.array(*[
        F.struct(F.lit(k).alias("k"), F.struct(*[
            (F.col(a) if i in look else F.lit(None).cast(customers.schema[a].dataType)).alias(a)
            for i, a in enumerate(attributes)]).alias("look"))
        for k, look in enumerate(looks)])
    known = customers.where(F.col("customer_id").isNotNull())
    seen = known.select("customer_id", *attributes).distinct().select("customer_id", F.inline(combinations)).distinct()
    groups = seen.groupBy("k", "look").agg(F.min("customer_id").alias("_first"), F.count("*").alias("_customers"))
    alone = F.when(F.col("_customers") == 1, F.col("_first"))
    risk = groups.groupBy("k").agg(F.count_distinct(alone).alias("singled_out"), F.min("_customers").alias("smallest_group"))
    names = customers.sparkSession.createDataFrame(
        [(k, ",".join(attributes[i] for i in look)) for k, look in enumerate(looks)], "k int, attributes string")
    total = known.agg(F.count_distinct("customer_id").alias("customers"))
    return names.join(F.broadcast(risk), "k", "left").crossJoin(F.broadcast(total)).select(
        "attributes", "customers", F.coalesce("singled_out", F.lit(0)).alias("singled_out"), "smallest_group")
