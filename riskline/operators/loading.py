"""Turn current applications into loadable star tables plus a quarantine."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline import schemas
from riskline.functions.money import to_money, to_rate
from riskline.operators import star
from riskline.operators.ordering import ordinal
from riskline.session import work_root

# A current application cannot be loaded when one of these is missing.
REQUIRED = (
    ("customer_id", "customer_id_missing"),
    ("income_annual", "income_missing"),
    ("loan_amount", "loan_amount_missing"),
    ("interest_rate", "interest_rate_missing"),
    ("loan_term_months", "loan_term_missing"),
    ("application_id", "application_id_missing"),
    ("application_date", "application_date_missing"),
)
# Nor when one of these texts is longer than its warehouse column.
LIMITED = tuple(
    (column, width)
    for table in ("dim_customers", "fact_loan_applications") for column, width in schemas.MAX_LENGTH[table]
    if column not in ("customer_id", "loan_status")
)
# The feed's columns that decide whether an application can be loaded.
CHECKED_COLUMNS = (
    "nik", "income_annual", "loan_amount", "interest_rate", "loan_term_months", "application_date",
    "employment_type", "housing_status", "loan_purpose",
)


@dataclass
class StarLoad:
    customers: DataFrame
    credit: DataFrame
    fact: DataFrame
    quarantine: DataFrame
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Drop intermediate results kept in executor storage while staging."""
        for df in self.cached:
            df.unpersist()

    def tables(self) -> list[tuple[str, DataFrame]]:
        """Tables in load order: parents before children, quarantine last."""
        return [
            ("dim_customers", self.customers),
            ("dim_credit_history", self.credit),
            ("fact_loan_applications", self.fact),
            ("quarantine", self.quarantine),
        ]

    def star(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.customers, "dim_credit_history": self.credit,
                "fact_loan_applications": self.fact}


def typed(rows: DataFrame) -> DataFrame:
    """Money and rates, as far as ``rows`` has them, cast to the warehouse types (NaN and
    overflow become null)."""
    casts = {"income_annual": to_money, "total_debt": to_money, "loan_amount": to_money, "interest_rate": to_rate}
    return rows.withColumns({c: cast(c) for c, cast in casts.items() if c in rows.columns})


def quarantine_reasons() -> Column:
    missing = [F.when(F.col(c).isNull(), F.lit(r)) for c, r in REQUIRED]
    too_long = [F.when(F.char_length(c) > width, F.lit(f"{c}_too_long")) for c, width in LIMITED]
    return F.array_compact(F.array(*missing, *too_long))


def checked(rows: DataFrame) -> DataFrame:
    """Pseudonymised current applications, typed, with the ``reasons`` not to load them.
    Rows that carry their reasons already are not checked again."""
    if "reasons" in rows.columns:
        return rows
    return typed(rows).withColumn("reasons", quarantine_reasons())


def split_star(current: DataFrame, load_time: Column) -> StarLoad:
    """Split pseudonymised current applications into the star and a quarantine.

    Credit keys are numbered 1..n over the loadable rows in row_seq order; facts take
    the key of the credit row built from the same application.  ``current`` should be
    materialized (the load checkpoints it), best after :func:`checked`, as it is read
    several times.
    """
    marked = checked(current)
    loadable = marked.where(F.size("reasons") == 0)
    quarantine = marked.where(F.size("reasons") > 0).select("row_seq", "application_id", "reasons")
    # Credit rows and facts both read the keyed rows: keep them for the load.  Rows are
    # shuffled and kept as they are, so only with the columns of these two tables.
    used = {"row_seq", *schemas.DIM_CREDIT_HISTORY.names, *schemas.FACT_LOAN_APPLICATIONS.names}
    keyed = ordinal(loadable.select([c for c in loadable.columns if c in used]), ["row_seq"],
                    name="credit_history_id", materialize=False).persist()
    return StarLoad(new_customers(current, load_time), credit_table(keyed, load_time),
                    fact_table(keyed, load_time), quarantine, [keyed])


def new_customers(current: DataFrame, load_time: Column) -> DataFrame:
    """The customer dimension of the loadable applications among ``current``.  Only this
    table needs ages, whose median covers applications that cannot be loaded too."""
    loadable = checked(star.completed(current)).where(F.size("reasons") == 0)
    return star.customers(loadable).withColumn("created_at", load_time).select(schemas.DIM_CUSTOMERS.names)


def credit_table(keyed: DataFrame, load_time: Column, *also: str) -> DataFrame:
    """Credit-history rows, and columns ``also``, of applications that carry their
    ``credit_history_id``."""
    return keyed.withColumn("updated_at", load_time).select(*schemas.DIM_CREDIT_HISTORY.names, *also)


def fact_table(keyed: DataFrame, load_time: Column, *also: str) -> DataFrame:
    """Loan facts, and columns ``also``, of applications that carry their ``credit_history_id``."""
    return keyed.withColumns({
        "loan_term_months": F.col("loan_term_months").cast("int"),
        "loan_status": star.loan_status("is_default"),
        "created_at": load_time,
    }).select(*schemas.FACT_LOAN_APPLICATIONS.names, *also)


def merge_star(base: dict[str, DataFrame], current: DataFrame, load_time: Column) -> list[tuple[str, DataFrame]]:
    """The star ``base`` with the loadable applications among ``current`` upserted.

    A fact whose application is among them is replaced by its current version; other
    facts stay, repeats included.  An application keeps the credit row that only its own
    facts refer to; otherwise it gets a key above all existing ones, so that merging the
    same applications again changes nothing.  Customers already present stay as they are.
    ``current`` should be materialized, as it is read several times.
    """
    customers, credit, facts = (base[t] for t in schemas.STAR_TABLES)
    loadable = checked(current).where(F.size("reasons") == 0)
    owners = facts.where(F.col("credit_history_id").isNotNull()).groupBy("credit_history_id").agg(
        F.min("application_id").alias("application_id"), F.max("application_id").alias("_last"))
    owned = owners.where(F.col("application_id") == F.col("_last")).groupBy("application_id").agg(
        F.min("credit_history_id").alias("credit_history_id"))
    # Keys are found on two columns, so that whole applications are shuffled only once.
    work_root(current.sparkSession)
    matched = loadable.select("application_id", "row_seq").join(owned, "application_id", "left").checkpoint(eager=True)

    keys = credit.select("credit_history_id").unionByName(facts.select("credit_history_id"))
    highest = keys.agg(F.max("credit_history_id")).first()[0] or 0
    added = ordinal(matched.where(F.col("credit_history_id").isNull()), ["row_seq"], name="_position", materialize=False)
    added = added.withColumn("credit_history_id", F.col("_position") + highest).drop("_position")
    own_keys = matched.where(F.col("credit_history_id").isNotNull()).unionByName(added).drop("row_seq")
    keyed = loadable.join(own_keys, "application_id").checkpoint(eager=True)

    arrived = new_customers(current, load_time).join(customers, "customer_id", "left_anti")
    return [
        ("dim_customers", customers.unionByName(arrived)),
        ("dim_credit_history", credit.join(keyed, "credit_history_id", "left_anti")
            .unionByName(credit_table(keyed, load_time))),
        ("fact_loan_applications", facts.join(keyed, "application_id", "left_anti")
            .unionByName(fact_table(keyed, load_time))),
    ]


def load_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, violations): null or repeated primary keys, plus child rows whose
    non-null foreign key has no parent (counted on the child, once per relation)."""
    parts = {}
    for table, pk in schemas.PRIMARY_KEYS.items():
        df = tables[table]
        nulls = df.agg(F.count_if(F.col(pk).isNull()).alias("n"))
        dups = df.where(F.col(pk).isNotNull()).groupBy(pk).count().agg(
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n"))
        parts[table] = [nulls, dups]
    for _, child, ccol, parent, pcol in schemas.FOREIGN_KEYS:
        parents = tables[parent].select(F.col(pcol).alias(ccol)).where(F.col(ccol).isNotNull()).distinct()
        children = tables[child].where(F.col(ccol).isNotNull()).groupBy(ccol).agg(F.count("*").alias("n"))
        orphans = children.join(parents, ccol, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
        parts[child].append(orphans)
    out = None
    for table, counts in parts.items():
        total = counts[0]
        for c in counts[1:]:
            total = total.unionByName(c)
        row = total.agg(F.sum("n").cast("long").alias("violations")).select(
            F.lit(table).alias("table_name"), "violations")
        out = row if out is None else out.unionByName(row)
    return out
