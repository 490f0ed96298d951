"""Warehouse checks: declared constraints, foreign keys and leaks of personal data.

Parquet enforces neither keys nor NOT NULL nor text widths, so these checks are
queries.  Each table is scanned once for its null and width rules (one aggregate of
``count_if``), and once per primary key for duplicates (``groupBy(key).count()`` with
map-side combining, so a hot key costs one row per map task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline import schemas
from riskline.functions.text import strip_ws


def _rule_rows(table: str) -> list[tuple[str, str]]:
    """(rule, column) in declared order: not_null, unique, max_length."""
    rows = [("not_null", c) for c in schemas.NOT_NULL[table]]
    rows.append(("unique", schemas.PRIMARY_KEYS[table]))
    rows.extend(("max_length", c) for c, _ in schemas.MAX_LENGTH[table])
    return rows


def _table_checks(df: DataFrame, table: str) -> DataFrame:
    """One row for ``table``: its row count and the violation count of every rule.
    One scan for the null and width rules (and the row count) plus one aggregate per
    primary key for repeats."""
    counts = [F.count("*").alias("row_count")]
    counts += [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in schemas.NOT_NULL[table]]
    counts += [
        F.count_if(F.char_length(F.col(c)) > width).alias(f"max_length:{c}")
        for c, width in schemas.MAX_LENGTH[table]
    ]
    pk = schemas.PRIMARY_KEYS[table]
    dup = (
        df.where(F.col(pk).isNotNull()).groupBy(pk).count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias(f"unique:{pk}"))
    )
    return df.agg(*counts).crossJoin(dup)


def _stack_rules(wide: DataFrame, table: str) -> DataFrame:
    stack = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                 F.col(f"`{rule}:{col}`").cast("long").alias("violations"))
        for rule, col in _rule_rows(table)
    ])
    return wide.select(F.lit(table).alias("table_name"), F.inline(stack))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, column_name, violations) for every declared check, zeros kept."""
    return _union([_stack_rules(_table_checks(tables[t], t), t) for t in schemas.STAR_TABLES])


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """(relation, key_value, child_rows) for non-null child keys without a parent.

    Children and parents are counted per key in one aggregate: it holds each key once, where
    a join would hold, and sort, the keys of both sides."""
    parts = []
    for relation, child, ccol, parent, pcol in schemas.FOREIGN_KEYS:
        children = tables[child].select(F.col(ccol).alias("key"), F.lit(1).alias("child"))
        parents = tables[parent].select(F.col(pcol).alias("key"), F.lit(0).alias("child"))
        keys = children.unionAll(parents).where(F.col("key").isNotNull()).groupBy("key").agg(
            F.sum("child").alias("child_rows"), F.min("child").alias("_least"))
        parts.append(keys.where(F.col("_least") == 1).select(
            F.lit(relation).alias("relation"), F.col("key").cast("string").alias("key_value"), "child_rows"))
    return _union(parts)


def orphan_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, orphan_rows): rows with at least one orphaned non-null foreign key."""
    cust_ids = tables["dim_customers"].select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    credit_ids = (tables["dim_credit_history"].select("credit_history_id")
                  .where(F.col("credit_history_id").isNotNull()).distinct())
    known_c = cust_ids.withColumn("_c_ok", F.lit(True))
    known_h = credit_ids.withColumn("_h_ok", F.lit(True))
    credit = tables["dim_credit_history"].select("customer_id").join(known_c, "customer_id", "left")
    credit_orphans = credit.agg(
        F.count_if(F.col("customer_id").isNotNull() & F.col("_c_ok").isNull()).alias("orphan_rows"))
    fact = (tables["fact_loan_applications"].select("customer_id", "credit_history_id")
            .join(known_c, "customer_id", "left").join(known_h, "credit_history_id", "left"))
    fact_orphans = fact.agg(F.count_if(
        (F.col("customer_id").isNotNull() & F.col("_c_ok").isNull())
        | (F.col("credit_history_id").isNotNull() & F.col("_h_ok").isNull())).alias("orphan_rows"))
    spark = tables["dim_customers"].sparkSession
    none = spark.range(1).select(F.lit(0).cast("long").alias("orphan_rows"))
    return (
        none.select(F.lit("dim_customers").alias("table_name"), "orphan_rows")
        .unionByName(credit_orphans.select(F.lit("dim_credit_history").alias("table_name"), "orphan_rows"))
        .unionByName(fact_orphans.select(F.lit("fact_loan_applications").alias("table_name"), "orphan_rows"))
    )


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, constraint violations and orphaned rows per table, with a pass flag."""
    parts = []
    for t in schemas.STAR_TABLES:
        wide = _table_checks(tables[t], t)
        total = sum((F.col(f"`{rule}:{col}`") for rule, col in _rule_rows(t)), F.lit(0))
        parts.append(wide.select(F.lit(t).alias("table_name"), "row_count",
                                 total.cast("long").alias("constraint_violations")))
    report = _union(parts).join(orphan_row_counts(tables), "table_name")
    return report.withColumn("ok", (F.col("constraint_violations") == 0) & (F.col("orphan_rows") == 0))


PII_KINDS = ("nik", "name", "email")


def pii_leaks(raw: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(pii_kind, table_name, leaked_values): distinct trimmed raw values that equal the
    trimmed value of any string column of a warehouse table."""
    raw_values = raw.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("pii_kind"), strip_ws(k).alias("value")) for k in PII_KINDS
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    spark = raw.sparkSession
    per_table = []
    for table in schemas.STAR_TABLES:
        df = tables[table]
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if text_cols:
            per_table.append(df.select(F.lit(table).alias("table_name"),
                                       F.explode(F.array(*[strip_ws(c) for c in text_cols])).alias("value")))
    grid = spark.createDataFrame(
        [(k, t) for k in PII_KINDS for t in schemas.STAR_TABLES], "pii_kind string, table_name string")
    if not per_table:
        return grid.withColumn("leaked_values", F.lit(0).cast("long"))
    stored = per_table[0]
    for p in per_table[1:]:
        stored = stored.unionByName(p)
    stored = stored.where(F.col("value").isNotNull()).distinct()
    hits = raw_values.join(stored, "value").groupBy("pii_kind", "table_name").agg(
        F.count("*").alias("leaked_values"))
    return grid.join(hits, ["pii_kind", "table_name"], "left").select(
        "pii_kind", "table_name", F.coalesce(F.col("leaked_values"), F.lit(0)).cast("long").alias("leaked_values"))


def star_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared rule and every foreign key of the star as one result, so a
    validation gate runs one job: (table_name, rule, column_name, violations) with
    'foreign_key' rows counting child rows whose non-null key has no parent."""
    fk = foreign_key_orphans(tables).groupBy("relation").agg(F.sum("child_rows").alias("violations"))
    fk_rows = fk.select(
        F.split("relation", r"\.").getItem(0).alias("table_name"),
        F.lit("foreign_key").alias("rule"),
        F.split("relation", r"\.").getItem(1).alias("column_name"),
        F.col("violations").cast("long"),
    )
    return constraint_violations(tables).unionByName(fk_rows)
