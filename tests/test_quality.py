"""Warehouse checks on small stars."""

from __future__ import annotations

from riskline import schemas
from riskline.operators.quality import foreign_key_orphans


def test_orphans_are_counted_without_joining_both_sides(spark, capsys):
    def table(name: str, *rows: dict):
        schema = schemas.TABLE_SCHEMAS[name]
        return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)

    tables = {
        "dim_customers": table("dim_customers", {"customer_id": "a"}, {"customer_id": "a"}, {"customer_id": None}),
        "dim_credit_history": table("dim_credit_history", *[{"credit_history_id": i, "customer_id": c} for i, c in enumerate("abb")]),
        "fact_loan_applications": table("fact_loan_applications", {"credit_history_id": 2, "customer_id": "a"},
                                        {"credit_history_id": 9}, {"customer_id": "c"}),
    }
    orphans = foreign_key_orphans(tables)
    assert sorted(map(tuple, orphans.collect())) == [
        ("dim_credit_history.customer_id", "b", 2),
        ("fact_loan_applications.credit_history_id", "9", 1),
        ("fact_loan_applications.customer_id", "c", 1),
    ]
    orphans.explain()
    assert "Join" not in capsys.readouterr().out
