"""Pseudonymisation and masking against hand-checked vectors.  All names, e-mail
addresses and IDs below are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from riskline.functions.privacy import mask_email, mask_name, pseudonym
from riskline.operators.privacy import anonymize

HASH_12345 = "e4f966ba352ded54a9c19067bb0f8bd63254229ebf1cac800a6472eaf6ef3239"


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_pseudonym_vectors(spark):
    got = one_col(spark, ["12345", " 12345\t", " 12345\n", None, "", " \t", "12 345"],
                  lambda c: pseudonym(c, "test-salt"))
    assert got[:3] == [HASH_12345] * 3
    assert got[3:6] == [None, None, None]
    assert got[6] != HASH_12345


def test_pseudonym_requires_salt(spark):
    with pytest.raises(ValueError):
        pseudonym(F.col("v"), "")


@pytest.mark.parametrize("raw, masked", [
    (None, "Unknown"), ("", "Unknown"), ("  \t", "Unknown"),
    ("A", "A*"), ("Al", "A*"), ("Ana", "A*a"),
    ("Maria  de\tSouza", "M***a d* S***a"),
    (" Zoë Ng\n", "Z*ë N*"),
    ("ANA", "A*A"),
    ("x\u001fy", "x* y*"),
])
def test_mask_name(spark, raw, masked):
    assert one_col(spark, [raw], mask_name) == [masked]


@pytest.mark.parametrize("raw, masked", [
    (None, "hidden@example.invalid"), ("  ", "hidden@example.invalid"),
    ("a@x.org", "a*@x.org"), ("ab@x.org", "a*@x.org"),
    ("  alice@x.org ", "a***e@x.org"),
    ("@x.org", "invalid_email@mask.id"), ("alice@", "invalid_email@mask.id"),
    ("alice", "invalid_email@mask.id"),
    ("ab@c@d", "a*@c@d"),
    ("abc@x.org\nrest", "a*c@x.org"),
    ("a@\nx.org", "invalid_email@mask.id"),
])
def test_mask_email(spark, raw, masked):
    assert one_col(spark, [raw], lambda c: mask_email(c, "hidden@example.invalid")) == [masked]


def test_anonymize_keeps_other_columns_and_drops_nik(spark):
    df = spark.createDataFrame([(1, "12345", "Ana Lima", None, 30)],
                               "row_seq long, nik string, name string, email string, age int")
    out = anonymize(df, "test-salt")
    assert out.columns == ["row_seq", "customer_id", "name", "email", "age"]
    assert out.first().asDict() == {"row_seq": 1, "customer_id": HASH_12345, "name": "A*a L**a",
                                    "email": "hidden@example.invalid", "age": 30}
    assert anonymize(df.drop("nik"), "s").columns == ["row_seq", "name", "email", "age"]
