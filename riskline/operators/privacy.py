"""Table-level anonymisation of application rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.privacy import mask_email, mask_name, pseudonym
from riskline.settings import DEFAULT_EMAIL_PLACEHOLDER


def anonymize(df: DataFrame, salt: str, email_placeholder: str = DEFAULT_EMAIL_PLACEHOLDER) -> DataFrame:
    """Hash ``nik`` into ``customer_id`` (taking nik's place) and mask ``name`` and
    ``email`` in place.  Only columns that are present are treated; every other column
    passes through unchanged.  One projection, no shuffle."""
    out = []
    for name in df.columns:
        if name == "nik":
            out.append(pseudonym("nik", salt).alias("customer_id"))
        elif name == "name":
            out.append(mask_name("name").alias("name"))
        elif name == "email":
            out.append(mask_email("email", email_placeholder).alias("email"))
        else:
            out.append(F.col(name))
    return df.select(*out)
