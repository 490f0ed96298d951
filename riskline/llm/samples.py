"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DRAWS = 1 << 30


def sample_by_label(rows: DataFrame, label: str, per_label: int, *identity: Column) -> DataFrame:
    """About ``per_label`` rows of each label (all, if it has fewer), chosen by a hash of
    ``identity``; never more than twice that in all."""
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for key, n in counts.items() for x in (key, int(min(1.0, per_label / n) * _DRAWS))])
    drawn = F.pmod(F.xxhash64(*identity), F.lit(_DRAWS))
    return rows.where(drawn < share[F.col(label)]).limit(2 * per_label * len(counts))
