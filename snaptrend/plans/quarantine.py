"""Quality gate over raw snapshot files: what can't be read, and records that are broken or have no data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrend.operators.parse import BAD_FILE
from snaptrend.plans.silver import prepare
from snaptrend.plans.specs import TableSpec


def faulty_records(raw: DataFrame, specs: Iterable[TableSpec]) -> DataFrame:
    """One row per fault in the raw files of ``specs``: file_path, kind, record_id, reason and the record's JSON text.

    Reasons: ``bad_file`` (not one valid JSON document), ``not_an_object`` (of an entry or element) and ``no_data``
    (failed look-ups, and records without the count that they are collected for). A fault stops nothing else.
    """
    found = None
    for spec in specs:
        rows = spec.transform(prepare(raw, spec.source, spec.kind), faults=True).where("fault is not null")
        whole = F.col("fault") == BAD_FILE
        faults = rows.select(
            "file_path", F.lit(spec.kind).alias("kind"), F.when(~whole, F.col(spec.keys[0])).alias("record_id"),
            F.col("fault").alias("reason"), F.when(~whole, F.col("record")).alias("record"))
        found = faults if found is None else found.unionByName(faults)
    return found
