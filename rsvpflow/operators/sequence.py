"""Runs of a value along an ordering, per key, without sorting a key in one task.

Rows are range-partitioned on (key, ordering), so even a key holding a large
share of all rows is spread over many tasks, each holding a contiguous slice of
its sequence. Each task summarises its slices (first and last value, rows,
value changes inside the slice); the slices of a key, at most one per task, are
then stitched in task order, counting a change where one slice ends with a
different value than the next begins.
"""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Python workers need not have this package installed: its task code is
# shipped with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_SCHEMA = "k string, part int, first_v string, last_v string, n long, changes long"


def _slice_summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    carry = None
    for pdf in batches:
        if pdf.empty:
            continue
        k, v = pdf["k"], pdf["v"]
        seg = (k != k.shift()).cumsum()
        same_seg = seg == seg.shift()
        groups = pd.DataFrame({"seg": seg, "k": k, "v": v, "chg": ((v != v.shift()) & same_seg).astype("int64")})
        g = groups.groupby("seg", sort=True)
        summ = pd.DataFrame(
            {
                "k": g["k"].first(),
                "first_v": g["v"].first(),
                "last_v": g["v"].last(),
                "n": g.size().astype("int64"),
                "changes": g["chg"].sum().astype("int64"),
            }
        ).reset_index(drop=True)
        if carry is not None:
            if summ.loc[0, "k"] == carry["k"]:
                summ.loc[0, "changes"] += carry["changes"] + int(carry["last_v"] != summ.loc[0, "first_v"])
                summ.loc[0, "n"] += carry["n"]
                summ.loc[0, "first_v"] = carry["first_v"]
            else:
                summ = pd.concat([pd.DataFrame([carry]), summ], ignore_index=True)
        carry = summ.iloc[-1].to_dict()
        done = summ.iloc[:-1]
        if not done.empty:
            yield done.assign(part=part)[["k", "part", "first_v", "last_v", "n", "changes"]]
    if carry is not None:
        yield pd.DataFrame([carry]).assign(part=part)[["k", "part", "first_v", "last_v", "n", "changes"]]


def value_runs(rows: DataFrame, key: str, order: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Per ``key`` (non-null, text) with non-null ``value`` (text) ordered by
    ``order``: ``first_value``, ``last_value``, ``rows`` and ``changes``, the
    number of neighbouring rows whose values differ."""
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        rows.select(F.col(key).alias("k"), *order, F.col(value).alias("v"))
        .repartitionByRange(n, "k", *order)
        .sortWithinPartitions("k", *order)
        .select("k", "v")
    )
    slices = ranged.mapInPandas(_slice_summaries, SLICE_SCHEMA)
    w = Window.partitionBy("k").orderBy("part")
    stitched = slices.select(
        "*", F.when(F.lag("last_v").over(w) != F.col("first_v"), 1).otherwise(0).alias("edge")
    )
    return stitched.groupBy("k").agg(
        F.min_by("first_v", "part").alias("first_value"),
        F.max_by("last_v", "part").alias("last_value"),
        F.sum("n").cast("long").alias("rows"),
        (F.sum("changes") + F.sum("edge")).cast("long").alias("changes"),
    ).withColumnRenamed("k", key)
