"""Forecast skill: how far earlier runs were from the base value, and how to blend them.

Every report aggregates wide first (one pass over the trusted rows, partial
aggregation map-side, one shuffle of per-group buffers) and only then
reshapes the small result to one row per lead with ``unpivot``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.schema import FAMILIES, TEMPERATURE


def lead_error(trusted: DataFrame) -> DataFrame:
    """Per (ciudad, family, lead): n, mae = mean |lead - base|, bias = mean (lead - base)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    pairs = []
    for f in FAMILIES:
        for k in range(1, f.max_lead + 1):
            d = F.col(f.column(k)) - F.col(f.base)
            tag = f"{f.name}_{k}"
            aggs += [F.avg(F.abs(d)).alias(f"mae_{tag}"), F.avg(d).alias(f"bias_{tag}")]
            pairs.append((f.name, k, tag))
    wide = trusted.groupBy("ciudad").agg(*aggs)
    stacked = wide.select(
        "ciudad",
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("family"),
                        F.lit(k).alias("lead"),
                        F.col(f"mae_{tag}").alias("mae"),
                        F.col(f"bias_{tag}").alias("bias"),
                    )
                    for name, k, tag in pairs
                ]
            )
        ).alias("e"),
    )
    return stacked.select("ciudad", "e.family", F.col("e.lead").cast("int").alias("lead"), "n", "e.mae", "e.bias")


def lead_error_daily(trusted: DataFrame, family=TEMPERATURE) -> DataFrame:
    """Per (fecha, ciudad, lead): n, mae and max_abs of |lead value - base| for one family."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for k in range(1, family.max_lead + 1):
        d = F.abs(F.col(family.column(k)) - F.col(family.base))
        aggs += [F.avg(d).alias(f"mae_{k}"), F.max(d).alias(f"max_{k}")]
    wide = trusted.groupBy("fecha", "ciudad").agg(*aggs)
    stacked = wide.select(
        "fecha",
        "ciudad",
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("lead"), F.col(f"mae_{k}").alias("mae"), F.col(f"max_{k}").alias("max_abs")
                    )
                    for k in range(1, family.max_lead + 1)
                ]
            )
        ).alias("e"),
    )
    return stacked.select("fecha", "ciudad", F.col("e.lead").cast("int").alias("lead"), "n", "e.mae", "e.max_abs")


def temperature_quantiles(trusted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (fecha, ciudad): n and approximate 10th, 50th and 90th percentiles of temperature.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error at
    most 1/accuracy), merged map-side before the shuffle.
    """
    q = F.percentile_approx(TEMPERATURE.base, [0.1, 0.5, 0.9], accuracy)
    return trusted.groupBy("fecha", "ciudad").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "fecha",
        "ciudad",
        "n",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


FEATURES = [TEMPERATURE.column(k) for k in range(1, TEMPERATURE.max_lead + 1)]
LABEL = TEMPERATURE.base


def _gram_aggs(features: list[str], label: str) -> list:
    """Sums of the normal equations: X'X over [1, features], X'y and y'y."""
    xs = [F.lit(1.0)] + [F.col(c) for c in features]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(xs[i] * F.col(label)).alias(f"xy_{i}"))
    aggs.append(F.sum(F.col(label) * F.col(label)).alias("yy"))
    return aggs


def _solve(features: list[str]):
    p = len(features) + 1

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            xtx = np.empty((p, p))
            for i in range(p):
                for j in range(i, p):
                    xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"]
            xty = np.array([r[f"xy_{i}"] for i in range(p)])
            w, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
            sse = max(float(r["yy"] - 2 * w @ xty + w @ xtx @ w), 0.0)
            out.append([r["ciudad"], int(r["n"]), *[float(v) for v in w], float(np.sqrt(sse / r["n"]))])
        cols = ["ciudad", "n", "intercept", *[f"w{k}" for k in range(1, p)], "rmse"]
        return pd.DataFrame(out, columns=cols)

    return solve


def lead_blend_regression(trusted: DataFrame, min_rows: int = 50, features: list[str] = FEATURES,
                          label: str = LABEL) -> DataFrame:
    """Per city with at least ``min_rows`` rows: OLS of the base temperature on the earlier runs.

    The rows are reduced in Spark to the normal-equation sums per city (a
    partial, skew-proof aggregate); only those few numbers per city reach
    the pandas step that solves the small linear system.
    """
    sums = trusted.groupBy("ciudad").agg(*_gram_aggs(features, label)).where(F.col("n") >= min_rows)
    schema = "ciudad STRING, n BIGINT, intercept DOUBLE, " + ", ".join(
        f"w{k} DOUBLE" for k in range(1, len(features) + 1)
    ) + ", rmse DOUBLE"
    return sums.groupBy("ciudad").applyInPandas(_solve(features), schema)
