"""Approximate and fitted reports checked against brute-force answers on the given tables."""

import numpy as np

from meteolake.queries import quality
from meteolake.queries.common import Tables
from tests.compare import duck


def _trusted(spark, tables):
    return Tables(spark, tables).trusted()


def test_quantiles_fall_in_rank_window(spark, sf_mid):
    got = quality.approx_temperature_quantiles(spark, sf_mid).toPandas()
    rows = _trusted(spark, sf_mid).select("fecha", "ciudad", "temperature_2m").toPandas()
    groups = {k: np.sort(g["temperature_2m"].to_numpy()) for k, g in rows.groupby(["fecha", "ciudad"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        values = groups[(r.fecha, r.ciudad)]
        n = len(values)
        assert r.n == n
        for q, answer in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            not_above = int(np.searchsorted(values, answer, side="right"))
            assert (q - 0.01) * n <= not_above <= (q + 0.01) * n + 1


def test_distinct_station_hours_within_five_percent(spark, sf_mid):
    got = {r["city"]: r for r in quality.approx_distinct_station_hours(spark, sf_mid).collect()}
    exact = duck(sf_mid).execute(
        """
        WITH l AS (
          SELECT lower(city) AS city, regexp_extract(path, '(^|/)st=?([0-9]+)(/|$)', 2) AS st,
                 trim(split_part(text, ',', 1)) AS t
          FROM raw_lines WHERE line_no > 0
        ), p AS (
          SELECT city, st, TRY_CAST(CASE WHEN length(t) = 19 THEN t || '+00:00' ELSE t END AS TIMESTAMPTZ) AS h
          FROM l WHERE regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)?')
        )
        SELECT city, count(*) AS lines, count(DISTINCT (st, h)) AS hours FROM p WHERE h IS NOT NULL GROUP BY city
        """
    ).fetchall()
    assert len(got) == len(exact)
    for city, lines, hours in exact:
        assert got[city]["lines"] == lines
        assert abs(got[city]["approx_hours"] - hours) <= 0.05 * hours


def test_regression_matches_least_squares(spark, sf_mid):
    got = {r["ciudad"]: r for r in quality.lead_blend_regression(spark, sf_mid).collect()}
    cols = ["ciudad", "temperature_2m"] + [f"temperature_2m_previous_day{k}" for k in range(1, 6)]
    rows = _trusted(spark, sf_mid).select(*cols).toPandas()
    fitted = 0
    for city, g in rows.groupby("ciudad"):
        if len(g) < 50:
            assert city not in got
            continue
        x = np.column_stack([np.ones(len(g)), g[cols[2:]].to_numpy()])
        y = g["temperature_2m"].to_numpy()
        w, *_ = np.linalg.lstsq(x, y, rcond=None)
        rmse = float(np.sqrt(np.mean((y - x @ w) ** 2)))
        r = got[city]
        assert r["n"] == len(g)
        assert np.allclose([r["intercept"], r["w1"], r["w2"], r["w3"], r["w4"], r["w5"]], w, rtol=1e-5, atol=1e-6)
        assert abs(r["rmse"] - rmse) <= 1e-6 * max(1.0, rmse)
        fitted += 1
    assert fitted == len(got)
