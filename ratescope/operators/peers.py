"""Cities set against those most like them in wages and local economy.

Every city is compared with every other one, in blocks: a task holds two blocks of cities and keeps the nearest of one for each city of
the other, so no task and no broadcast holds the whole table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratescope.functions import ratio
from ratescope.operators.cities import CITY_KEYS, CITY_TABLE_SQL

# What makes two cities alike.
FIGURES: tuple[str, ...] = ("log_wage", "log_population", "log_density", "log_rent", "employed_pct", "unemployed_z", "log_lca")
PEERS = 10
_CELLS = 4_000_000  # distances held at a time
_NEAREST = "state string, city string, peer_state string, peer_city string, petitions long, approvals long, distance double"


def standardised(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each column less its mean, in sample standard deviations; 0 where it is constant."""
    moments = df.select(F.struct(*[F.struct(F.avg(c).alias("mean"), F.stddev_samp(c).alias("spread")).alias(c) for c in columns])).scalar()
    placed = df.withColumn("moments", moments)
    return placed.withColumns(
        {c: F.coalesce(ratio(F.col(c) - F.col(f"moments.{c}.mean"), F.col(f"moments.{c}.spread")), F.lit(0.0)) for c in columns}
    ).drop("moments")


def _nearest(count: int):
    """The ``count`` nearest cities of the second block for each city of the first, ties by name."""

    def run(cities: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values([*CITY_KEYS], ignore_index=True)
        place = {name: k for k, name in enumerate(zip(others["state"], others["city"]))}
        there, parts = others[[*FIGURES]].to_numpy(float), []
        step = max(1, _CELLS // max(1, len(others)))
        for at in range(0, len(cities) if len(others) else 0, step):
            part = cities.iloc[at : at + step]
            squares = np.zeros((len(part), len(others)))
            for here, figure in zip(part[[*FIGURES]].to_numpy(float).T, there.T):
                squares += (here[:, None] - figure) ** 2
            for row, name in enumerate(zip(part["state"], part["city"])):
                if name in place:
                    squares[row, place[name]] = np.inf
            near = np.argsort(squares, axis=1, kind="stable")[:, :count]
            row = np.repeat(np.arange(len(part)), near.shape[1])
            peer = others.iloc[near.ravel()]
            found = pd.DataFrame(
                {
                    "state": part["state"].to_numpy()[row], "city": part["city"].to_numpy()[row],
                    "peer_state": peer["state"].to_numpy(), "peer_city": peer["city"].to_numpy(),
                    "petitions": peer["total_petitions"].to_numpy(), "approvals": peer["total_approvals"].to_numpy(),
                    "distance": np.sqrt(squares[row, near.ravel()]),
                }
            )
            parts.append(found[np.isfinite(found["distance"])])
        return pd.concat(parts) if parts else pd.DataFrame(columns=[c.split()[0] for c in _NEAREST.split(", ")])

    return run


def peer_rates(city: DataFrame, count: int = PEERS, blocks: int = 16) -> DataFrame:
    """Each city's approval rate against that of its ``count`` nearest cities, in any state.

    Cities lacking one of ``FIGURES`` are left out. ``blocks`` sets how many parts the table is compared in, and changes no result.
    """
    known = city.dropna(subset=[*FIGURES])
    points = standardised(known.select(*CITY_KEYS, "total_petitions", "total_approvals", *FIGURES), FIGURES)
    points = points.withColumn("block", F.pmod(F.xxhash64(*CITY_KEYS), F.lit(blocks)).cast("int"))
    met = points.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    near = met.groupBy("block", "other").cogroup(met.toDF(*met.columns).groupBy("other", "block")).applyInPandas(_nearest(count), _NEAREST)
    order = Window.partitionBy(*CITY_KEYS).orderBy("distance", "peer_state", "peer_city")
    peers = (
        near.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= count)
        .groupBy(*CITY_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_peers"), ratio(F.sum("approvals"), F.sum("petitions")).alias("peer_rate"),
            F.max("distance").alias("farthest"),
        )
    )
    return known.join(peers, [*CITY_KEYS], "left").select(
        *CITY_KEYS, "total_petitions", "approval_rate", F.coalesce("n_peers", F.lit(0)).cast("bigint").alias("n_peers"), "peer_rate",
        (F.col("approval_rate") - F.col("peer_rate")).alias("gap"), "farthest",
    )


# Reference SQL (DuckDB).

_SCALED = ", ".join(f"coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_samp({c}) OVER (), 0), 0) AS z_{c}" for c in FIGURES)

# Each city against its ten nearest, all pairs measured.
PEER_CITY_RATES_SQL = f"""
WITH cities AS (SELECT *, {_SCALED} FROM ({CITY_TABLE_SQL}) WHERE {" AND ".join(f"{c} IS NOT NULL" for c in FIGURES)}),
pairs AS (
  SELECT a.state, a.city, b.total_petitions, b.total_approvals, sqrt({" + ".join(f"(a.z_{c} - b.z_{c}) ** 2" for c in FIGURES)}) AS distance,
    row_number() OVER (PARTITION BY a.state, a.city ORDER BY distance, b.state, b.city) AS place
  FROM cities a JOIN cities b ON (a.state, a.city) <> (b.state, b.city)
), peers AS (
  SELECT state, city, count(*) AS n_peers, sum(total_approvals)::DOUBLE / sum(total_petitions) AS peer_rate, max(distance) AS farthest
  FROM pairs WHERE place <= {PEERS} GROUP BY state, city
)
SELECT state, city, total_petitions, approval_rate, coalesce(n_peers, 0) AS n_peers, peer_rate, approval_rate - peer_rate AS gap, farthest
FROM cities LEFT JOIN peers USING (state, city)
"""
