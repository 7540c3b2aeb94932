"""Small edge-case datasets for every input table. All data, including malformed text, is synthetic."""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from airshed.schema import MODEL_FEATURES, POLLUTION
from tests.support import at, table

QUOTED_CITY = 'Port "Nine", Süd 市'
LAST_HOUR = 1_272
INVALID_PAYLOADS = (
    None,
    "",
    '{"cut": [1,',
    "<html>busy</html>",
    '{"error": true}',
    "[]",
    "{} trailing",
)


def _build_sites() -> list[dict]:
    sites = [
        ("Alpha", "AA", 19_800),
        (QUOTED_CITY, "AA", -34_200),
        ("Burst", "BB", None),
        ("Silent", "CC", 0),
    ]
    return [
        {
            "city": city,
            "country": country,
            "latitude": 1.5,
            "longitude": -2.5,
            "utc_offset_seconds": offset,
        }
        for city, country, offset in sites
    ]


def _build_readings(rng: random.Random) -> list[dict]:
    def build_reading(
        city: str, hour: float, delay: float = 0.1, **overrides: float | None
    ) -> dict:
        aqi = min(5, max(1, round(3 + 2 * math.sin(hour / 40) + rng.gauss(0, 0.4))))
        measures = {name: 10 * aqi + rng.expovariate(0.2) for name in POLLUTION}
        measures |= {
            name: rng.uniform(1, 90)
            for name in ("temperature", "humidity", "pressure", "wind_speed")
        }
        bad_values = {
            name: rng.choice([None, math.nan, 0.0, -1.0])
            for name in measures
            if rng.random() < 0.05
        }
        timestamps = {"timestamp": at(hour), "ingested_at": at(hour + delay)}
        return {
            "city": city,
            **timestamps,
            **measures,
            "aqi": float(aqi),
            **bad_values,
            **overrides,
        }

    def build_series(city: str, count: int, **overrides: float | None) -> list[dict]:
        return [
            build_reading(city, LAST_HOUR - 3 * lag, **overrides)
            for lag in range(count)
        ]

    rows = [
        *build_series("Alpha", 420),
        *build_series(QUOTED_CITY, 70, pressure=1015.1, so2=None),
        *build_series("alpha", 23, aqi=4.25),
        *build_series("Alpha ", 2),
        *build_series("", 3),
        *build_series("two\nlines", 1, aqi=5.0),
        *build_series("Hollow", 5, aqi=0.0),
        *build_series("Unknown", 5, aqi=math.nan),
        *(
            build_reading("Burst", 1_250 + offset_ms / 3_600_000)
            for offset_ms in range(300)
        ),
        # A multi-week outage, after which one sensor reports only nulls.
        *(build_reading("Outage", hour + 0.07) for hour in range(30)),
        *build_series("Outage", 4, pm10=None),
        # Rows that arrive weeks late, and updates that invalidate a city's latest reading.
        *(
            build_reading("Alpha", hour + 0.5, delay=LAST_HOUR - hour)
            for hour in (100, 700, 1_100)
        ),
        *(
            build_reading(city, LAST_HOUR, delay=1, aqi=aqi)
            for city, aqi in (("Alpha", 0.0), ("alpha", None))
        ),
    ]
    rows.sort(key=lambda row: row["ingested_at"])
    rows_with_ids = [
        row | {"reading_id": reading_id}
        for reading_id, row in enumerate(rows, start=-5)
    ]
    return rows_with_ids + rows_with_ids[::50]


def _build_history_lines() -> list[dict]:
    files = [
        [
            "aqi,timestamp,city,pm2_5,source",
            '320,2025-01-01T10:00,"Port ""Nine"", Süd 市",n/a,old',
            "0.5,2025-01-01 10:00:00.25+05:30,Alpha,inf,",
            "4.5,2025-01-02T00:00Z,Bygone,1e1,old",
            "3.5,2025-01-02T01:00Z,Bygone,,old",
            "",
            "aqi,timestamp,city,pm2_5,source",
            "4,2025-02-30T00:00,Alpha,1,old",
            "4,2025-01-03T00:00,,1,old",
            "4,2025-01-03T00:00,Alpha",
        ],
        [
            "city,timestamp,aqi",
            "Bygone,2025-01-02 01:00+01:00,NaN",
            *(f"Alpha,{at(hour).isoformat()},5" for hour in (LAST_HOUR, LAST_HOUR - 3)),
        ],
        ["city,aqi", "Alpha,5"],
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, file in enumerate(files)
        for line_no, line in enumerate(file, start=1)
    ]
    return [*lines, {"file_id": 9, "line_no": 2, "line": "Alpha,2025-01-04T00:00,5"}]


def _build_run_tables(rng: random.Random) -> dict[str, list[dict]]:
    runs = [
        {
            "run_id": run_id,
            "name": "Other" if run_id == 3 else "main",
            "trained_at": at(-(run_id // 2)),
        }
        | {
            "data_source": None if run_id % 2 else "live rows",
            "duration_days": 20 * run_id,
        }
        for run_id in range(7)
    ]
    holdout_pairs = {
        (0, "b"): [(0.0, 1.0), (2.0, 2.0), (4.0, 2.0), (None, 1.0)],
        (0, "B"): [(0.0, 1.0), (2.0, 2.0), (4.0, 2.0)],
        (1, "lost"): [(1.0, math.nan)],
        (2, "perfect"): [(2.0, 2.0), (2.0, 2.0)],
        (3, "lone"): [(2.0, 3.0)],
        **{
            (run_id, "noisy"): [(rng.random(), rng.random()) for _ in range(40)]
            for run_id in (4, 5, 99)
        },
    }
    scores = [
        {
            "run_id": run_id,
            "model": model,
            "city": "Alpha",
            "timestamp": at(hour),
            "actual": actual,
            "predicted": predicted,
        }
        for (run_id, model), pairs in holdout_pairs.items()
        for hour, (actual, predicted) in enumerate(pairs)
    ]
    return {"training_runs": runs, "holdout_scores": scores + scores[::4]}


def _build_model_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Build a linear model and two ensembles with tied RMSE, each with its own features. Includes single-leaf trees."""

    def build_bundle(name: str, kind: str, rmse: float, n_features: int) -> dict:
        return {
            "model": name,
            "kind": kind,
            "rmse": rmse,
            "base_value": 3.0,
            "feature_names": rng.sample(MODEL_FEATURES, n_features),
            "scaler_mean": [rng.uniform(2, 4) for _ in range(n_features)],
            "scaler_scale": [rng.uniform(1, 3) for _ in range(n_features)],
            "coefficients": [
                rng.gauss(0, 0.001) for _ in range(n_features) if kind == "linear"
            ],
        }

    def build_tree(model: dict, depth: int) -> dict:
        splits = range(2**depth - 1)
        leaves = [-1] * 2**depth
        cover = [0] * len(splits) + [rng.randint(1, 9) for _ in leaves]
        for node in reversed(splits):
            cover[node] = cover[2 * node + 1] + cover[2 * node + 2]
        return {
            "model": model["model"],
            "weight": rng.random(),
            "split_feature": [
                rng.randrange(len(model["feature_names"])) for _ in splits
            ]
            + leaves,
            "threshold": [rng.gauss(0, 1) for _ in cover],
            "left_child": [2 * node + 1 for node in splits] + leaves,
            "right_child": [2 * node + 2 for node in splits] + leaves,
            "node_value": [rng.gauss(0, 0.7) for _ in cover],
            "cover": cover,
            "gain": [rng.random() for _ in cover],
        }

    ensembles = [
        build_bundle("forest", "forest", 0.4, 12),
        build_bundle("boosted", "boosted", 0.4, 34),
    ]
    trees = [
        build_tree(model, depth) for model in ensembles for depth in (0, 1, 3, 3, 4, 4)
    ]
    return {
        "model_bundles": [*ensembles, build_bundle("line", "linear", 0.5, 30)],
        "model_trees": [
            row | {"tree_id": tree_id} for tree_id, row in enumerate(trees)
        ],
    }
