"""Small synthetic input tables covering ties, duplicates, hot keys, and missing or invalid values."""

import json
import random

from tests.support import INF, NAN, timestamp_at
from tillguard.sources.tables import COMPONENTS, MODEL_NAMES

DAY = 86_400
MISSING = [None, NAN, INF, -INF]
MERCHANTS = [
    "shop",
    "shop",
    "shop",
    "Shop",
    "shop ",
    "",
    "café",
    "café",
    "\U0001f6d2",
    "x" * 300,
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "card_txns": _with_duplicates(
            rng, [_make_payment(rng, txn_id) for txn_id in range(-5, 900)]
        ),
        "score_requests": _with_duplicates(
            rng, [_make_request(rng, request_id) for request_id in range(400)]
        ),
        "training_rows": [
            _make_training_row(rng, row_id)
            for row_id in rng.sample(range(-50, 5000), 600)
        ],
        "training_lines": [_make_raw_line(rng, line_id) for line_id in range(150)],
        "prediction_log": _with_duplicates(
            rng, [_make_prediction(rng, log_id) for log_id in range(4500)]
        ),
        "baseline_rows": [
            _make_baseline_row(rng, baseline_id) for baseline_id in range(500)
        ],
        "holdout_scores": _with_duplicates(
            rng, [_make_holdout_row(rng, holdout_id) for holdout_id in range(500)]
        ),
        "model_runs": [_make_model_run(rng, run_id) for run_id in range(20)],
        "fraud_cases": [_make_case(rng, case_number) for case_number in range(330)],
        "case_feedback": _with_duplicates(
            rng, [_make_feedback(rng, feedback_id) for feedback_id in range(350)]
        ),
        "next_export_rows": [_make_training_row(rng, row_id) for row_id in range(300)],
        "late_labels": _with_duplicates(
            rng, [_make_delayed_label(rng, label_id) for label_id in range(3000)]
        ),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 5% of the rows, repeat one row until it makes up about a third of the table, and shuffle."""
    all_rows = rows + rng.sample(rows, len(rows) // 20) + [rows[11]] * (len(rows) // 2)
    return rng.sample(all_rows, len(all_rows))


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.05
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_amount(rng: random.Random) -> float:
    amount = rng.choice(
        [
            10.0,
            30.0,
            0.1,
            round(rng.expovariate(1 / 50), 2),
            round(rng.expovariate(1 / 50), 2),
        ]
    )
    return _maybe_edge_case(rng, amount, [0.0, -0.0, -10.0, 1e9, 1e15], 0.08)


def _random_label(rng: random.Random, fraud_rate: float = 0.2) -> int | None:
    return _maybe_edge_case(rng, int(rng.random() < fraud_rate), [None, None, 2], 0.1)


def _make_payment(rng: random.Random, txn_id: int) -> dict:
    day = rng.choice([0, 1, 1, 2, 30, 31, 32, rng.randrange(70)])
    offset = rng.choice([0, 0, 1, DAY - 1, 6 * 3600, rng.randrange(DAY)])
    return {
        "txn_id": txn_id,
        "card_id": _maybe_edge_case(
            rng,
            "busy" if txn_id % 3 == 0 else f"card {rng.randrange(25)}",
            [None, "", "BUSY"],
        ),
        "merchant": _maybe_edge_case(
            rng, rng.choice(MERCHANTS), [None, f"stall {txn_id}"], 0.1
        ),
        "amount": _maybe_edge_case(rng, _random_amount(rng), MISSING),
        "epoch_s": _maybe_edge_case(
            rng, (19_700 + day) * DAY + offset, [None, 0, -1, -DAY, 1_700_000_000_000]
        ),
        "received_at": timestamp_at(day * DAY + rng.choice([0, 60, 3 * DAY])),
        "label": _random_label(rng),
    }


def _make_request(rng: random.Random, request_id: int) -> dict:
    payment = _make_payment(rng, request_id)
    fields = {
        "card_id": _maybe_edge_case(rng, payment["card_id"], [5, {}]),
        "amount": _maybe_edge_case(
            rng, _random_amount(rng), ["12.50", "1e3", None, True]
        ),
        "merchant": payment["merchant"],
        "timestamp": _maybe_edge_case(
            rng, payment["epoch_s"], ["1702080000", 1702080000.0, 0.5, "now"]
        ),
    }
    extras = rng.choice(
        [
            {},
            {
                "additional_features": _maybe_edge_case(
                    rng, {"channel": "web"}, [None, [], "{}"]
                )
            },
        ]
    )
    body = _maybe_edge_case(
        rng,
        json.dumps(fields | extras),
        [None, "", "[]", "null", json.dumps(fields)[:30]],
    )
    return {
        "request_id": request_id,
        "received_at": payment["received_at"],
        "body": body,
    }


def _make_training_row(rng: random.Random, row_id: int) -> dict:
    label = _random_label(rng)
    latent_factor = rng.gauss(0, 1)
    values = {
        name: round(latent_factor + rng.gauss(0, 4 if label == 1 else 1), 2)
        for name in COMPONENTS
    }
    if row_id % 3 == 0:
        values = dict.fromkeys(COMPONENTS, 0.5)
    values = {
        name: _maybe_edge_case(rng, value, MISSING, 0.003)
        for name, value in values.items()
    } | {"v7": 0.1}
    elapsed_s = rng.choice(
        [
            3600.0,
            3600.0,
            1800.0 * rng.randrange(-2, 120),
            rng.randrange(-9000, 900_000) / 4,
        ]
    )
    amount = _maybe_edge_case(rng, min(_random_amount(rng), 1e6), MISSING)
    return {
        "row_id": row_id,
        "elapsed_s": _maybe_edge_case(rng, elapsed_s, MISSING),
        **values,
        "amount": amount,
        "label": label,
    }


def _make_raw_line(rng: random.Random, line_id: int) -> dict:
    edge_cases = [
        "",
        "NA",
        "NaN",
        "null",
        '" 1.5 "',
        " -2e3 ",
        "+.5",
        "nan",
        "1e999",
        '"1,5"',
        "0x1p3",
    ]
    fields = [
        _maybe_edge_case(rng, f"{rng.gauss(0, 1):.3f}", edge_cases, 0.03)
        for _ in range(_maybe_edge_case(rng, 30, [29, 31]))
    ]
    line = ",".join(
        [*fields, _maybe_edge_case(rng, rng.choice("01"), ["", "1.0", "yes"], 0.1)]
    )
    raw_line = _maybe_edge_case(rng, line, ["", "  ", "Time,V1"]) + rng.choice(
        ["", "\r"]
    )
    return {
        "line_id": line_id,
        "file_name": rng.choice(["a.csv", "b.csv"]),
        "line_no": line_id,
        "raw_line": raw_line,
    }


def _make_baseline_row(
    rng: random.Random, baseline_id: int, shift: float = 0.0, skill: float = 2.5
) -> dict:
    label = _random_label(rng, 0.1)
    features = {
        "amount": _maybe_edge_case(
            rng, round(min(_random_amount(rng), 1e9) + shift, 2), MISSING
        ),
        "count": rng.choice([0.0, -0.0, 1.0, 2.0]) + shift,
    }
    score = round(rng.gauss(skill * (label == 1), 1), rng.choice([0, 3]))
    return {
        "baseline_id": baseline_id,
        "features": _maybe_edge_case(rng, features, [None, {}]),
        "score": _maybe_edge_case(rng, score, MISSING),
        "label": label,
    }


def _make_prediction(rng: random.Random, log_id: int) -> dict:
    row = _make_baseline_row(
        rng,
        log_id,
        shift=5.0 * (2000 < log_id < 3200),
        skill=0.5 if log_id < 1100 else 2.5,
    )
    return {
        "log_id": log_id,
        "logged_at": timestamp_at(600 * (log_id // 4 + rng.randrange(3))),
        "features": row["features"] and row["features"] | {"Amount": 1.0},
        "score": row["score"],
        "prediction": not (row["score"] or 0) < 1.5,
        "actual": row["label"],
        "latency_ms": _maybe_edge_case(rng, round(rng.expovariate(0.1), 1), MISSING),
        "error_text": _maybe_edge_case(rng, None, ["", "timed out"]),
    }


def _make_delayed_label(rng: random.Random, label_id: int) -> dict:
    return {
        "label_id": label_id,
        "log_id": _maybe_edge_case(
            rng, rng.randrange(4500), [None, 99_999, 7, 7, 7, 7], 0.4
        ),
        "labelled_at": timestamp_at(DAY * rng.randrange(20)),
        "actual": _maybe_edge_case(rng, int(rng.random() < 0.1), [None, -1, 2]),
    }


def _make_holdout_row(rng: random.Random, holdout_id: int) -> dict:
    day, fold = rng.randrange(40), rng.randrange(5)
    label = _random_label(rng, 0 if 14 <= day < 21 or fold == 4 else 0.2)
    scores = {
        name: _maybe_edge_case(rng, round(rng.gauss(label == 1, 1), 1), MISSING)
        for name in MODEL_NAMES
    }
    scores |= {
        "ensemble": scores["random_forest"],
        "segment_forest": _maybe_edge_case(rng, rng.random(), MISSING),
    }
    return {
        "holdout_id": holdout_id,
        "txn_date": timestamp_at(day * DAY).date(),
        "fold": fold,
        "label": label,
        **scores,
    }


def _make_model_run(rng: random.Random, run_id: int) -> dict:
    model_name = rng.choice([*MODEL_NAMES, "Ensemble"])
    return {
        "run_id": run_id,
        "model_name": model_name,
        "fold": 0,
        "inference_s": rng.choice([1.0, 2.0, None, NAN]),
    }


def _make_case(rng: random.Random, case_number: int) -> dict:
    txn_id = _maybe_edge_case(
        rng, rng.randrange(900), [None, 10_000, 33, 33, 33, 33], 0.3
    )
    return {
        "case_id": f"case-{case_number}",
        "txn_id": txn_id,
        "opened_at": timestamp_at(0),
    }


def _make_feedback(rng: random.Random, feedback_id: int) -> dict:
    verdict = rng.choice(
        ["fraud", "legitimate", " FRAUD ", "Legitimate", "unsure", "fraud\n", None]
    )
    return {
        "feedback_id": feedback_id,
        "case_id": _maybe_edge_case(
            rng,
            f"case-{rng.randrange(330)}",
            ["case-1", "case-1", "case-1", "CASE-2"],
            0.4,
        ),
        "submitted_at": timestamp_at(60 * rng.randrange(100)),
        "feedback": _maybe_edge_case(rng, {"verdict": verdict}, [{}]),
    }
