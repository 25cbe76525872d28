"""Synthetic shipment data, large enough that per-row costs outweigh fixed overhead and bin edges are sampled."""

import random
from datetime import date, timedelta
from decimal import Decimal

from shiprisk.schemas import RISK_FACTORS, TABLE_SCHEMAS
from tests.support import make_csv_archive

NUM_SHIPMENTS = 15_000


def _make_shipment(rng, shipment_id):
    risk_factors = {factor: int(rng.random() < 0.2) for factor in RISK_FACTORS}
    expected_days = rng.randrange(3, 20)
    is_delayed = rng.random() < 0.2 * sum(risk_factors.values()) + 1 / expected_days
    delay_days = rng.randrange(1, 9) * is_delayed
    return {
        "shipment_id": shipment_id,
        "order_date": date(2025, 1, 1) + timedelta(rng.randrange(180)),
        "supplier_id": rng.randrange(20),
        "route_id": rng.randrange(4),
        "product_category": rng.choice(["Bolts", "Hoses", "Valves"]),
        "order_value": Decimal(100 * rng.randrange(1, 25)),
        "weight_kg": Decimal(rng.randrange(1, 25)),
        "expected_days": expected_days,
        "actual_days": expected_days + delay_days,
        "delay_days": delay_days,
        "is_delayed": int(is_delayed),
        "transport_mode": rng.choice(["Road", "Sea"]),
        **risk_factors,
    }


def generate_tables():
    rng = random.Random(7)
    tables = {
        "suppliers": [
            {"supplier_id": n, "reliability_score": Decimal(60 + n) / 100}
            for n in range(20)
        ],
        "routes": [
            {"route_id": n, "origin_city": "Aby", "dest_city": "Bex", "avg_days": 4 + n}
            for n in range(4)
        ],
        "shipments": [_make_shipment(rng, n) for n in range(NUM_SHIPMENTS)],
        "planned_shipments": [
            _make_shipment(rng, NUM_SHIPMENTS + n) for n in range(50)
        ],
    }
    for name in ("shipments", "suppliers", "routes"):
        lines = [
            ",".join(
                str(record.get(column, "")) for column in TABLE_SCHEMAS[name].names
            )
            for record in tables[name]
        ]
        tables[f"{name[:-1]}_csv"] = make_csv_archive(name, lines)
    return tables
