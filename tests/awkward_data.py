"""Small tables with edge cases found in real exports: nulls, duplicates, hot keys, extreme values and unusual text.

All data, including the malformed CSV lines, is synthetic.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from shiprisk.schemas import RISK_FACTORS, TABLE_SCHEMAS
from tests.support import make_csv_archive

INT_MAX = 2**31 - 1

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
CATEGORIES = [
    "Bolts",
    "Bolts",
    "Bolts",
    "bolts",
    " Bolts",
    "",
    None,
    'Hoses 3/4", red',
    "x" * 31,
    "～",
    "🧊",
]
MODES = ["Road", "Road", "Sea", "Air", "Road ", "Sea and Rail", None]
CITIES = ["Aby", "Bex", "Cor", "Dun", "Eld", "aby", None]
SCORES = [0.0, 0.07, 0.29, 0.3, 0.5, 0.5, 0.5, 0.6, 1.0, -1.0, 1.2, None, float("nan")]
MALFORMED_LINES = [
    "",
    "-- resumed --",
    "1;2;3",
    '1,"never closed',
    "1,2",
    ",,,,,,",
    "," * 15,
    "x," * 15 + "x",
]


def _make_supplier(choice, supplier_id):
    return {
        "supplier_id": supplier_id,
        "supplier_name": choice(["Acme", 'Acme, "B"', "y" * 40, "Zeta", "Orion", None]),
        "country": choice(["Norland", "Norland", "Østria", "Norland ", None]),
        "reliability_score": choice(
            [Decimal("0.64"), Decimal("0.65"), Decimal("0.90"), Decimal("0.00"), None]
        ),
        "avg_lead_days": choice([3, 9, None]),
        "category": choice(CATEGORIES),
        "tier": choice(["Tier1", "Tier2", "Tier3", "tier2", None]),
    }


def _make_route(choice, route_id):
    lane = ("Aby", "Bex") if route_id <= 4 else (choice(CITIES), choice(CITIES))
    return {
        "route_id": route_id,
        "origin_city": lane[0],
        "dest_city": lane[1],
        "distance_km": choice([0, 120, 9000, None]),
        "transport_mode": choice(MODES),
        "avg_days": choice([2, 5, 30, 0, -INT_MAX, None]),
        "toll_cost": choice([0, 40, INT_MAX, -INT_MAX, None]),
    }


def _make_shipment(rng, shipment_id, start_date=date(2024, 8, 1), days=240):
    choice = rng.choice
    return {
        "shipment_id": shipment_id,
        "order_date": choice(
            [start_date + timedelta(rng.randrange(days))] * 20
            + [date(2023, 2, 28), None]
        ),
        "supplier_id": choice([1] * 8 + [*range(2, 14), 99, None]),
        "route_id": choice([1, 2, 3] * 6 + [*range(4, 20), 0, None]),
        "product_category": choice(CATEGORIES),
        "order_value": choice(
            [Decimal(rng.randrange(-500, 90000)) / 100] * 8
            + [Decimal("9999999999.99"), None]
        ),
        "weight_kg": choice(
            [
                Decimal("12.5"),
                Decimal("700.0"),
                Decimal("0.1"),
                Decimal("0.0"),
                Decimal("-1.0"),
                None,
            ]
        ),
        "expected_days": choice([3, 5, 5, 20, -INT_MAX, None]),
        "actual_days": choice([3, 5, 8, 9, 40, 0, -1, INT_MAX, None]),
        "delay_days": choice([0, 0, 0, 3, 4, 17, -2, INT_MAX, None]),
        "is_delayed": choice([0] * 12 + [1] * 7 + [2, -1, None]),
        **{
            factor: choice([0] * 10 + [1] * 4 + [2, -1, None])
            for factor in RISK_FACTORS
        },
        "transport_mode": choice(MODES),
    }


def _update(rng, update_id, shipment_id):
    # Timestamps span the end of European DST, and lags fall on both sides of the 48-hour limit for delay reports.
    changed_at = datetime(2026, 10, 23, tzinfo=timezone.utc) + timedelta(
        hours=3 * rng.randrange(80)
    )
    lag = timedelta(
        hours=rng.choice([0, 1, 48, 48, 200]), microseconds=rng.choice([0, 1])
    )
    change = {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": changed_at + lag,
    }
    if rng.random() < 0.15:
        return {**change, "change_type": "cancel", "shipment_id": shipment_id}
    change_type = rng.choice(["upsert", "upsert", "Cancel"])
    return {
        **change,
        "change_type": change_type,
        **_make_shipment(rng, shipment_id, days=300),
    }


def _make_rating(rng, rating_id):
    return {
        "rating_id": rating_id,
        "supplier_id": rng.choice([1] * 10 + [*range(2, 9), 99, None]),
        "valid_from": rng.choice(
            [date(2024, 8, 10) + timedelta(4 * rng.randrange(70))] * 20 + [None]
        ),
        "reliability_score": rng.choice(
            [Decimal("0.50"), Decimal("0.50"), Decimal("0.91"), None]
        ),
    }


def _make_forecasts(rng):
    shipments = [_make_shipment(rng, shipment_id) for shipment_id in range(150)]
    forecasts = [
        {
            **shipment,
            "model": model,
            "score": rng.choice([rng.choice(SCORES), rng.random()]),
        }
        for shipment in shipments
        for model in ("rules", "Rules", "net")
        if rng.random() < 0.9
    ]
    forecasts += [
        {**shipment, "model": "constant", "score": 0.25} for shipment in shipments[:30]
    ]
    forecasts += [{**shipments[0], "model": "one label", "score": 0.9, "is_delayed": 1}]
    forecasts += [{**shipments[0], "model": "all zero", "score": 0.0, "is_delayed": 0}]
    forecasts += [{**shipments[0], "model": "Absent", "score": None}]
    return (
        forecasts
        + [
            {
                **shipments[1],
                "shipment_id": 900,
                "model": "net",
                "score": 0.4,
                "is_delayed": 1,
            }
        ]
        * 70
    )


def to_csv_line(table_name, record):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        record.get(column) for column in TABLE_SCHEMAS[table_name].names
    )
    return buffer.getvalue()


def _make_csv_feed(rng, table_name, records):
    null_key_record = {**records[0], TABLE_SCHEMAS[table_name].names[0]: None}
    lines = [
        to_csv_line(table_name, record)
        for record in _add_duplicates(rng, [*records, null_key_record])
    ] + MALFORMED_LINES
    rng.shuffle(lines)
    half = len(lines) // 2
    return make_csv_archive(table_name, lines[:half], "a.csv") + make_csv_archive(
        table_name, lines[half:], "b.csv", first_id=10_000
    )


def _add_duplicates(rng, records):
    """Return the records shuffled, with some duplicated and one repeated to make up about a third of all rows."""
    with_duplicates = [
        *records,
        *rng.sample(records, len(records) // 20),
        *[records[0]] * (len(records) // 2),
    ]
    rng.shuffle(with_duplicates)
    return with_duplicates


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    shipment_ids = [*range(-3, 500), *range(2**40, 2**40 + 100)]
    updated_ids = [*rng.sample(shipment_ids, 40), *range(7000, 7020), *[5] * 25]
    return {
        "shipments": _add_duplicates(
            rng, [_make_shipment(rng, shipment_id) for shipment_id in shipment_ids]
        ),
        "suppliers": [
            _make_supplier(rng.choice, supplier_id) for supplier_id in range(1, 17)
        ],
        "routes": [_make_route(rng.choice, route_id) for route_id in range(1, 25)],
        "planned_shipments": _add_duplicates(
            rng,
            [_make_shipment(rng, n, date(2025, 2, 1), 90) for n in range(9000, 9080)],
        ),
        "shipment_updates": _add_duplicates(
            rng, [_update(rng, n, rng.choice(updated_ids)) for n in range(200)]
        ),
        "past_forecasts": _make_forecasts(rng),
        "shipment_csv": _make_csv_feed(
            rng,
            "shipments",
            [_make_shipment(rng, rng.randrange(900)) for _ in range(300)],
        ),
        "supplier_csv": _make_csv_feed(
            rng,
            "suppliers",
            [_make_supplier(rng.choice, rng.randrange(1, 20)) for _ in range(30)],
        ),
        "route_csv": _make_csv_feed(
            rng,
            "routes",
            [_make_route(rng.choice, rng.randrange(1, 25)) for _ in range(40)],
        ),
        "supplier_ratings": _add_duplicates(
            rng, [_make_rating(rng, rating_id) for rating_id in range(200)]
        ),
    }
