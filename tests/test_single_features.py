"""The single-feature queries cover every shipment, whether or not its supplier and route are known."""

from datetime import date
from decimal import Decimal

import pytest

from shiprisk.plans import features
from tests.support import rows, write_data_dir


@pytest.mark.parametrize(
    ("query", "values"),
    [
        (features.calendar_features, [(11, 4, 0)] * 3),
        (features.is_peak_season, [(1,)] * 3),
        (features.value_per_kg, [(2.5,)] * 3),
        (features.days_buffer, [(3,), (3,), (None,)]),
    ],
)
def test_keeps_shipments_with_unknown_supplier_or_route(spark, tmp_path, query, values):
    order = {
        "order_date": date(2024, 11, 4),
        "order_value": Decimal(10),
        "weight_kg": Decimal(4),
        "expected_days": 8,
    }
    foreign_keys = [(1, 1), (99, 1), (1, 99)]
    shipments = [
        {"shipment_id": n, "supplier_id": s, "route_id": r, **order}
        for n, (s, r) in enumerate(foreign_keys)
    ]
    dimensions = {
        "suppliers": [{"supplier_id": 1}],
        "routes": [{"route_id": 1, "avg_days": 5}],
    }
    result = query(
        spark, write_data_dir(tmp_path, shipments=shipments * 2, **dimensions)
    )
    assert sorted(rows(result)) == [(n, *row) for n, row in enumerate(values)]
    assert not any("suppliers.parquet" in path for path in result.inputFiles())
