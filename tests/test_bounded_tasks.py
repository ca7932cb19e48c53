"""Tasks keep their size when the tables grow."""

from __future__ import annotations

import pytest

from seatledger.operators import parts
from seatledger.plans import inventory, quality
from seatledger.tables import load_tables
from tests.test_plans import plan


@pytest.mark.parametrize("check", [quality.check_constraints, inventory.audit_tickets], ids=["constraints", "tickets"])
def test_keys_are_dealt_into_parts_by_number_of_rows(tables, monkeypatch, check):
    expected = sorted(map(tuple, check(tables).collect()), key=str)
    monkeypatch.setattr(parts, "ROWS_PER_PART", 500)
    wanted = parts.parts_for(tables.seat_units)
    dealt = check(tables)
    assert wanted > 8 and f", {wanted}), REPARTITION_BY_NUM" in plan(dealt)
    assert sorted(map(tuple, dealt.collect()), key=str) == expected
