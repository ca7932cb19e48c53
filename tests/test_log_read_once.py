"""Jobs that write several tables from the request log read and parse it only once."""

from __future__ import annotations

from seatledger.plans import identity
from seatledger.tables import Change, load_tables
from tests.conftest import data_dir


def _reads_log(change: Change) -> list[str]:
    """The changed tables that would parse the request log again when they are written."""
    return [name for name in change.changed if any("api_requests" in f for f in change.tables.get(name).inputFiles())]


def test_sign_ins_are_parsed_once(spark):
    assert _reads_log(identity.resolve_identities(load_tables(spark, data_dir("sf0.001")))) == []
