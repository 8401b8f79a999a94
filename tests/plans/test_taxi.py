from decimal import Decimal

import pytest

from tests.support.comparing import assert_rows
from tests.support.landings import write_rides
from tierline.plans.taxi import queries, sql, tables, validation
from tierline.sources.table import UnknownVersionError


def test_rerun_from_csv_overwrites_all_tables(lake, tmp_path):
    with pytest.raises(UnknownVersionError):
        validation.build_validation_report(lake)
    tables.run_ride_job(lake, write_rides(tmp_path / "old.csv", (9, 20, 99, 1, 1)))
    path = write_rides(
        tmp_path / "new.csv", (1, 6, 12, 2, 1), (2, 7, 13, 2, 0), (3, 7, 50, 0, 1)
    )

    top_df = tables.run_ride_job(lake, path)
    assert_rows(top_df.select("position", "id", "avg_fare"), [(1, 2, Decimal("12.50"))])
    assert_rows(
        lake.read(tables.FLAGGED_TABLE).select("id", "flag_reason"), [(2, "High Fare")]
    )
    assert validation.build_validation_report(lake).first()[:5] == (2, 1, 1, 1, 0)
