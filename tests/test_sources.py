"""Landing and sinks of the contract feed."""

import os

import pytest

from sample_tables import data_root
from payscope.sources import land_contract_feed, read_table, scan_csv


def test_first_loadable_source_is_landed_whole_with_csv_copy(spark, scratch):
    sf = os.path.join(data_root(), "odd")
    missing = os.path.join(scratch, "no_such_feed.parquet")
    out = os.path.join(scratch, "landed")
    landed = land_contract_feed(spark, [missing, os.path.join(sf, "contracts_raw.parquet")], out)
    raw = read_table(spark, sf, "contracts_raw")
    assert landed.count() == raw.count()
    assert landed.exceptAll(raw).count() == 0
    csv = scan_csv(spark, os.path.join(out, "contracts_raw.csv"))
    assert csv.count() == raw.count()
    sample = csv.filter("cols IS NOT NULL").select("cols").first()
    assert sample is None or sample[0].startswith("[")


def test_landing_fails_when_no_source_loads(spark, scratch):
    with pytest.raises(RuntimeError):
        land_contract_feed(spark, [os.path.join(scratch, "a.parquet"), os.path.join(scratch, "b.parquet")])
