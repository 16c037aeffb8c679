"""Contract versions: any past table can be rebuilt, and commits happen once."""

import os

import pytest

from sample_tables import data_root
from payscope.operators.contracts import clean_contracts
from payscope.sources import read_table
from payscope.streaming.history import apply_delivery, as_of, committed_deliveries, contract_history, versions


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def feed(spark):
    return read_table(spark, os.path.join(data_root(), "odd"), "contracts_raw")


def test_every_past_year_can_be_rebuilt(spark, feed, scratch):
    history = contract_history(spark, os.path.join(data_root(), "odd"), scratch).cache()
    for year in committed_deliveries(spark, scratch):
        past = clean_contracts(feed.filter(f"loaded_at < timestamp '{year + 1}-01-01 00:00:00+00:00'"))
        assert same(as_of(history, year), past)
    assert same(history.filter("valid_to is null").drop("valid_from", "valid_to"), clean_contracts(feed))


def test_values_that_return_start_a_new_version(spark, feed, scratch):
    record = feed.filter("is_active and position = 'QB' and try_cast(apy as double) > 0").limit(1)

    def deal(row_no, year, apy):
        return record.selectExpr(f"{row_no}L as row_no", "'00-1' as gsis_id", f"{year} as year_signed", f"'{apy}' as apy",
                                 *[c for c in feed.columns if c not in ("row_no", "gsis_id", "year_signed", "apy")])

    for delivery, (row_no, year, apy) in enumerate([(1, 2020, 5), (2, 2020, 4), (3, 2021, 9)]):
        assert apply_delivery(spark, scratch, delivery, deal(row_no, year, apy))
    assert [(r.valid_from, r.valid_to, r.apy) for r in versions(spark, scratch).orderBy("valid_from").collect()] == [
        (0, 2, 5e6), (2, None, 9e6)]
    assert not apply_delivery(spark, scratch, 1, deal(4, 2030, 50))
    with pytest.raises(ValueError):
        apply_delivery(spark, scratch, -1, deal(4, 2030, 50))
    # A commit that stopped half-way leaves no marker; it is written again.
    os.remove(os.path.join(scratch, "delivery=2", "_SUCCESS"))
    assert versions(spark, scratch).count() == 1
    assert apply_delivery(spark, scratch, 2, deal(5, 2022, 7))
    assert versions(spark, scratch).filter("valid_to is null").first().apy == 7e6
