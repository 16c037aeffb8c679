"""Relational results do not depend on row order or partitioning."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from sample_tables import data_root
from payscope.operators import contracts as C
from payscope.plans import stages
from payscope.sources import read_table


@settings(max_examples=4, deadline=None)
@given(parts=st.integers(min_value=1, max_value=13), seed=st.integers(min_value=0, max_value=10_000))
def test_clean_contracts_independent_of_partitioning(spark, parts, seed):
    raw = read_table(spark, os.path.join(data_root(), "odd"), "contracts_raw")
    shuffled = raw.orderBy((raw.row_no * 7919 + seed) % 104729).repartition(parts)
    a = C.clean_contracts(raw)
    b = C.clean_contracts(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=3, deadline=None)
@given(parts=st.integers(min_value=1, max_value=11))
def test_player_stats_independent_of_partitioning(spark, parts):
    sf = os.path.join(data_root(), "odd")
    st_, ro = read_table(spark, sf, "seasonal_stats"), read_table(spark, sf, "rosters")
    a = stages.build_player_stats(st_, ro)
    b = stages.build_player_stats(st_.repartition(parts), ro.repartition(parts + 1))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
