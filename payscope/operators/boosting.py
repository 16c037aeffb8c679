"""Boosted regression trees for many groups at once.

A valuation needs dozens of small models: one for each position, and one more
for each fold of its cross-validation. Fitted one after the other, each costs
several Spark jobs a boosting round, whatever its size. Here the models of groups
up to ``HELD_ROWS`` rows are each grown by a task of their own, all in one job. Rows
travel there with one byte for each feature, so the largest such group takes about
100 MB.

Models of larger groups are grown together over rows that stay spread: one pass
sums the residuals of every model's nodes by feature bin, and the splits of all
models are chosen from these sums. Only the sums, which don't grow with the
rows, travel. Both ways run the same code and give the same trees.

The sampling of a row depends on its key, the round and the model alone, so a
lost task is repeated with the same result.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.config import BoostSetting

BINS = 32
HELD_ROWS = 1_000_000
STORED_ROUNDS = 10
MERGED_BLOCKS = 64


class Fit(NamedTuple):
    """A model to fit: on the rows of ``group`` where ``train`` holds. Models with
    the same ``draws`` (by default their name) sample the same rows."""

    name: str
    group: str
    features: Sequence[str]
    setting: BoostSetting
    train: Column
    draws: str | None = None


class BoostedTrees(NamedTuple):
    """Complete trees of equal depth, one a row: inner nodes by level, then leaves."""

    features: list[str]
    base: float
    split: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    importance: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Scores of rows whose columns are ``features``."""
        out = np.full(len(x), self.base)
        trees = np.arange(len(self.split))
        for start in range(0, len(x), 2048):
            part = x[start:start + 2048]
            rows = np.arange(len(part))[:, None]
            node = np.zeros((len(part), len(trees)), dtype=np.int64)
            while node.size and node[0, 0] < self.split.shape[1]:
                node = 2 * node + 1 + (part[rows, self.split[trees, node]] > self.threshold[trees, node])
            out[start:start + 2048] += self.value[trees, node - self.split.shape[1]].sum(axis=1)
        return out


class Block(NamedTuple):
    """Rows of one group: the bins of each feature, labels, keys, and for each of
    the group's ``fits`` whether a row trains it and what it is predicted."""

    fits: np.ndarray
    bins: np.ndarray
    label: np.ndarray
    keys: np.ndarray
    train: np.ndarray
    predicted: np.ndarray


class Plan(NamedTuple):
    """The settings of several fits; ``usable`` marks each one's features."""

    seeds: np.ndarray
    usable: np.ndarray
    rounds: np.ndarray
    rate: np.ndarray
    share: np.ndarray
    least_rows: np.ndarray
    depth: int

    @classmethod
    def of(cls, fits: Sequence[Fit], names: dict[str, list[str]], seed: int) -> "Plan":
        usable = np.zeros((len(fits), max(len(names[f.group]) for f in fits)), dtype=bool)
        for i, f in enumerate(fits):
            usable[i, [names[f.group].index(n) for n in f.features]] = True
        settings = [f.setting for f in fits]
        return cls(np.array([zlib.crc32(f"{seed}:{f.draws or f.name}".encode()) for f in fits], np.uint64), usable,
                   np.array([s.rounds for s in settings]), np.array([s.learning_rate for s in settings]),
                   np.array([s.sampling for s in settings]), np.array([s.min_rows_per_leaf for s in settings]),
                   max(s.max_depth for s in settings))


class Level(NamedTuple):
    """For every fit and node of a level: the feature and the last bin that go left."""

    split: np.ndarray
    last: np.ndarray


class Tree(NamedTuple):
    levels: list[Level]
    value: np.ndarray


def _nodes(block: Block, levels: Sequence[Level], i: int) -> np.ndarray:
    """Each row's place in the level below ``levels``, for the block's fit ``i``."""
    node = np.zeros(len(block.label), dtype=np.uint8)
    for level in levels:
        right = np.zeros(len(node), dtype=bool)
        for at, (feature, last) in enumerate(zip(level.split[block.fits[i]], level.last[block.fits[i]])):
            right |= (node == at) & (block.bins[feature] > last)
        node = 2 * node + right
    return node


def _grown(block: Block, trees: Sequence[Tree]) -> Block:
    """The block with the trees' values added to its predictions."""
    predicted = block.predicted.copy()
    for tree in trees:
        for i, fit in enumerate(block.fits):
            predicted[i] += tree.value[fit][_nodes(block, tree.levels, i)]
    return block._replace(predicted=predicted)


def _sampled(block: Block, round_no: int, plan: Plan, fit: int) -> np.ndarray:
    x = block.keys + np.uint64(round_no * 8191) + plan.seeds[[fit]] * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x >> np.uint64(11)) * 2.0**-53 < plan.share[fit]


def _sums(blocks: Iterable[Block], levels: Sequence[Level], round_no: int, plan: Plan, allowed: np.ndarray) -> np.ndarray:
    """Residual sums and row counts by fit, node, feature and bin, of the ``allowed``
    features and the first, which gives the totals."""
    fits, features = plan.usable.shape
    nodes = 1 << len(levels)
    out = np.zeros((fits, nodes, features, BINS, 2))
    for block in blocks:
        for i, fit in enumerate(block.fits):
            rows = np.flatnonzero(block.train[i] & _sampled(block, round_no, plan, fit))
            first = _nodes(block, levels, i)[rows].astype(np.int64) * BINS
            residual = block.label[rows] - block.predicted[i, rows]
            for feature in {0, *np.flatnonzero(allowed[fit])}:
                cell = first + block.bins[feature][rows]
                out[fit, :, feature, :, 0] += np.bincount(cell, residual, nodes * BINS).reshape(nodes, BINS)
                out[fit, :, feature, :, 1] += np.bincount(cell, minlength=nodes * BINS).reshape(nodes, BINS)
    return out


def _labels(blocks: Iterable[Block], fits: int) -> np.ndarray:
    """Each fit's sum and number of training labels."""
    out = np.zeros((fits, 2))
    for b in blocks:
        out[b.fits] += np.stack([b.train @ b.label, b.train.sum(axis=1)], axis=1)
    return out


class HeldRows:
    """Rows that one task holds."""

    def __init__(self, block: Block):
        self.block = block

    def labels(self, fits: int) -> np.ndarray:
        return _labels([self.block], fits)

    def add(self, tree: Tree) -> None:
        self.block = _grown(self.block, [tree])

    def sums(self, levels: Sequence[Level], round_no: int, plan: Plan, allowed: np.ndarray) -> np.ndarray:
        return _sums([self.block], levels, round_no, plan, allowed)


class SpreadRows:
    """Rows in the partitions of an RDD. New trees travel with each pass, and
    every ``STORED_ROUNDS`` rounds their values are stored with the rows."""

    def __init__(self, blocks: RDD):
        self.blocks, self.waiting = blocks.persist(), []

    def _total(self, function) -> np.ndarray:
        """The sum of one array from each partition, added up on the executors when there are many."""
        parts = self.blocks.mapPartitions(function)
        return parts.treeReduce(np.add, depth=2) if parts.getNumPartitions() > MERGED_BLOCKS else sum(parts.collect())

    def labels(self, fits: int) -> np.ndarray:
        return self._total(lambda part: [_labels(part, fits)])

    def add(self, tree: Tree) -> None:
        self.waiting.append(tree)
        if len(self.waiting) >= STORED_ROUNDS:
            before, trees = self.blocks, self.waiting
            self.blocks, self.waiting = before.map(lambda b: _grown(b, trees)).persist(), []
            self.blocks.count()
            before.unpersist()

    def sums(self, levels: Sequence[Level], round_no: int, plan: Plan, allowed: np.ndarray) -> np.ndarray:
        trees = list(self.waiting)
        return self._total(lambda part: [_sums((_grown(b, trees) for b in part), levels, round_no, plan, allowed)])


def _best_splits(sums: np.ndarray, allowed: np.ndarray, least_rows: np.ndarray) -> tuple[Level, np.ndarray, np.ndarray]:
    """Each node's best split, its gain, and the mean residuals left and right of it."""
    left = np.cumsum(sums, axis=3)
    total = left[:, :, :1, -1:]
    right = total - left

    def weight(part: np.ndarray) -> np.ndarray:
        return part[..., 0] ** 2 / np.maximum(part[..., 1], 1)

    gain = weight(left) + weight(right) - weight(total)
    least = least_rows[:, None, None, None]
    gain = np.where((left[..., 1] >= least) & (right[..., 1] >= least) & allowed[:, None, :, None], gain, 0)
    fits, nodes = gain.shape[:2]
    best = gain.reshape(fits, nodes, -1).argmax(axis=2)
    split, last = np.divmod(best, BINS)
    f, n = np.ogrid[:fits, :nodes]
    best_gain = gain[f, n, split, last]
    # Without a gain all rows go left.
    last = np.where(best_gain > 1e-12, last, BINS - 1)
    sides = np.stack([left[f, n, split, last], right[f, n, split, last]], axis=2)
    return Level(split, last), np.where(best_gain > 1e-12, best_gain, 0), sides[..., 0] / np.maximum(sides[..., 1], 1)


def _cut_points(rows: DataFrame, group: str, columns: dict[str, Column]) -> dict[str, dict[str, np.ndarray]]:
    """Up to ``BINS - 1`` quantiles of each feature in each group."""
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.groupBy(group).agg(*[F.percentile_approx(c, shares).alias(f"c{i}") for i, c in enumerate(columns.values())]).collect()
    return {r[group]: {name: np.unique(r[f"c{i}"]) for i, name in enumerate(columns)} for r in found}


def _grow(rows: HeldRows | SpreadRows, plan: Plan) -> tuple[np.ndarray, list[Tree], np.ndarray]:
    """Each fit's mean label (NaN without rows), the trees, and the gain that each feature brought."""
    fits = len(plan.seeds)
    total, n = rows.labels(fits).T
    base = np.where(n > 0, total / np.maximum(n, 1), np.nan)
    rows.add(Tree([], base[:, None]))
    draws = [np.random.default_rng(int(s)) for s in plan.seeds]
    gains, trees = np.zeros(plan.usable.shape), []
    for round_no in range(plan.rounds.max()):
        # The features of each tree: a share of the model's own.
        allowed = np.zeros_like(plan.usable)
        for i, draw in enumerate(draws):
            own = np.flatnonzero(plan.usable[i])
            allowed[i, draw.permutation(own)[:int(np.ceil(plan.share[i] * len(own)))]] = True
        active = round_no < plan.rounds
        levels: list[Level] = []
        for _ in range(plan.depth):
            level, gain, means = _best_splits(rows.sums(levels, round_no, plan, allowed), allowed, plan.least_rows)
            levels.append(level)
            np.add.at(gains, (np.arange(fits)[:, None], level.split), gain * active[:, None])
        trees.append(Tree(levels, means.reshape(fits, -1) * (plan.rate * active)[:, None]))
        rows.add(trees[-1])
    return base, trees, gains


def _model(f: Fit, i: int, names: list[str], cuts: dict[str, np.ndarray], base: np.ndarray, trees: Sequence[Tree],
           gains: np.ndarray) -> BoostedTrees:
    """Model ``i`` of several, with its own features and their values instead of bins."""
    kept = trees[:f.setting.rounds]
    split = np.array([np.concatenate([level.split[i] for level in t.levels]) for t in kept])
    last = np.array([np.concatenate([level.last[i] for level in t.levels]) for t in kept])
    edges = np.full((len(names), BINS), np.inf)
    for j, n in enumerate(names):
        edges[j, :len(cuts[n])] = cuts[n]
    place = np.array([list(f.features).index(n) if n in f.features else 0 for n in names])
    own = gains[i, [names.index(n) for n in f.features]]
    return BoostedTrees(list(f.features), float(base[i]), place[split], edges[split, last], np.array([t.value[i] for t in kept]),
                        own / (own.sum() or 1))


def _lists(column: pa.ChunkedArray) -> np.ndarray:
    """A column of lists of equal length, one a row."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _binned(batch: pa.RecordBatch, names: dict[str, list[str]], columns: list[str], cuts: dict) -> Iterator[tuple[str, pa.Table, np.ndarray]]:
    """The rows of each group in ``names``, and the bins of its features."""
    table = pa.Table.from_batches([batch])
    groups = np.array(table.column("group").to_pylist(), dtype=object)
    for g, features in names.items():
        mine = np.flatnonzero(groups == g)
        if len(mine):
            part = table.take(mine)
            x = _lists(part.column("x"))
            yield g, part, np.stack([np.searchsorted(cuts[g][n], x[:, columns.index(n)]) for n in features]).astype(np.uint8)


def _block(table: pa.Table, fits: Sequence[int], bins: np.ndarray, train: np.ndarray) -> Block:
    return Block(np.array(fits), bins, table.column("y").to_numpy(), table.column("key").to_numpy().view(np.uint64), train, np.zeros(train.shape))


def fit_trees(rows: DataFrame, fits: Sequence[Fit], columns: dict[str, Column], group: str, key: str, label: str,
              seed: int = 42, held_rows: int = HELD_ROWS) -> dict[str, BoostedTrees]:
    """Fit all models. ``columns`` gives every feature as a number without
    nulls. Models without a training row are left out."""
    rows = rows.filter(F.col(label).isNotNull())
    sizes = {r[group]: r["count"] for r in rows.groupBy(group).count().collect()}
    cuts = _cut_points(rows, group, columns)
    # The largest start first, as they take the longest.
    small = sorted((f for f in fits if 0 < sizes.get(f.group, 0) <= held_rows), key=lambda f: -sizes[f.group])
    large = [f for f in fits if sizes.get(f.group, 0) > held_rows]
    flat = [F.col(group).alias("group"), F.xxhash64(key).alias("key"), F.col(label).cast("double").alias("y"), F.array(*columns.values()).alias("x")]
    trains = {f.name: F.coalesce((F.col(group) == f.group) & f.train, F.lit(False)) for f in fits}
    out = _fit_held(rows, small, flat, trains, list(columns), cuts, seed) if small else {}
    if large:
        out |= _fit_spread(rows, large, flat, trains, list(columns), cuts, seed, -(-sum(sizes.values()) // held_rows))
    return out


def _features_by_group(fits: Sequence[Fit]) -> dict[str, list[str]]:
    return {g: sorted({n for f in fits if f.group == g for n in f.features}) for g in {f.group for f in fits}}


def _fit_held(rows: DataFrame, fits: Sequence[Fit], flat: Sequence[Column], trains: dict[str, Column], columns: list[str],
              cuts: dict, seed: int) -> dict[str, BoostedTrees]:
    """One task for each model; its training rows travel there."""
    plain, names = [f._replace(train=None) for f in fits], _features_by_group(fits)

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part, bins in _binned(batch, names, columns, cuts):
                lists = pa.ListArray.from_arrays(np.arange(0, bins.size + 1, len(bins), dtype=np.int32), bins.T.ravel().view(np.int8))
                yield from part.select(["fits", "key", "y"]).append_column("bins", lists).combine_chunks().to_batches()

    def grow(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        f = plain[key[0].as_py()]
        own = list(f.features)
        # Rows come in any order; sums of floats should not depend on it.
        table = table.sort_by([("key", "ascending"), ("y", "ascending")])
        bins = _lists(table.column("bins")).view(np.uint8).T[[names[f.group].index(n) for n in own]]
        block = _block(table, [0], np.ascontiguousarray(bins), np.ones((1, table.num_rows), bool))
        grown = _grow(HeldRows(block), Plan.of([f], {f.group: own}, seed))
        return pa.table({"name": [f.name], "model": [pickle.dumps(_model(f, 0, own, cuts[f.group], *grown))]})

    which = F.array_compact(F.array(*[F.when(trains[f.name], F.lit(i)) for i, f in enumerate(fits)]))
    models = (rows.select(which.alias("fits"), *flat).mapInArrow(to_bins, "fits array<int>, key long, y double, bins array<tinyint>")
              .select(F.explode("fits").alias("fit"), "key", "y", "bins").repartitionById(len(fits), "fit").groupBy("fit")
              .applyInArrow(grow, "name string, model binary").collect())
    return {r["name"]: pickle.loads(r["model"]) for r in models}


def _fit_spread(rows: DataFrame, fits: Sequence[Fit], flat: Sequence[Column], trains: dict[str, Column], columns: list[str],
                cuts: dict, seed: int, partitions: int) -> dict[str, BoostedTrees]:
    """All models together, over rows that stay in at least ``partitions`` places."""
    names = _features_by_group(fits)
    of_group = {g: [i for i, f in enumerate(fits) if f.group == g] for g in names}

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for g, part, bins in _binned(batch, names, columns, cuts):
                train = np.ascontiguousarray(_lists(part.column("train")).astype(bool).T[of_group[g]])
                yield pa.record_batch([[pickle.dumps(_block(part, of_group[g], bins, train))]], names=["block"])

    blocks = (rows.select(*flat, F.array(*[trains[f.name] for f in fits]).alias("train"))
              .repartition(partitions).mapInArrow(to_blocks, "block binary").rdd.map(lambda r: pickle.loads(r["block"])))
    held = SpreadRows(blocks)
    base, trees, gains = _grow(held, Plan.of(fits, names, seed))
    held.blocks.unpersist()
    return {f.name: _model(f, i, names[f.group], cuts[f.group], base, trees, gains) for i, f in enumerate(fits) if not np.isnan(base[i])}


def scored(rows: DataFrame, models: dict[str, BoostedTrees], model: Column, columns: dict[str, Column], name: str = "raw_score") -> DataFrame:
    """Add each row's score by the model that ``model`` names; null where there is none."""
    shared = rows.sparkSession.sparkContext.broadcast(models)
    used = [n for n in columns if any(n in m.features for m in models.values())]

    @F.pandas_udf("double")
    def predict(which: pd.Series, values: pd.Series) -> pd.Series:
        out = np.full(len(which), np.nan)
        for found in which.dropna().unique():
            trees = shared.value.get(found)
            at = np.flatnonzero(which == found)
            if trees:
                out[at] = trees.predict(np.stack(values.iloc[at])[:, [used.index(n) for n in trees.features]])
        return pd.Series(out)

    if not models:
        return rows.withColumn(name, F.lit(None).cast("double"))
    score = predict(model, F.array(*[columns[n] for n in used]))
    return rows.withColumn(name, score).withColumn(name, F.when(~F.isnan(name), F.col(name)))
