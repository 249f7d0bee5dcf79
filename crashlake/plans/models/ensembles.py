"""Tree ensembles as tables with one row per tree, fitted and applied many at a time.

Growing trees across a cluster costs one job per level of each boosted tree, about 100,000 in a row for one search.
Here the unit of parallel work is the ensemble, or a part of a forest, so a whole search is a handful of jobs. Each
task holds one training set, whose size ``max_fit_rows`` bounds. Scoring covers any number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.operators.trees import TREE_SCHEMA, TreeGrower, Tree, predict_ensemble
from crashlake.plans.evaluation.scores import SCORE_COLUMNS
from crashlake.plans.lake.features import LABEL
from crashlake.plans.models.encoding import TrainingSet, vectors_to_matrix
from crashlake.plans.models.families import TreeModelConfig

ROWS_PER_SCORING_TASK = 500_000


def deserialize_trees(table: pa.Table | pa.RecordBatch) -> Iterator[Tree]:
    """The trees in rows of ``grow_ensembles``."""
    for cells in zip(*(table[name] for name in Tree._fields), strict=True):
        yield Tree(*(cell.values.to_numpy() for cell in cells))


def fit_ensembles(
    training: TrainingSet, recipes: Sequence[TreeModelConfig]
) -> DataFrame:
    """The trees of all recipes, each with the index of its ``recipe`` and its ``number``."""
    categorical = len(training.encoder.features.categorical)
    # The longest tasks go first, so that none of them is left to run alone at the end.
    longest_first = sorted(enumerate(recipes), key=lambda pair: -pair[1].effort)
    tasks = [
        (index, numbers)
        for index, recipe in longest_first
        for numbers in recipe.tasks()
    ]

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets = pa.concat_batches(list(batches))
        rows, (index, numbers) = (
            _deserialize_batches(packets).sort_by("order"),
            tasks[packets["task"][0].as_py()],
        )
        grower = TreeGrower(vectors_to_matrix(rows["vector"]), categorical)
        trees = recipes[index].grow(
            grower, rows["label"].to_numpy(), rows["weight"].to_numpy(), numbers
        )
        arrays = dict(
            zip(Tree._fields, map(list, zip(*trees, strict=True)), strict=True)
        )
        yield pa.record_batch(
            {"recipe": [index] * len(numbers), "number": list(numbers), **arrays}
        )

    copies = _serialize_batches(training.rows.withColumn("block", F.lit(0))).withColumn(
        "task", _explode_range(len(tasks))
    )
    dealt = copies.repartitionById(len(tasks), "task")
    return dealt.mapInArrow(grow, f"recipe long, number long, {TREE_SCHEMA}")


def probability(trees: pa.Table, recipe: TreeModelConfig, vector: Column) -> Column:
    """The probability that one ensemble gives each vector."""
    ensemble = list(deserialize_trees(trees))

    @F.arrow_udf("double")
    def ensemble_probability(vectors: pa.Array) -> pa.Array:
        return pa.array(
            recipe.probability(predict_ensemble(ensemble, vectors_to_matrix(vectors)))
        )

    return ensemble_probability(vector)


def fit_and_score(
    training: TrainingSet, recipes: Sequence[TreeModelConfig], rows: DataFrame
) -> DataFrame:
    """Fit every recipe, and give ``recipe``, label and probability for each of them and each of the rows.

    The trees go straight from the tasks that grew them to those that score, each of which takes one block of the
    rows and streams one ensemble past it. None reaches the caller's process.
    """
    blocks = max(math.ceil(rows.count() / ROWS_PER_SCORING_TASK), 1)
    encoded = training.encoder.encode(rows).withColumn(
        "block", F.pmod(F.hash(*rows.columns), F.lit(blocks))
    )
    cases = _serialize_batches(encoded.select("block", "vector", LABEL)).withColumn(
        "recipe", _explode_range(len(recipes))
    )
    trees = fit_ensembles(training, recipes).withColumn("block", _explode_range(blocks))
    task = (F.col("recipe") * blocks + F.col("block")).cast("int")
    both = cases.unionByName(trees, allowMissingColumns=True).repartitionById(
        len(recipes) * blocks, task
    )
    score_name = SCORE_COLUMNS.score

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        halves = chain.from_iterable(
            (b[: b["number"].null_count], b[b["number"].null_count :]) for b in batches
        )
        kinds = groupby(
            filter(len, halves), key=lambda batch: batch["number"].null_count > 0
        )
        has_cases, packets = next(kinds)
        if has_cases:
            packets = pa.concat_batches(list(packets))
            block = _deserialize_batches(packets)
            index = packets["recipe"][0].as_py()
            ensemble = (
                tree for batch in next(kinds)[1] for tree in deserialize_trees(batch)
            )
            scores = recipes[index].probability(
                predict_ensemble(ensemble, vectors_to_matrix(block["vector"]))
            )
            yield pa.record_batch(
                {
                    "recipe": pa.repeat(index, len(block)),
                    LABEL: block[LABEL],
                    score_name: scores,
                }
            )

    ordered = both.sortWithinPartitions(F.asc_nulls_first("number"))
    return ordered.mapInArrow(
        score, f"recipe long, {LABEL} boolean, {score_name} double"
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _serialize_batches(rows: DataFrame) -> DataFrame:
    """Each batch as one compressed ``packet`` per ``block``. Copying those to many tasks costs far less than rows."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pc.unique(batch["block"]):
                part = batch.drop_columns("block").filter(
                    pc.equal(batch["block"], block)
                )
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink,
                    part.schema,
                    options=pa.ipc.IpcWriteOptions(compression="zstd"),
                ) as writer:
                    writer.write_batch(part)
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block, 1),
                        "packet": [sink.getvalue().to_pybytes()],
                    }
                )

    return rows.mapInArrow(pack, "block int, packet binary")


def _deserialize_batches(packets: pa.RecordBatch) -> pa.RecordBatch:
    return pa.concat_batches(
        [
            batch
            for cell in packets["packet"]
            for batch in pa.ipc.open_stream(cell.as_py())
        ]
    )
