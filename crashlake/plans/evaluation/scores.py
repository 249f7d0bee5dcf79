"""The input schema for score evaluation, and an interpretable baseline that produces scores without a model.

A *scored DataFrame* has ``split``, ``is_grave``, ``probabilite`` and ``accidents`` (the row weight: the number of
identical accidents it represents), plus any grouping columns the report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.operators.classification import ScoreColumns
from crashlake.plans.lake.features import LABEL, in_split

SCORE_COLUMNS = ScoreColumns(label=LABEL, score="probabilite", weight="accidents")

SEGMENT_KEY = ("departement", "agglomeration", "type_collision")


def segment_scores(features_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Score accidents by their segment's Laplace-smoothed severe rate, (s + 1) / (n + 2), in the training years.

    Identical accidents are pre-aggregated into one row. Each window partition then holds only a few rows per year,
    regardless of segment size, and no join back to the accidents is needed.
    """
    counts_df = features_df.groupBy(
        "millesime", "split", *SEGMENT_KEY, *extra_cols, LABEL
    ).agg(F.count("*").alias("accidents"))
    window = Window.partitionBy(*SEGMENT_KEY)
    train_count = F.when(in_split("train"), F.col("accidents")).otherwise(0)
    severe_count = F.when(F.col(LABEL), train_count).otherwise(0)
    return counts_df.withColumn(
        SCORE_COLUMNS.score,
        (F.sum(severe_count).over(window) + 1) / (F.sum(train_count).over(window) + 2),
    )
