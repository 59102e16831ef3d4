"""Respondent weights by raking (iterative proportional fitting)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rake(respondents: DataFrame, margins: tuple[str, ...], rounds: int) -> DataFrame:
    """Adds ``weight``, which gives each questionnaire version (``surveyid``, ``r_version``) the
    whole survey's mix of every text column in ``margins``; NULL is a category of its own.

    Respondents alike in all margins get the same weight, so only the distinct combinations
    and their counts are fitted: a task gets one version's combinations, never its
    respondents. In every round each margin in turn scales its categories to their share of
    the survey; in the end the weights of a version average 1."""
    version = ["surveyid", "r_version"]
    combinations = respondents.groupBy(*version, *margins).agg(F.count("*").alias("n"))
    targets = [f"target_{i}" for i in range(len(margins))]
    survey_size = F.sum("n").over(Window.partitionBy("surveyid"))
    for margin, target in zip(margins, targets):
        combinations = combinations.withColumn(
            target, F.sum("n").over(Window.partitionBy("surveyid", margin)) / survey_size)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(list(margins), ignore_index=True)
        count = group["n"].to_numpy(float)
        categories = [pd.factorize(group[m], use_na_sentinel=False)[0] for m in margins]
        weight = np.ones(len(group))
        for _ in range(rounds):
            for category, target in zip(categories, targets):
                total = weight * count
                share = np.bincount(category, total) / total.sum()
                weight *= group[target].to_numpy() / share[category]
        group["weight"] = weight * count.sum() / (weight * count).sum()
        return group[[*version, *margins, "weight"]]

    fields = ", ".join(f"`{c}` string" for c in [*version, *margins])
    fitted = combinations.groupBy(*version).applyInPandas(fit, f"{fields}, weight double")
    fitted = fitted.select(*[F.col(c).alias(f"fitted_{c}") for c in [*version, *margins]], "weight")
    same = F.lit(True)
    for c in [*version, *margins]:
        same = same & F.col(c).eqNullSafe(F.col(f"fitted_{c}"))
    return respondents.join(fitted, same).select(*respondents.columns, "weight")
