"""Who is likely to purchase soon, learned from what visitors did before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.features import JOURNEY_KEYS
from clicktrail.operators.quality import DEDUPE_ALL_SQL
from clicktrail.schemas import DEFAULT_FUNNEL
from clicktrail.session import Scratch

PURCHASE = DEFAULT_FUNNEL["purchase"]
#: Days within which a purchase is predicted, days after which an event counts a third as much,
#: and how many earlier periods are learned from.
AHEAD, FADING, PERIODS = 7, 7.0, 3
MEASURES = ["recent_events", *(f"recent_{step}" for step in DEFAULT_FUNNEL), "days_quiet"]


def _at(cutoff: dt.datetime) -> Column:
    return F.lit(cutoff).cast("timestamp_ntz")


def journeys_at(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each visitor with an event at a customer before ``cutoff``: what they did until then, and
    whether they ``purchased`` from then on in the days predicted.

    ``events`` has each event once. Older events count less, so the numbers mean the same for a
    short history and a long one.
    """
    before = F.col("create_date") < _at(cutoff)
    days = F.timestamp_diff("SECOND", F.col("create_date"), _at(cutoff)) / 86_400
    weight = F.exp(-days / FADING)
    of_type = {"recent_events": F.lit(True)} | {f"recent_{s}": F.col("type_value") == code for s, code in DEFAULT_FUNNEL.items()}
    soon = ~before & (F.col("create_date") < _at(cutoff + dt.timedelta(days=AHEAD))) & (F.col("type_value") == PURCHASE)
    known = events.where(F.col("user_binary").isNotNull() & F.col("create_date").isNotNull())
    journeys = known.groupBy(*JOURNEY_KEYS).agg(
        F.count_if(before).alias("n_before"),
        F.coalesce(F.bool_or(soon), F.lit(False)).alias("purchased"),
        *[F.log1p(F.coalesce(F.sum(F.when(before & kind, weight)), F.lit(0.0))).alias(name) for name, kind in of_type.items()],
        F.log1p(F.min(F.when(before, days))).alias("days_quiet"),
    )
    return journeys.where("n_before > 0")


def fit_purchases(events: DataFrame, cutoff: dt.datetime, path: str) -> PipelineModel:
    """Learn from the periods that end at ``cutoff`` and store the model at ``path``.

    Nothing from ``cutoff`` on is used. Where there is nothing to tell purchases from, every
    visitor gets the share of those who did, at least one imagined each way.
    """
    past = events.where(F.col("create_date") < _at(cutoff))
    examples = None
    for period in range(1, PERIODS + 1):
        own = journeys_at(past, cutoff - dt.timedelta(days=AHEAD * period))
        examples = own if examples is None else examples.union(own)
    # One imagined visitor of each kind, with average habits, keeps chances off 0 and 1.
    means = examples.agg(*[F.coalesce(F.avg(m), F.lit(0.0)).alias(m) for m in MEASURES])
    imagined = means.select(F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label"), *MEASURES)
    examples = examples.select(F.col("purchased").cast("double").alias("label"), *MEASURES).union(imagined)
    scratch = Scratch(events.sparkSession, "purchases")
    examples = scratch.store(examples, "examples")
    assembler = VectorAssembler(inputCols=MEASURES, outputCol="measures")
    learner = LogisticRegression(featuresCol="measures", labelCol="label", regParam=0.01, maxIter=50)
    model = PipelineModel([assembler, learner.fit(assembler.transform(examples))])
    scratch.drop()
    model.write().overwrite().save(path)
    return model


def score_purchases(events: DataFrame, cutoff: dt.datetime, model: PipelineModel) -> DataFrame:
    """Each visitor with an event before ``cutoff``: whether they purchased in the days after it,
    and the model's ``probability`` of that."""
    scored = model.transform(journeys_at(events, cutoff))
    return scored.select(*JOURNEY_KEYS, "purchased", vector_to_array("probability")[1].alias("probability"))


# Reference SQL (DuckDB): what score_purchases returns besides the probability, by default cutoff.
PURCHASED_SOON_SQL = f"""{DEDUPE_ALL_SQL}, cut AS (SELECT max(batch_date)::TIMESTAMP - INTERVAL 6 DAY AS cutoff FROM flat)
SELECT customer_binary, user_binary, count(*) FILTER (type_value = 5 AND create_date >= cutoff AND create_date < cutoff +
    INTERVAL 7 DAY) > 0 AS purchased
FROM deduped, cut WHERE user_binary IS NOT NULL GROUP BY ALL HAVING min(create_date) < any_value(cutoff)"""
