"""Response propensity: which communications lead to a credited request.

A logistic regression (Spark ML, distributed L-BFGS) learns from report rows
of the product lines whether a row earned a request (``request_cnt > 0``),
using only what is known when the contact is sent: channel, product line,
control flag, delivery and status codes, stated reactions, hour and weekday
of the contact. Training uses the earlier contacts; the latest share of
contacts (by time) is held out and scored for evaluation, so the score is
judged on communications the model has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import PRODUCT_LINES
from touchline.session import materialize

# Reactions and delivery statuses are left out: they arise only after the contact is sent.
CATEGORICAL = ["channel_cd", "crm_prod_nm"]
ID_COLUMNS = ["contact_id", "offer_id", "customer_id", "crm_prod_nm", "channel_cd", "contact_dttm"]


@dataclass
class PropensityResult:
    model: PipelineModel
    scored: DataFrame
    cutoff: float


def training_rows(report: DataFrame, lines: tuple[str, ...] = PRODUCT_LINES) -> DataFrame:
    """Report rows that can earn a request, with the label and numeric features."""
    rows = report.filter(F.col("crm_prod_nm").isin(*lines) & F.col("contact_dttm").isNotNull())
    feats = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(f"_{c}") for c in CATEGORICAL]
    return rows.select(
        *ID_COLUMNS,
        *feats,
        F.coalesce(F.col("ctrl_grp_flg"), F.lit(-1)).cast("double").alias("_ctrl"),
        F.col("branch_id").isNotNull().cast("double").alias("_branch_known"),
        F.hour("contact_dttm").cast("double").alias("_hour"),
        F.dayofweek("contact_dttm").cast("double").alias("_weekday"),
        F.unix_micros(F.col("contact_dttm").cast("timestamp")).cast("double").alias("_t"),
        (F.coalesce(F.col("request_cnt"), F.lit(0)) > 0).cast("double").alias("label"),
    )


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=f"_{c}", outputCol=f"_{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"_{c}_ix" for c in CATEGORICAL], outputCols=[f"_{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    numeric = ["_ctrl", "_branch_known", "_hour", "_weekday"]
    assembler = VectorAssembler(inputCols=[f"_{c}_oh" for c in CATEGORICAL] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def fit_and_score(report: DataFrame, holdout_share: float = 0.2) -> PropensityResult:
    """Fit on the earlier contacts, score every attributable communication.

    The time cutoff is an approximate quantile of the contact time, a single
    number computed by a distributed sketch.
    """
    rows = materialize(training_rows(report), "propensity-rows")
    cutoff = rows.approxQuantile("_t", [1.0 - holdout_share], 0.001)
    cut = cutoff[0] if cutoff else float("inf")
    train = rows.filter(F.col("_t") < F.lit(cut))
    model = _pipeline().fit(train)
    scored = model.transform(rows).select(
        *ID_COLUMNS,
        F.col("label").cast("int").alias("responded"),
        vector_to_array("probability")[1].alias("score"),
        F.when(F.col("_t") < F.lit(cut), F.lit("train")).otherwise(F.lit("holdout")).alias("sample"),
    )
    return PropensityResult(model=model, scored=scored, cutoff=cut)


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the score on the held-out communications."""
    held = scored.filter(F.col("sample") == "holdout").select(
        F.col("score").alias("rawPrediction"), F.col("responded").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held)
