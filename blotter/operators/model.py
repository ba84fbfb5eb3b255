"""Which open reports are likely to be closed by arrest, learned from report histories.

Each report's first version (its surviving line in the first extract holding it)
gives the features; the label is whether a later version carries the arrest status.
Reports already closed by arrest in their first version teach nothing and are left
out. A logistic regression is fitted with Spark ML (distributed gradient steps) on a
deterministic split by report number and judged on the held-out part; the reports
still open in their latest version are then scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.analytics import ARREST_STATUS
from blotter.operators.normalize import report_rows
from blotter.operators.survivors import latest_line_per_report_and_extract

# Status of a report whose inquiry is still open.
OPEN_STATUS = "OP"
CATEGORICAL = ["area", "crime", "premises", "sex", "descent", "status", "hour", "age_band", "armed"]
NUMERIC = ["delay_days"]


@dataclass
class ClearanceModel:
    model: PipelineModel
    holdout_auc: float
    train_rows: int
    holdout_rows: int


def report_histories(lines: DataFrame) -> DataFrame:
    """Per report: first-version features, ``label`` (later arrest) and ``open_now`` (latest status open)."""
    versions = report_rows(latest_line_per_report_and_extract(lines))
    w = Window.partitionBy("report_id_pk").orderBy("extract_no")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    arrested = F.coalesce(F.col("status_code") == ARREST_STATUS, F.lit(False)).cast("int")
    tagged = versions.select(
        "*",
        F.row_number().over(w).alias("_n"),
        F.max(arrested).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("_later_arrest"),
        F.last("status_code").over(whole).alias("_latest_status"),
    )
    first = tagged.where(F.col("_n") == 1)
    return first.select(
        "report_id_pk",
        F.coalesce(F.col("area_id_fk").cast("string"), F.lit("?")).alias("area"),
        F.coalesce(F.col("crm_cd").cast("string"), F.lit("?")).alias("crime"),
        F.coalesce(F.col("premisis_id_fk").cast("string"), F.lit("?")).alias("premises"),
        F.coalesce(F.col("victim_sex"), F.lit("?")).alias("sex"),
        F.coalesce(F.col("victim_decent"), F.lit("?")).alias("descent"),
        F.coalesce(F.col("status_code"), F.lit("?")).alias("status"),
        F.coalesce(F.hour("date_occured").cast("string"), F.lit("?")).alias("hour"),
        F.when(F.col("victim_age") >= 1, (F.floor(F.col("victim_age") / 10) * 10).cast("string")).otherwise("?").alias("age_band"),
        F.col("weapon_id_fk").isNotNull().cast("string").alias("armed"),
        F.coalesce(
            F.least(F.greatest(F.datediff("date_reported", F.to_date("date_occured")), F.lit(0)), F.lit(3650)), F.lit(0)
        ).cast("double").alias("delay_days"),
        F.coalesce(F.col("_later_arrest"), F.lit(0)).cast("double").alias("label"),
        F.coalesce(F.col("status_code") == ARREST_STATUS, F.lit(False)).alias("first_arrest"),
        F.coalesce(F.col("_latest_status") == OPEN_STATUS, F.lit(False)).alias("open_now"),
    )


def _pipeline() -> Pipeline:
    indexed = [f"{c}_ix" for c in CATEGORICAL]
    encoded = [f"{c}_oh" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def holdout_flag(key: str, percent: int = 20) -> F.Column:
    """A stable split: the same report is always on the same side."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < percent


def train_clearance_model(histories: DataFrame) -> ClearanceModel:
    """Fit and evaluate on settled reports only: how an open one ends is not known yet."""
    usable = histories.where(~F.col("first_arrest") & ~F.col("open_now")).withColumn("_holdout", holdout_flag("report_id_pk")).persist()
    try:
        train = usable.where(~F.col("_holdout"))
        test = usable.where(F.col("_holdout"))
        model = _pipeline().fit(train)
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
        return ClearanceModel(model, float(auc), train.count(), test.count())
    finally:
        usable.unpersist()


def score_open_reports(model: ClearanceModel, histories: DataFrame) -> DataFrame:
    """Reports still open in their latest version with their predicted arrest probability."""
    scored = model.model.transform(histories.where(F.col("open_now")))
    return scored.select(
        "report_id_pk",
        F.col("area").alias("area"),
        F.col("crime").alias("crime"),
        vector_to_array("probability")[1].alias("arrest_probability"),
        F.lit(model.holdout_auc).alias("holdout_auc"),
    )


def clearance_model(lines: DataFrame) -> DataFrame:
    histories = report_histories(lines).persist()
    return score_open_reports(train_clearance_model(histories), histories)
