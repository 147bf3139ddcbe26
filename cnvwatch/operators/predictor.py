"""Predicting CNV QC failure from coverage metrics, before the CNV caller runs.

A logistic regression (Spark ML, trained distributed) on the coverage
metrics of samples whose CNV status is known; samples without one are scored, too. Rows are split into training and
held-out sets by a hash of the accession, so a re-sequenced sample never sits
on both sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvwatch.config import DEFAULT_NAMING, NamingRules
from cnvwatch.session import materialize

# Coverage metrics every record has after the run-level zero fill.
FEATURES = ("specificity", "mean_qs", "perfect_index", "q30", "x10", "x20", "x50", "mean_coverage")
SAMPLE_KEY = ["platform", "panel", "run_id", "sample"]


def training_rows(cnv_samples: DataFrame, graded: DataFrame, naming: NamingRules = DEFAULT_NAMING,
                  train_fraction: float = 0.8, seed: int = 11) -> DataFrame:
    """Every coverage row: features, the CNV status of its run's sample, label (1.0 = failed) and split.

    Rows without a status have no label and are in the split 'new', others in
    'train' or 'test'.
    """
    coverage = graded.select("platform", "panel", "run_id", F.col("sample_key").alias("sample"),
                             *[F.col(c).cast("double").alias(c) for c in FEATURES])
    rows = coverage.join(cnv_samples.select(*SAMPLE_KEY, "cnv_qc"), SAMPLE_KEY, "left")
    u = F.pmod(F.xxhash64(F.lit(seed), "platform", "panel", "sample"), F.lit(1000)) / 1000.0
    return rows.select(
        *SAMPLE_KEY, "cnv_qc", *FEATURES,
        F.when(F.col("cnv_qc").isNotNull(), (F.col("cnv_qc") != naming.pass_status).cast("double")).alias("label"),
        F.when(F.col("cnv_qc").isNull(), "new").when(u < train_fraction, "train").otherwise("test").alias("split"),
    )


def train_failure_model(rows: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit standardised logistic regression on the training split."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="skip"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ])
    return pipeline.fit(rows.where(F.col("split") == "train"))


def score_samples(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """failure_probability and predicted_fail of every row."""
    scored = model.transform(rows)
    return scored.select(
        *SAMPLE_KEY, "cnv_qc", "split",
        vector_to_array("probability")[1].alias("failure_probability"),
        (F.col("prediction") == 1.0).alias("predicted_fail"),
    )


def cnv_failure_predictor(cnv_samples: DataFrame, graded: DataFrame) -> DataFrame:
    """Train on the training split, then score every row: held-out ones and new samples without a status, too."""
    # Scaling, training and scoring each read the rows; they are joined and written once.
    rows = materialize(training_rows(cnv_samples, graded))
    return score_samples(train_failure_model(rows), rows)
