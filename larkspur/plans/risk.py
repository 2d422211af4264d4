"""Default-risk model: the probability that a loan goes bad, learnt with Spark ML.

Labels: 0 for ``Fully Paid``; 1 for ``Charged Off``, ``Default`` and the late statuses;
other loans (current, in grace period) have no final outcome and are neither trained on
nor scored.  Loans whose id is divisible by ``holdout_modulus`` are held out for scoring.
Features never include the status or the last payment date, which reveal the outcome.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOOD_OUTCOMES = ("Fully Paid",)
BAD_OUTCOMES = ("Charged Off", "Default", "Late (16-30 days)", "Late (31-120 days)")
CATEGORICAL = ["grade", "term_clean", "emp_length", "home_ownership", "purpose"]
NUMERIC = ["loan_amnt", "int_rate", "log_income", "credit_years", "issue_year"]


def labelled_loans(loans: DataFrame) -> DataFrame:
    """Distinct loans with a final outcome, their label and model features."""
    status = F.col("loan_status")
    label = (F.when(status.isin(*BAD_OUTCOMES), F.lit(1.0))
             .when(status.isin(*GOOD_OUTCOMES), F.lit(0.0)))
    credit_days = F.datediff(F.col("issue_d"), F.col("earliest_cr_line"))
    return (loans.where(status.isin(*GOOD_OUTCOMES, *BAD_OUTCOMES))
            .select("loan_id", label.alias("label"),
                    F.coalesce(F.col("grade"), F.lit("?")).alias("grade"),
                    F.coalesce(F.trim(F.col("term")), F.lit("?")).alias("term_clean"),
                    F.coalesce(F.col("emp_length"), F.lit("?")).alias("emp_length"),
                    F.coalesce(F.col("home_ownership"), F.lit("?")).alias("home_ownership"),
                    F.coalesce(F.col("purpose"), F.lit("?")).alias("purpose"),
                    F.col("loan_amnt").cast("double").alias("loan_amnt"),
                    F.coalesce(F.col("int_rate"), F.lit(0.0)).alias("int_rate"),
                    F.log1p(F.greatest(F.coalesce(F.col("annual_inc").cast("double"),
                                                  F.lit(0.0)), F.lit(0.0))).alias("log_income"),
                    F.coalesce(credit_days / F.lit(365.0), F.lit(0.0)).alias("credit_years"),
                    F.year("issue_d").cast("double").alias("issue_year"))
            .dropDuplicates(["loan_id"]))


def is_holdout(modulus: int = 5):
    return (F.col("loan_id") % F.lit(modulus)) == 0


def risk_pipeline() -> Pipeline:
    # One indexer for all categorical columns: their labels are counted in a single pass.
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    numeric = VectorAssembler(inputCols=NUMERIC, outputCol="numeric_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=True)
    features = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["numeric"],
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, numeric, scaler, features, model])


def train_risk_model(loans: DataFrame, path: str, holdout_modulus: int = 5) -> PipelineModel:
    """Fit on the training loans, save the model at ``path`` and return the saved model.

    The returned model is the one read back from ``path``: a freshly fitted model keeps a
    training summary that refers to the session, which must not travel with scoring tasks."""
    fit_risk_model(loans, holdout_modulus).write().overwrite().save(path)
    return PipelineModel.load(path)


def fit_risk_model(loans: DataFrame, holdout_modulus: int = 5) -> PipelineModel:
    """Fit on the training loans only (those not held out)."""
    train = labelled_loans(loans.where(~is_holdout(holdout_modulus))).persist()
    try:
        # Several stages scan the training set (indexers, scaler, optimiser): keep it cached
        # for the fit instead of re-reading and re-deduplicating the loan book each time.
        return risk_pipeline().fit(train)
    finally:
        train.unpersist()


def score_loans(model: PipelineModel, loans: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """``loan_id, p_bad`` for the held-out labelled loans."""
    test = labelled_loans(loans.where(is_holdout(holdout_modulus)))
    scored = model.transform(test)
    return scored.select("loan_id", vector_to_array("probability")[1].alias("p_bad"))
