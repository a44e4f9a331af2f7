"""A fraud classifier trained on the data set's label.

A logistic regression over amount, balances, balance changes and the
transaction type, trained with Spark ML on a random split of the labelled
records and used to score every record with a fraud probability. Frauds
are rare, so training rows are weighted to balance the two classes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def model_features(decoded: DataFrame) -> DataFrame:
    """Numeric features with nulls as 0, log amount, balance errors and the type."""
    cols = [F.coalesce(F.col(c), F.lit(0.0)).alias(f"f_{c}") for c in NUMERIC]
    out = decoded.select("*", *cols)
    return (out
            .withColumn("f_log_amount", F.log1p(F.greatest(F.col("f_amount"), F.lit(0.0))))
            .withColumn("f_orig_error", F.col("f_oldbalanceOrg") - F.col("f_amount") - F.col("f_newbalanceOrig"))
            .withColumn("f_dest_error", F.col("f_oldbalanceDest") + F.col("f_amount") - F.col("f_newbalanceDest"))
            .withColumn("f_drained", (F.col("f_newbalanceOrig") == 0).cast("double"))
            .withColumn("f_type", F.coalesce(F.col("type"), F.lit("?"))))


FEATURES = ["f_log_amount", "f_orig_error", "f_dest_error", "f_drained"] + [f"f_{c}" for c in NUMERIC]


def fraud_pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="f_type", outputCol="f_type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["f_type_idx"], outputCols=["f_type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES + ["f_type_vec"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=max_iter, regParam=reg, standardization=True),
    ])


def labelled(decoded: DataFrame) -> DataFrame:
    """Records with a label, as training rows with class-balancing weights."""
    rows = model_features(decoded).where(F.col("isFraud").isNotNull()).withColumn("label", F.col("isFraud").cast("double"))
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = stats["n"], stats["pos"] or 0.0
    pos_weight = (n - pos) / pos if pos else 1.0
    return rows.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(pos_weight)).otherwise(F.lit(1.0)))


def train(decoded: DataFrame, seed: int = 7, test_share: float = 0.2) -> tuple[PipelineModel, float]:
    """Fit on a random split; return the model and its held-out area under ROC."""
    rows = labelled(decoded)
    train_rows, test_rows = rows.randomSplit([1.0 - test_share, test_share], seed=seed)
    model = fraud_pipeline().fit(train_rows)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test_rows))
    return model, auc


def score(model: PipelineModel, decoded: DataFrame) -> DataFrame:
    """Every record with its fraud probability and the 0/1 prediction."""
    scored = model.transform(model_features(decoded))
    return scored.select("partition", "offset", "transaction_id", "type", "amount", "isFraud",
                         vector_to_array("probability")[1].alias("fraud_probability"),
                         F.col("prediction").cast("int").alias("predicted_fraud"))
