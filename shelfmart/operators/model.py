"""Learning Nutri-Score grades from nutrients with Spark MLlib.

Rows with a letter grade and all seven nutrient features present are the
labelled set. Products whose code ends in 0 or 1 are held out to measure
accuracy; the model is trained on the rest and predicts the grade of every
product whose grade is missing or not a letter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "energy_100g",
    "fat_100g",
    "saturated_fat_100g",
    "sugars_100g",
    "salt_100g",
    "proteins_100g",
    "fiber_100g",
]
GRADES = ["a", "b", "c", "d", "e"]


def features_present() -> Column:
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def is_labelled() -> Column:
    return F.col("nutriscore_grade").isin(GRADES) & features_present()


def is_held_out() -> Column:
    return F.col("code").endswith("0") | F.col("code").endswith("1")


@dataclass
class GradeModel:
    predictions: DataFrame
    evaluation: DataFrame


def train_grade_model(silver: DataFrame, seed: int = 7, trees: int = 60, depth: int = 10) -> GradeModel:
    """Train on labelled, not-held-out rows; evaluate on held-out rows; predict the rest."""
    rows = silver.select("code", "nutriscore_grade", *FEATURES)
    labelled = rows.where(is_labelled())
    train = labelled.where(~is_held_out())
    held_out = labelled.where(is_held_out())
    unlabelled = rows.where(~F.coalesce(F.col("nutriscore_grade").isin(GRADES), F.lit(False)) & features_present())

    indexer = StringIndexer(inputCol="nutriscore_grade", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed
    )
    indexed = indexer.fit(train)
    forest_model = forest.fit(assembler.transform(indexed.transform(train)))
    to_grade = IndexToString(inputCol="prediction", outputCol="predicted_grade", labels=indexed.labels)
    predictor = PipelineModel(stages=[assembler, forest_model, to_grade])

    scored = predictor.transform(held_out).select("nutriscore_grade", "predicted_grade")
    per_grade = scored.groupBy("nutriscore_grade").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("nutriscore_grade") == F.col("predicted_grade")).alias("correct"),
    )
    evaluation = per_grade.agg(
        F.sum("n").cast("bigint").alias("held_out"),
        F.try_divide(F.sum("correct").cast("double"), F.sum("n").cast("double")).alias("accuracy"),
        F.try_divide(F.max("n").cast("double"), F.sum("n").cast("double")).alias("majority_share"),
    )
    predictions = predictor.transform(unlabelled).select("code", "predicted_grade")
    return GradeModel(predictions=predictions, evaluation=evaluation)
