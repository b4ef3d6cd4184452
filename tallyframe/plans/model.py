"""Predicting the recorded sex of a name from its spelling.

Training examples come from the valid name facts: one example per distinct
upper-cased name, labelled with the sex that holds the larger total share of
that name (``boy`` or ``girl``, compared case-insensitively). Features are the
name's character 1-, 2- and 3-grams with start and end marks, hashed into a
fixed-size vector; a logistic regression is fitted with Spark ML, which
computes its gradients as distributed aggregates over the examples.

Names are split into training and held-out sets by a hash of the name, so a
name never appears on both sides and the split does not depend on partitioning.
For the registers the split is by time: the model is judged on new names.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import upper_key
from tallyframe.operators import parsing
from tallyframe.session import checkpoint_root, scratch_dir
from tallyframe.sources.lines import read_line_table

LABELS = ["boy", "girl"]
HASH_FEATURES = 1 << 18
HELD_OUT_PERCENT = 20
FIRST_NEW_YEAR = 2010


def labelled_names(facts: DataFrame) -> DataFrame:
    """One row per upper-cased name with its majority sex (by total share) as ``label``."""
    sex = F.lower(F.col("gender"))
    shares = (
        facts.where(sex.isin(LABELS) & ~F.isnan("percent"))
        .groupBy(upper_key("name").alias("name"), sex.alias("sex"))
        .agg(F.sum("percent").alias("share"), F.count(F.lit(1)).alias("rows"))
    )
    best = shares.groupBy("name").agg(F.max_by("sex", F.struct("share", "rows", "sex")).alias("recorded_sex"))
    return best.withColumn("label", (F.col("recorded_sex") == F.lit("girl")).cast("double"))


def with_grams(names: DataFrame) -> DataFrame:
    """Add ``chars``: the letters of ``^name$`` (lower-cased) for n-gram features."""
    marked = F.concat(F.lit("^"), F.lower("name"), F.lit("$"))
    return names.withColumn("chars", F.split(marked, ""))


def gender_pipeline() -> Pipeline:
    """Character n-grams, hashed features, logistic regression."""
    grams = [NGram(n=n, inputCol="chars", outputCol=f"g{n}") for n in (2, 3)]
    joined = SQLTransformer(statement="SELECT *, concat(chars, g2, g3) AS grams FROM __THIS__")
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=HASH_FEATURES)
    fit = LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.1)
    return Pipeline(stages=[*grams, joined, hashed, fit])


def split_flag(name: str = "name"):
    """True for held-out names: a fixed share of names chosen by hash."""
    return F.pmod(F.xxhash64(F.col(name)), F.lit(100)) < F.lit(HELD_OUT_PERCENT)


def train_gender_model(examples: DataFrame) -> PipelineModel:
    return gender_pipeline().fit(with_grams(examples))


def score_names(examples: DataFrame) -> DataFrame:
    """Fit on the examples that aren't ``held_out``, and predict the sex of all of them.

    Columns: ``name``, ``recorded_sex``, ``predicted_sex``, ``p_girl`` and
    ``held_out`` (true for names the model never saw). Accuracy on the
    held-out names measures how well spelling predicts sex.
    """
    spark = examples.sparkSession
    checkpoint_root(spark)
    examples = examples.checkpoint()
    fitted = train_gender_model(examples.where(~F.col("held_out")))
    # The fitted pipeline is kept in the shared checkpoint folder and scored
    # from there: a reloaded model carries no training summary, which would
    # otherwise tie the scoring tasks to the session object.
    saved = scratch_dir(spark, "name-gender-model")
    fitted.write().save(saved)
    scored = PipelineModel.load(saved).transform(with_grams(examples))
    probability = F.get(vector_to_array("probability"), 1)
    return scored.select(
        "name", "recorded_sex",
        F.when(F.col("prediction") == F.lit(1.0), F.lit("girl")).otherwise(F.lit("boy")).alias("predicted_sex"),
        probability.alias("p_girl"),
        "held_out",
    )


def _facts(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return parsing.name_facts(read_line_table(spark, tables_dir, table, "file_name", "line_no", "line"))


def name_gender_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted sex for every distinct name of the fact files; a fixed share of the names is held out."""
    return score_names(labelled_names(_facts(spark, tables_dir, "name_fact_lines")).withColumn("held_out", split_flag()))


def new_name_gender_model(spark: SparkSession, tables_dir: str, first_new_year: int = FIRST_NEW_YEAR) -> DataFrame:
    """Predicted sex for every name of the registers, learned from those given before ``first_new_year``.

    The names held out are the ones that nobody bore before, so their accuracy
    is what can be expected of names that are yet to come.
    """
    facts = _facts(spark, tables_dir, "register_name_lines")
    first_given = facts.groupBy(upper_key("name").alias("name")).agg(F.min("year").alias("first_year"))
    examples = labelled_names(facts).join(first_given, "name")
    return score_names(examples.withColumn("held_out", F.col("first_year") >= first_new_year).drop("first_year"))
