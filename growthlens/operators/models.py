"""Propensity and uplift models trained with Spark ML.

Features are built with column expressions, so they are computed in the
same distributed plan as the labels, and models train with Spark ML's
distributed optimisers; nothing is collected to the driver.  Every model
trains on an earlier period and scores a later one, so its quality can be
read off the held-out rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import date_lit, ts_lit
from growthlens.session import shared_dir


def input_features(inputs: DataFrame) -> DataFrame:
    """Submission-time features of an input, from its own seller_inputs columns."""
    email = F.col("email")
    return inputs.select(
        "input_id", "created_at",
        F.col("customer_id").isNotNull().cast("double").alias("f_customer"),
        F.col("visitor_id").isNotNull().cast("double").alias("f_visitor"),
        F.coalesce(F.size("products"), F.lit(0)).cast("double").alias("f_products"),
        (email != F.lower(email)).cast("double").alias("f_email_upper"),
        (email != F.trim(email)).cast("double").alias("f_email_space"),
        F.hour("created_at").cast("double").alias("f_hour"),
        F.dayofweek("created_at").cast("double").alias("f_weekday"),
        F.coalesce(F.lower(F.col("market_code")), F.lit("none")).alias("c_market"),
        F.coalesce(F.substring_index(F.lower(F.trim(email)), "@", -1), F.lit("none")).alias("c_domain"),
    )


def _pipeline(numeric: list[str], categorical: list[str], classifier) -> Pipeline:
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
        encoded.append(f"{c}_oh")
    stages.append(VectorAssembler(inputCols=numeric + encoded, outputCol="features", handleInvalid="keep"))
    stages.append(classifier)
    return Pipeline(stages=stages)


def _score() -> F.Column:
    return vector_to_array(F.col("probability"))[1].alias("score")


def held_propensity(flags: DataFrame, inputs: DataFrame, cutoff) -> DataFrame:
    """Score inputs created at or after ``cutoff`` by their chance of a held assessment.

    ``flags`` are qualified direct-sale inputs with a 0/1 ``held`` label;
    the model trains on those created before ``cutoff``.
    """
    feats = input_features(inputs)
    rows = flags.select("input_id", F.col("held").cast("double").alias("label")).join(feats, "input_id")
    numeric = [c for c in feats.columns if c.startswith("f_")]
    train = rows.where(F.col("created_at") < ts_lit(cutoff))
    score = rows.where(F.col("created_at") >= ts_lit(cutoff))
    model = _pipeline(numeric, ["c_market"], GBTClassifier(maxIter=30, maxDepth=4, seed=7)).fit(train)
    return model.transform(score).select("input_id", _score())


def area_under_roc(scored: DataFrame, label_col: str = "label", score_col: str = "score") -> float:
    """Area under the ROC curve of a score against a 0/1 label (distributed)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(score_col).cast("double").alias(score_col),
                                     F.col(label_col).cast("double").alias(label_col)))


def click_propensity(sends: DataFrame, email_events: DataFrame, inputs: DataFrame, cutoff) -> DataFrame:
    """Score experiment sends at or after ``cutoff`` by their chance of being clicked.

    Features, all known when the email goes out: arm, campaign, send hour and
    weekday, the recipient's number of experiment sends on earlier days, and
    whether the recipient is a known seller (an earlier input carries the exact
    email).  Trains on earlier sends.  Returns message_id, email, campaign_id,
    arm, sent_at, score and the observed ``clicked`` label for evaluation.
    """
    clicked = (email_events.where(F.col("event_name") == "emailClick").select("message_id").distinct()
               .withColumn("clicked", F.lit(1.0)))
    sends = sends.withColumn("sent_date", F.to_date("created_at"))
    earlier = Window.partitionBy("email").orderBy("sent_date").rowsBetween(Window.unboundedPreceding, -1)
    prior = (sends.groupBy("email", "sent_date").agg(F.count(F.lit(1)).alias("n"))
             .select("email", "sent_date", F.sum("n").over(earlier).cast("double").alias("f_prior_sends")))
    sellers = (inputs.where(F.col("email").isNotNull()).groupBy("email")
               .agg(F.min("created_at").alias("seller_since")))
    rows = (sends.join(clicked, "message_id", "left").join(prior, ["email", "sent_date"], "left")
            .join(sellers, "email", "left")
            .select("message_id", "email", "campaign_id", "arm", F.col("created_at").alias("sent_at"),
                    F.coalesce("clicked", F.lit(0.0)).alias("label"),
                    F.log1p(F.coalesce("f_prior_sends", F.lit(0.0))).alias("f_prior_sends"),
                    F.coalesce((F.col("seller_since") < F.col("created_at")).cast("double"), F.lit(0.0)).alias("f_seller"),
                    F.hour("created_at").cast("double").alias("f_hour"),
                    F.dayofweek("created_at").cast("double").alias("f_weekday"),
                    F.col("arm").alias("c_arm"), F.col("campaign_id").cast("string").alias("c_campaign")))
    train = rows.where(F.col("sent_at") < ts_lit(cutoff))
    score = rows.where(F.col("sent_at") >= ts_lit(cutoff))
    model = _pipeline(["f_prior_sends", "f_seller", "f_hour", "f_weekday"], ["c_arm", "c_campaign"],
                      LogisticRegression(maxIter=50, regParam=0.01)).fit(train)
    return model.transform(score).select("message_id", "email", "campaign_id", "arm", "sent_at", _score(),
                                         F.col("label").cast("int").alias("clicked"))


def conversion_uplift(flags: DataFrame, app_users: DataFrame, inputs: DataFrame, start) -> DataFrame:
    """Per-customer uplift of treatment on 0-14 day conversion (two-model estimate).

    One logistic model is fitted on control rows and one on treatment rows.
    Features describe the customer before ``start`` of the experiment, so the
    treatment can't have changed them: earlier inputs, days since the first
    and the latest of them, and earlier app accounts.  Customers are split in
    two halves, and each is scored by the models of the other half:
    ``uplift = p_treatment - p_control``.
    """
    def before(table: DataFrame) -> DataFrame:
        return table.where(F.col("customer_id").isNotNull() & (F.col("created_at") < ts_lit(start))).groupBy("customer_id")

    def days_since(day) -> F.Column:
        return F.log1p(F.datediff(date_lit(start), F.to_date(day)).cast("double"))

    # Four models are fitted, each in many passes over the rows, so these are worked out once.
    shared_dir(flags.sparkSession)
    flags = flags.select("customer_id", "arm", "converted").checkpoint()
    accounts = before(app_users).agg(F.count(F.lit(1)).cast("double").alias("f_accounts"))
    history = before(inputs).agg(F.log1p(F.count_distinct("input_id").cast("double")).alias("f_inputs"),
                                 days_since(F.min("created_at")).alias("f_first_input"),
                                 days_since(F.max("created_at")).alias("f_latest_input"))
    numeric = ["f_accounts", "f_inputs", "f_first_input", "f_latest_input"]
    customers = (flags.select("customer_id").distinct().join(accounts, "customer_id", "left")
                 .join(history, "customer_id", "left").fillna(0.0, numeric)
                 .withColumn("half", F.pmod(F.xxhash64("customer_id"), F.lit(2))))
    customers = VectorAssembler(inputCols=numeric, outputCol="features").transform(customers).checkpoint()
    rows = flags.select("customer_id", "arm", F.col("converted").cast("double").alias("label")).join(customers, "customer_id")
    # One row of each outcome joins every training set, so small or one-sided ones give no extreme scores.
    prior = flags.sparkSession.createDataFrame([(y, Vectors.dense([0.0] * len(numeric))) for y in (0.0, 1.0)],
                                               ["label", "features"])

    def scores(half: int) -> DataFrame:
        scored = customers.where(F.col("half") == half).select("customer_id", "features")
        for arm in ("treatment", "control"):
            others = rows.where((F.col("half") != half) & (F.col("arm") == arm)).select("label", "features")
            model = LogisticRegression(maxIter=50, regParam=0.01).fit(others.unionByName(prior))
            scored = model.transform(scored).select(*scored.columns, _score().alias(f"p_{arm}"))
        return scored.drop("features")

    return scores(0).unionByName(scores(1)).withColumn("uplift", F.col("p_treatment") - F.col("p_control"))
