"""How likely a loan is to come back late, learnt from past loans."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.calc import TimeLike, ts_lit
from lendlake.sources.store import materialize
from lendlake.sources.tables import Db

DUE_DAYS = (1, 2, 3, 5, 7, 14, 30)  # upper ends of the groups of lending times
TRAITS = ["due", "category", "role", "weekday"]


def predict_late_returns(db: Db, as_of: TimeLike, split: TimeLike) -> DataFrame:
    """Loans lent since ``split`` with their chance of coming back late, and whether they did.

    Loans lent before ``split`` teach a logistic regression. It sees only what is known when a loan is made: how long it
    is for, the product's category, the borrower's role and the day of the week. These are few combinations, so the
    loans are counted by combination first and the model is fitted on the counts, whatever the number of loans.
    Without loans to learn from, the chance is null.
    """
    still_out = F.col("status").isin("active", "overdue") & (F.col("return_date") < ts_lit(as_of))
    late = F.when(F.col("actual_return_date").isNotNull(), F.col("actual_return_date") > F.col("return_date")).when(
        still_out, True
    )
    due = F.lit("longer")
    for days in reversed(DUE_DAYS):
        due = F.when(F.col("return_date") <= F.col("loan_date") + F.expr(f"INTERVAL {days * 24} HOURS"), str(days)).otherwise(due)
    products = db.products.select(F.col("id").alias("product_id"), "category")
    users = db.users.select(F.col("id").alias("user_id"), "role")
    loans = (
        db.loans.where("return_date is not null and loan_date is not null")
        .join(products, "product_id", "left").join(users, "user_id", "left")
        .select(
            F.col("id").alias("loan_id"), late.alias("late"), (F.col("loan_date") < ts_lit(split)).alias("past"),
            due.alias("due"), F.coalesce("category", F.lit("")).alias("category"), F.coalesce("role", F.lit("")).alias("role"),
            F.dayofweek("loan_date").cast("string").alias("weekday"),
        )
    )
    hasher = FeatureHasher(inputCols=TRAITS, outputCol="features")
    counts = materialize(
        loans.where("past and late is not null").groupBy(*TRAITS, F.col("late").cast("double").alias("label"))
        .agg(F.count(F.lit(1)).cast("double").alias("loans"))
    )
    recent = loans.where(~F.col("past"))
    if counts.isEmpty():
        return recent.select("loan_id", "late", F.lit(None).cast("double").alias("late_probability"))
    model = LogisticRegression(weightCol="loans", regParam=0.001).fit(hasher.transform(counts))
    return model.transform(hasher.transform(recent)).select(
        "loan_id", "late", vector_to_array("probability")[1].alias("late_probability")
    )
