"""Chance that a customer buys again soon, to find customers about to be lost.

What customers did in the latest period that is already over tells how the past
of a customer relates to their return. A logistic regression learns that from
every buyer of that time and is applied to everyone's past as of today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.workspace import checkpointed

HORIZON_DAYS = 90
#: Purchases are counted over these last days and over the whole past.
RECENT_DAYS = (30, 90, 180, 365)
#: Strength with which the regression is pulled towards equal chances for all.
PENALTY = 0.001


def purchase_history(purchases: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per customer with a purchase before ``as_of``: ``customer_id``, what is known by then, and ``returned``.

    ``returned`` is 1 if they bought again within ``horizon`` days from ``as_of`` on.
    """
    age = F.datediff(F.lit(as_of), "transaction_date")
    past = age > 0
    counts = {f"last_{d}": F.count_if(past & (age <= d)) for d in RECENT_DAYS} | {"purchases": F.count_if(past)}
    seen = purchases.where(age > -horizon).groupBy("customer_id").agg(
        *[n.alias(name) for name, n in counts.items()],
        F.min(F.when(past, age)).alias("since_last"),
        F.max(F.when(past, age)).alias("since_first"),
        F.max((~past).cast("int")).alias("returned"),
    )
    known = seen.where("purchases > 0")
    # Purchases to expect in the period, had the customer always bought at the same pace.
    expected = (F.col("purchases") + 0.5) * horizon / (F.col("since_first") + horizon)
    features = [F.log1p(c).alias(c) for c in [*counts, "since_last", "since_first"]]
    return known.select("customer_id", *features, F.log(expected).alias("pace"), F.exp(-expected).alias("absence"), "returned")


def repeat_purchase_odds(facts: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``customer_id, probability`` of a purchase within ``horizon`` days from ``as_of`` on, for everyone who bought before.

    Sale lines from ``as_of`` on, returns, and lines without customer or date
    have no influence. Without any buyer ``horizon`` days earlier to learn from,
    every chance is one half.
    """
    usable = F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("transaction_date") < F.lit(as_of))
    purchases = checkpointed(facts.where(usable).select("customer_id", "transaction_date"))
    earlier = checkpointed(purchase_history(purchases, as_of - dt.timedelta(days=horizon), horizon))
    now = checkpointed(purchase_history(purchases, as_of, horizon))
    if earlier.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("probability"))
    inputs = [c for c in now.columns if c not in ("customer_id", "returned")]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    model = LogisticRegression(labelCol="returned", regParam=PENALTY).fit(assembler.transform(earlier))
    # The formula itself, as the fitted model holds on to the session, which not every session allows to be sent to tasks.
    weighted = sum((F.col(c) * w for c, w in zip(inputs, model.coefficients.toArray().tolist())), F.lit(model.intercept))
    return now.select("customer_id", (1 / (1 + F.exp(-weighted))).alias("probability"))
