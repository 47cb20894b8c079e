"""Lifetime value from models of repeat buying.

Two models describe a customer: the BG/NBD model says when they buy and whether
they have left for good, the Gamma-Gamma model what a purchase is worth. Both are
fitted to all customers by maximum likelihood; customers with the same history
count as one row with a weight, so the fit works on far fewer rows than there are
customers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientlens.functions import snapshot_literal
from clientlens.operators.likelihood import log_gamma, log_gamma_growth, maximise
from clientlens.session import ensure_python_package, stable


@dataclass(frozen=True)
class Purchasing:
    """BG/NBD: purchase rates vary as Gamma(r, alpha) a day, chances to leave after a purchase as Beta(a, b)."""

    r: float
    alpha: float
    a: float
    b: float

    @classmethod
    def of(cls, r: float, gap: float, odds: float, b: float) -> Purchasing:
        """The model by its mean ``gap`` in days and ``odds`` to leave, which data settle best."""
        return cls(r, r * gap, odds * b, b)


@dataclass(frozen=True)
class Spending:
    """Gamma-Gamma: values of purchases vary as Gamma(p, rate), the customers' rates as Gamma(q, v)."""

    p: float
    q: float
    v: float

    @classmethod
    def of(cls, p: float, q: float, level: float) -> Spending:
        """The model by the ``level`` of values, which data settle best."""
        return cls(p, q, level * q / p)

    @property
    def mean(self) -> float | None:
        """Mean value of a purchase over all customers; none if the model has no finite one."""
        return self.p * self.v / (self.q - 1) if self.q > 1 else None


def purchase_histories(priced: DataFrame, snapshot=None) -> DataFrame:
    """Per customer: repeat_purchases, recency_days, age_days and the mean_value of the repeat purchases.

    A purchase is a day with order lines before the snapshot; its value is what
    they sum to, lines without an amount adding nothing.
    """
    end = snapshot_literal(snapshot)
    lines = priced.where(F.col("customer_id").isNotNull() & (F.col("order_ts") < end))
    zero = F.lit(0).cast("decimal(18,2)")
    days = lines.groupBy("customer_id", F.to_date("order_ts").alias("day")).agg(
        F.coalesce(F.sum("line_total"), zero).alias("value")
    )
    found = days.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("repeat_purchases"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
        (F.sum("value") - F.min_by("value", "day")).cast("double").alias("repeat_value"),
    )
    return found.select(
        "customer_id",
        "repeat_purchases",
        F.date_diff("last", "first").alias("recency_days"),
        F.date_diff(F.to_date(end), "first").alias("age_days"),
        F.try_divide("repeat_value", "repeat_purchases").alias("mean_value"),
    )


def purchasing_likelihood(parameters: np.ndarray, rows: dict[str, np.ndarray]) -> np.ndarray:
    """Log-likelihood of (repeat_purchases, recency_days, age_days) under the BG/NBD model."""
    r, alpha, a, b = parameters
    x, recency, age = rows["repeat_purchases"], rows["recency_days"], rows["age_days"]
    counts, which = np.unique(x, return_inverse=True)
    common = log_gamma_growth(r, counts) + log_gamma_growth(b, counts) - log_gamma_growth(a + b, counts)
    stayed = -r * np.log1p(age / alpha) - x * np.log(alpha + age)
    left = np.log(a) - np.log(b + np.maximum(x - 1, 0)) - r * np.log1p(recency / alpha) - x * np.log(alpha + recency)
    return common[which] + np.logaddexp(stayed, np.where(x > 0, left, -np.inf))


def spending_likelihood(parameters: np.ndarray, rows: dict[str, np.ndarray]) -> np.ndarray:
    """Log-likelihood of the mean_value of the repeat purchases under the Gamma-Gamma model."""
    p, q, v = parameters
    x, m = rows["repeat_purchases"], rows["mean_value"]
    counts, which = np.unique(x, return_inverse=True)
    common = log_gamma_growth(q, p * counts) - log_gamma(p * counts)
    return common[which] - np.log(m) - q * np.log1p(x * m / v) + p * x * np.log(x * m / (x * m + v))


def fit_purchasing(histories: DataFrame) -> Purchasing:
    """The BG/NBD model of greatest likelihood for customers with such histories."""
    columns = ["repeat_purchases", "recency_days", "age_days"]

    def likelihood(found: np.ndarray, rows: dict[str, np.ndarray]) -> np.ndarray:
        return purchasing_likelihood(np.array(astuple(Purchasing.of(*found))), rows)

    equal = stable(histories.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")))
    age, repeats = equal.agg(F.avg("age_days"), F.avg("repeat_purchases")).first()
    if age is None:
        raise ValueError("no customer has bought anything")
    return Purchasing.of(*maximise(equal, columns, likelihood, [1.0, (age + 1) / (repeats + 1), 0.3, 3.0]).tolist())


def fit_spending(histories: DataFrame) -> Spending:
    """The Gamma-Gamma model of greatest likelihood for customers whose repeat purchases are worth something."""
    columns = ["repeat_purchases", "mean_value"]

    def likelihood(found: np.ndarray, rows: dict[str, np.ndarray]) -> np.ndarray:
        return spending_likelihood(np.array(astuple(Spending.of(*found))), rows)

    valued = histories.where(F.col("mean_value") > 0)
    equal = stable(valued.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")))
    mean = equal.agg(F.avg("mean_value")).first()[0]
    if mean is None:
        raise ValueError("no customer has a repeat purchase of any value")
    return Spending.of(*maximise(equal, columns, likelihood, [2.0, 4.0, mean]).tolist())


def _hypergeometric(first: float, second: float, third: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Gauss's 2F1 for 0 <= z < 1 by its series, until no term changes any sum."""
    total, term, k = np.ones_like(z), np.ones_like(z), 0
    while np.any(np.abs(term) > 1e-16 * np.abs(total)):
        term = term * (first + k) * (second + k) / (third + k) * z / (k + 1)
        total = total + term
        k += 1
    return total


def future_purchases(model: Purchasing, days: float, histories: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Probability of still being a customer, and expected purchases in the next ``days``.

    ``histories``: repeat purchases, recency and age of each customer.
    """
    r, alpha, a, b = astuple(model)
    if abs(a - 1) < 1e-6:
        a = 1 + 1e-6  # the formula has a removable gap at 1
    x, recency, age = histories
    last = np.maximum(b + x - 1, 1e-300)
    gone = np.where(x > 0, a / last * np.exp((r + x) * np.log((alpha + age) / (alpha + recency))), 0)
    z = days / (alpha + age + days)
    # Euler's transformation leaves small parameters, so many purchases don't overflow
    rest = (1 - z) ** (a - 1) * _hypergeometric(a + b - 1 - r, a - 1, a + b + x - 1, z)
    return 1 / (1 + gone), (a + b + x - 1) / (a - 1) * (1 - rest) / (1 + gone)


def expected_value(model: Spending) -> Column:
    """Expected value of a customer's next purchase, between their own mean and that of all."""
    p, q, v = astuple(model)
    x, m = F.col("repeat_purchases"), F.col("mean_value")
    own = F.lit(p) * (F.lit(v) + x * m) / (F.lit(p) * x + F.lit(q - 1))
    return F.when(m > 0, own).otherwise(F.lit(model.mean).cast("double"))


def lifetime_value(
    histories: DataFrame, purchasing: Purchasing, spending: Spending, days: int = 365, margin: float = 0.65
) -> DataFrame:
    """``histories`` with p_alive, expected_purchases and expected_value for the next ``days``, and estimated_clv."""
    ensure_python_package(histories.sparkSession)

    @F.arrow_udf("p_alive double, expected_purchases double")
    def predict(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            numbers = tuple(c.to_numpy(zero_copy_only=False).astype(float) for c in columns)
            alive, purchases = future_purchases(purchasing, days, numbers)
            yield pa.StructArray.from_arrays([pa.array(alive), pa.array(purchases)], ["p_alive", "expected_purchases"])

    found = histories.withColumn("_next", predict("repeat_purchases", "recency_days", "age_days"))
    found = found.withColumn("_value", expected_value(spending))
    return found.select(
        *histories.columns,
        "_next.p_alive",
        "_next.expected_purchases",
        F.col("_value").alias("expected_value"),
        (F.col("_next.expected_purchases") * F.col("_value") * margin).alias("estimated_clv"),
    )
