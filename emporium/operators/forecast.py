"""Monthly demand per product, forecast from sparse counts.

Most products sell a few units a month, so their own mean is mostly luck. The
forecast draws it towards the mean of all products: it adds ``weight`` months of
average demand to the product's own history, in which a month counts ``decay``
times as much as the month after it. Both numbers are chosen by walk-forward
testing: they forecast earlier months from what was known before each, and those
with the least deviance win.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shrinkage:
    decay: float = 1.0
    weight: float = 1.0


CHOICES = [Shrinkage(decay, weight) for decay in (1.0, 0.85) for weight in (0.25, 0.5, 1.0, 2.0, 4.0, 8.0)]
#: Earlier months that are forecast to compare the choices.
TEST_MONTHS = 3


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def monthly_units(lines: DataFrame, orders: DataFrame, month: int, first: int) -> DataFrame:
    """``product_id, units``: each product's units in every month from ``first`` to the one before ``month``.

    Products without a line in these months are absent.
    """
    placed = orders.select("order_id", month_number(F.col("created_at")).alias("m")).where(F.col("m") < month)
    sums = (lines.where("product_id is not null").join(placed, "order_id").groupBy("product_id", "m")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("u")))
    by_month = F.map_from_entries(F.collect_list(F.struct("m", "u")))  # as many entries as there are months
    series = F.transform(F.sequence(F.lit(first), F.lit(month - 1)), lambda m: F.coalesce(F.try_element_at("by_month", m), F.lit(0.0)))
    return sums.groupBy("product_id").agg(by_month.alias("by_month")).select("product_id", series.alias("units"))


def weighted_mean(months: int, decay: float) -> tuple[Column, float]:
    """Units in the first ``months`` months, later ones counting more, and the months that they count as."""
    weights = [decay ** (months - 1 - i) for i in range(months)]
    total = F.aggregate(F.zip_with(F.slice("units", 1, months), F.array(*map(F.lit, weights)), lambda u, w: u * w),
                        F.lit(0.0), lambda a, b: a + b)
    return total, sum(weights)


def deviance(actual: Column, forecast: Column) -> Column:
    """Poisson deviance of one forecast (half of the usual one)."""
    return F.when(actual > 0, actual * F.log(actual / forecast)).otherwise(0.0) - actual + forecast


def choose_shrinkage(series: DataFrame, months: int, choices: list[Shrinkage] = CHOICES) -> Shrinkage:
    """The choice with the least deviance over the last months of ``series``, each forecast from those before it."""
    tested = range(max(1, months - TEST_MONTHS), months)
    if not tested:
        return Shrinkage()
    decays = sorted({c.decay for c in choices})
    months_of = {(m, decay): weighted_mean(m, decay) for m in tested for decay in decays}
    series = series.select("units", *(F.exists(F.slice("units", 1, m), lambda u: u > 0).alias(f"known {m}") for m in tested),
                           *(total.alias(f"{m} {decay}") for (m, decay), (total, _) in months_of.items())).checkpoint()
    known = {m: F.col(f"known {m}") for m in tested}
    sums = {key: (F.col(f"`{key[0]} {key[1]}`"), count) for key, (_, count) in months_of.items()}
    means = series.agg(*(F.avg(F.when(known[m], total / count)).alias(f"{m} {decay}") for (m, decay), (total, count) in sums.items())).first()
    errors = []
    for i, choice in enumerate(choices):
        error = F.lit(0.0)
        for m in tested:
            mean = means[f"{m} {choice.decay}"]
            if mean:
                total, count = sums[m, choice.decay]
                forecast = (total + choice.weight * mean) / (count + choice.weight)
                error += F.when(known[m], deviance(F.element_at("units", m + 1), forecast)).otherwise(0.0)
        errors.append(F.sum(error).alias(str(i)))
    found = series.agg(*errors).first()
    return min(zip(found, range(len(choices)), choices), key=lambda x: (x[0] or 0.0, x[1]))[2]


def demand_forecast(lines: DataFrame, orders: DataFrame, month: datetime.date | None = None,
                    shrinkage: Shrinkage | None = None) -> DataFrame:
    """``product_id, month, forecast``: the units of each product expected in ``month``.

    ``month`` is any day of it, by default the last one with an order. Only orders
    created before it count, and only products with a line in one get a row. An
    order's status doesn't matter. Without earlier orders there are no rows.
    """
    first, last = orders.agg(F.min(month_number(F.col("created_at"))), F.max(month_number(F.col("created_at")))).first()
    wanted = last if month is None else month.year * 12 + month.month - 1
    empty = "product_id bigint, month date, forecast double"
    if first is None or first >= wanted:
        return lines.sparkSession.createDataFrame([], empty)
    series = monthly_units(lines, orders, wanted, first).checkpoint()
    months = wanted - first
    shrinkage = shrinkage or choose_shrinkage(series, months)
    total, count = weighted_mean(months, shrinkage.decay)
    mean = series.agg(F.avg(total / count)).first()[0] or 0.0
    # a product whose lines all have quantity 0 in a shop without sales still gets a forecast above 0
    forecast = F.greatest((total + shrinkage.weight * mean) / (count + shrinkage.weight), F.lit(1e-9))
    return series.select("product_id", F.lit(datetime.date(wanted // 12, wanted % 12 + 1, 1)).alias("month"), forecast.alias("forecast"))
