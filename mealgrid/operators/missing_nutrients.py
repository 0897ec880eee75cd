"""Estimates for nutrient cells of food files that hold no number.

A food's energy is what its protein, carbs and fat give, at 4, 4 and 9 kilocalories a gram.
So one missing cell of these four follows from the other three. Where more are missing, the
energy that is left is shared out as in typical foods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.text import holds_number, parse_decimal

#: Kilocalories that a gram gives.
ENERGY = {"protein": 4.0, "carbs": 4.0, "fat": 9.0}
ESTIMATED = ["calories", *ENERGY]
#: One in so many rows measures the estimates; nothing is learned from it.
HELD_OUT = 10
_LARGEST = 99_999_999.99


def _estimate(nutrient: str, cells: dict[str, Column], typical: dict[str, float]) -> Column:
    """The estimate from the row's other cells; ``cells`` are null where nothing is known."""
    typical_energy = {n: ENERGY[n] * max(typical[n], 0.01) for n in ENERGY}
    if nutrient == "calories":
        parts = [F.coalesce(cells[n] * ENERGY[n], F.lit(typical_energy[n])) for n in ENERGY]
        known = cells["protein"].isNotNull() | cells["carbs"].isNotNull() | cells["fat"].isNotNull()
        return F.when(known, sum(parts, F.lit(0.0))).otherwise(typical["calories"])
    others = [n for n in ENERGY if n != nutrient]
    left = cells["calories"] - sum((F.coalesce(cells[n] * ENERGY[n], F.lit(0.0)) for n in others), F.lit(0.0))
    unknown = sum((F.when(cells[n].isNull(), typical_energy[n]).otherwise(0.0) for n in others),
                  F.lit(typical_energy[nutrient]))
    return F.coalesce(left * typical_energy[nutrient] / unknown / ENERGY[nutrient], F.lit(typical[nutrient]))


def missing_nutrient_estimates(aliased: DataFrame) -> DataFrame:
    """``source_file, line_no, nutrient, estimate, held_out`` for raw text cells under canonical names.

    Cells without a number are estimated, and to measure the result also every storable number
    of each tenth line (``held_out``). An estimate never looks at its own cell. Numbers too
    large to store are neither estimated nor used. Typical amounts are medians of the other lines.
    """
    held_out = F.col("line_no") % HELD_OUT == 0
    cells = aliased.select("source_file", "line_no", held_out.alias("held_out"), *[
        c for n in ESTIMATED for c in (
            (~holds_number(F.col(n))).alias(f"no_{n}"),
            F.when(holds_number(F.col(n)), parse_decimal(F.col(n))).cast("double").alias(n))])
    # One row of medians reaches the driver.
    medians = cells.where(~F.col("held_out")).agg(*[F.percentile_approx(n, 0.5).alias(n) for n in ESTIMATED]).first()
    typical = {n: max(medians[n] or 0.0, 0.0) for n in ESTIMATED}
    known = {n: F.col(n) for n in ESTIMATED}
    estimates = F.array(*[F.struct(
        F.lit(n).alias("nutrient"),
        F.least(F.greatest(_estimate(n, known, typical), F.lit(0.0)), F.lit(_LARGEST)).cast("decimal(10,2)").alias("estimate"),
        (F.col(f"no_{n}") | (F.col("held_out") & F.col(n).isNotNull())).alias("wanted"),
        F.col(n).isNotNull().alias("held_out")) for n in ESTIMATED])
    return (cells.select("source_file", "line_no", F.inline(estimates)).where("wanted")
            .select("source_file", "line_no", "nutrient", "estimate", "held_out"))
