"""Check each sample's results for consistency with known chemical relationships."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearwell.analysis.chemistry import build_sample_matrix
from clearwell.analysis.readings import is_measured
from clearwell.functions.literals import look_up
from clearwell.schema import SAMPLE_KEY

# Expected unit of each test used in the relations.
RELATED_TESTS = {
    "Calcium": "mg/l",
    "Magnesium": "mg/l",
    "Sodium": "mg/l",
    "Potassium": "mg/l",
    "Chloride": "mg/l",
    "Sulphate as SO4": "mg/l",
    "Alkalinity to pH 4.5 as CaCO3": "mg/l",
    "Hardness, Total as CaCO3": "mg/l",
    "Nitrate as N": "mg/l",
    "Nitrite as N": "mg/l",
    "Nitrogen, Total Oxidised as N": "mg/l",
    "Oxygen, Dissolved as O2": "mg/l",
    "Oxygen, Dissolved, % Saturation": "%",
    "Temperature of Water": "cel",
    "Salinity : In Situ": "ppt",
}


@dataclass(frozen=True)
class Relation:
    """Two SQL expressions over the sample matrix that should agree to a relative ``tolerance``."""

    name: str
    measured: str
    expected: str
    tolerance: float


_KELVIN = "(temperature_of_water + 273.15)"

# Oxygen solubility at one atmosphere, in mg/l (Benson and Krause, 1984).
_OXYGEN_SOLUBILITY = f"""exp(
    -139.34411 + 1.575701e5 / {_KELVIN} - 6.642308e7 / pow({_KELVIN}, 2)
    + 1.2438e10 / pow({_KELVIN}, 3) - 8.621949e11 / pow({_KELVIN}, 4)
    - coalesce(salinity_in_situ, 0)
        * (0.017674 - 10.754 / {_KELVIN} + 2140.7 / pow({_KELVIN}, 2)))"""

RELATIONS = (
    # Compare cations with anions, each divided by its equivalent weight.
    Relation(
        "charge_balance",
        "calcium / 20.04 + magnesium / 12.15 + sodium / 22.99 + potassium / 39.10",
        "chloride / 35.45 + sulphate_as_so4 / 48.03 + alkalinity_to_ph_4_5_as_caco3 / 50.04"
        " + coalesce(nitrate_as_n, 0) / 14.01",
        0.2,
    ),
    Relation(
        "hardness",
        "hardness_total_as_caco3",
        "2.497 * calcium + 4.118 * magnesium",
        0.1,
    ),
    Relation(
        "oxidised_nitrogen",
        "nitrogen_total_oxidised_as_n",
        "nitrate_as_n + nitrite_as_n",
        0.1,
    ),
    Relation(
        "oxygen_saturation",
        "oxygen_dissolved_as_o2",
        f"oxygen_dissolved_saturation / 100 * {_OXYGEN_SOLUBILITY}",
        0.1,
    ),
)


def check_relations(
    readings: DataFrame, relations: Sequence[Relation] = RELATIONS
) -> DataFrame:
    """Return one row per sample and relation for which the required tests were measured.

    ``gap`` is the difference between the measured and expected values, relative to their mean.
    Censored results are excluded, since a detection limit is not the sample's true value.
    """
    has_expected_unit = F.col("unit") == look_up(RELATED_TESTS, F.col("test"))
    comparable = readings.filter(has_expected_unit & is_measured())
    relation_structs = (
        F.struct(
            F.lit(relation.name).alias("relation"),
            F.expr(relation.measured).alias("measured"),
            F.expr(relation.expected).alias("expected"),
            F.lit(relation.tolerance).alias("tolerance"),
        )
        for relation in relations
    )
    relative_diff_sql = "coalesce(try_divide(2 * (measured - expected), abs(measured) + abs(expected)), 0)"
    return (
        build_sample_matrix(comparable, list(RELATED_TESTS))
        .select(*SAMPLE_KEY, F.inline(F.array(*relation_structs)))
        .dropna(subset=["measured", "expected"])
        .withColumn("gap", F.expr(relative_diff_sql))
        .withColumn("is_consistent", F.expr("round(abs(gap), 9) <= tolerance"))
        .drop("tolerance")
    )
