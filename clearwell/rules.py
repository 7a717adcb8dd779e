"""Declarative configuration of the cleaning rules.

Every operator takes a :class:`Rules`, so supporting another monitoring network only requires
``dataclasses.replace(DEFAULT_RULES, ...)`` rather than new code.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Values treated as null. Matched against the whole field, case-sensitively and without trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Sample types classified as water.
WATER_TYPES = (
    "RIVER / RUNNING SURFACE WATER",
    "POND / LAKE / RESERVOIR WATER",
    "CANAL WATER",
    "CANAL WATER - SALINE",
    "FINAL SEWAGE EFFLUENT",
    "CRUDE SEWAGE",
    "ANY SEWAGE",
    "STORM SEWER OVERFLOW DISCHARGE",
    "STORM TANK EFFLUENT",
    "STORM TANK INFLUENT",
    "SURFACE DRAINAGE",
    "ANY TRADE EFFLUENT",
    "TRADE EFFLUENT - FRESHWATER RETURNED ABSTRACTED",
    "TRADE EFFLUENT - SALINE WATER RETURNED ABSTRACTED",
    "TRADE EFFLUENT - GROUNDWATER RETURNED ABSTRACTED",
    "GROUNDWATER",
    "GROUNDWATER - PURGED/PUMPED/REFILLED",
    "GROUNDWATER - STATIC/UNPURGED",
    "ANY LEACHATE",
    "MINEWATER",
    "MINEWATER (FLOWING/PUMPED)",
    "SEA WATER",
    "SEA WATER - INTERTIDAL",
    "SEA WATER AT HIGH TIDE",
    "SEA WATER AT LOW TIDE",
    "ESTUARINE WATER",
    "ESTUARINE WATER - INTERTIDAL",
    "ESTUARINE WATER AT HIGH TIDE",
    "ESTUARINE WATER AT LOW TIDE",
)

# Substrings that mark a sample type as non-water, matched anywhere in the name.
NON_WATER_SUBSTRINGS = (
    "SEDIMENT",
    "WHOLE ANIMAL",
    "MUSCLE",
    "LIVER",
    "DIGESTIVE GLAND",
    "BIOTA",
    "SOIL",
    "ASH",
    "GAS",
    "PRECIPITATION",
    "CALIBRATION WATER",
    "POTABLE WATER",
    "BOREHOLE GAS",
    "ANY NON-AQUEOUS LIQUID",
    "UNCODED",
    "ANY AGRICULTURAL",
    "ANY SEWAGE SLUDGE",
    "ANY TIPPED",
    "ALGAE",
    "SEAWEED",
    "INVERTEBRATE",
    "FISH",
    "FLATFISH",
    "BRYOPHYTE",
    "HIGHER PLANT",
    "RANUNCULUS",
    "FONTINALIS",
    "ANY OIL",
    "ANY BIOTA",
    "SOLID/SEDIMENT",
    "MOSS",
    "WRACK",
    "COCKLE",
    "MUSSEL",
    "OYSTER",
    "SHRIMP",
    "WORM",
    "TELLIN",
    "SCALLOP",
    "TROUT",
    "EEL",
    "ROACH",
    "FLOUNDER",
    "DAB",
    "PLAICE",
    "WHITEBAIT",
    "CONSTRUCTION",
)

# Non-water substrings matched only at the end of a word: WASTE matches, but WASTEWATER does not.
NON_WATER_WORD_ENDINGS = ("WASTE", "ANY WATER", "SOLE", "AIR")

# Lowercase units for codes, times of day, grid references and absolute masses.
NON_QUANTITATIVE_UNITS = (
    "coded",
    "text",
    "yes/no",
    "pres/nf",
    "pres/nft",
    "garber c",
    "hh.mm",
    "ngr",
    "deccafix",
    "ug",
)

# Substrings that mark a test as a field observation or an administrative record.
ADMINISTRATIVE_SUBSTRINGS = (
    "No flow",
    "No sample",
    "Site Inspection",
    "Present/Not found",
    "Pass/Fail",
    "Population Equivalent",
    "Sampling Frequency",
    "Photo Taken",
    "Weather :",
    "Bathing Water Profile",
    "National Grid Reference",
    "Sewage debris",
    "Foam Visible",
    "Colour : Abnormal",
    "Tarry residues",
    "MST Filtration",
    "Time of high tide",
    "Number of beach users",
    "Bathers per 100",
    "Type of flow",
    "Laboratory Sample Number",
    "State tide",
    "Colour (1/0)",
    "Tars/Floatg",
    "OilTypeQual",
    "WEATHER FLAG",
    "Borehole RefPt",
    "Sample Depth",
)

# Elements of the electrochemistry panel. Each has both a total and a dissolved measurement.
PANEL_ELEMENTS = (
    "Aluminium",
    "Arsenic",
    "Barium",
    "Boron",
    "Cadmium",
    "Calcium",
    "Chromium",
    "Copper",
    "Iron",
    "Lead",
    "Magnesium",
    "Manganese",
    "Mercury",
    "Nickel",
    "Potassium",
    "Silver",
    "Sodium",
    "Zinc",
)
DISSOLVED_SUFFIX = ", Dissolved"

# Tests relevant to electrochemical sensing.
PANEL_TESTS = (
    *PANEL_ELEMENTS,
    *(element + DISSOLVED_SUFFIX for element in PANEL_ELEMENTS),
    "Uranium, Dissolved",
    "Lithium, Dissolved",
    "Strontium, Filtered",
    "pH",
    "Conductivity at 25 C",
    "Conductivity at 20 C",
    "Temperature of Water",
    "Turbidity",
    "Chloride",
    "Ammoniacal Nitrogen as N",
    "Nitrogen, Total Oxidised as N",
    "Orthophosphate, reactive as P",
    "Nitrate as N",
    "Nitrite as N",
    "Sulphate as SO4",
    "Fluoride",
    "Oxygen, Dissolved as O2",
    "Oxygen, Dissolved, % Saturation",
    "Alkalinity to pH 4.5 as CaCO3",
    "Hardness, Total as CaCO3",
    "Solids, Suspended at 105 C",
    "BOD : 5 Day ATU",
    "Salinity : In Situ",
)

WATER_TEMPERATURE = "Temperature of Water"

# Tests analysed on a linear scale. All others span orders of magnitude and are log-transformed.
LINEAR_SCALE_TESTS = ("pH", WATER_TEMPERATURE)

# Physically plausible (min, max) results for each test, in standard units.
PLAUSIBLE_RANGES = {
    "Temperature of Water": (-5.0, 45.0),
    "pH": (1.0, 14.0),
    "Conductivity at 25 C": (0.0, 80000.0),
    "Conductivity at 20 C": (0.0, 80000.0),
    "Salinity : In Situ": (0.0, 50.0),
    "Solids, Suspended at 105 C": (0.0, 50000.0),
    "Oxygen, Dissolved, % Saturation": (0.0, 250.0),
    "Oxygen, Dissolved as O2": (0.0, 25.0),
    "Ammoniacal Nitrogen as N": (0.0, 1000.0),
    "Turbidity": (0.0, 10000.0),
}

# Substrings to replace, in order. The first two are the micro sign and the Greek letter mu.
UNIT_SPELLINGS = (
    ("µ", "u"),
    ("μ", "u"),
    ("US/CM", "uS/cm"),
    ("Us/cm", "uS/cm"),
    ("us/cm", "uS/cm"),
)
TEST_SPELLINGS = (("Conductivity at 20C", "Conductivity at 20 C"),)


@dataclass(frozen=True)
class UnitRule:
    """A conversion from any of the ``sources`` units to ``target``.

    A rule has both a multiplier and a divisor because ``x / 1000`` and ``x * 0.001`` can differ
    in floating point. A rule that only corrects the spelling is not ``reported`` as a conversion.
    """

    sources: tuple[str, ...]
    target: str
    multiplier: float = 1.0
    divisor: float = 1.0
    any_case: bool = True
    reported: bool = True


# Conversions to the standard unit of concentration, turbidity, conductivity, counts and salinity.
UNIT_RULES = (
    UnitRule(("ug/l",), "mg/l", divisor=1e3),
    UnitRule(("ng/l",), "mg/l", divisor=1e6),
    UnitRule(("pg/l",), "mg/l", divisor=1e9),
    UnitRule(("g/l",), "mg/l", multiplier=1e3),
    UnitRule(("ppm",), "mg/l"),
    UnitRule(("FTU",), "NTU"),
    UnitRule(("ntu",), "NTU", any_case=False, reported=False),
    UnitRule(("ms/cm",), "uS/cm", multiplier=1e3),
    UnitRule(("no/ml",), "no/100ml", multiplier=1e2, any_case=False),
    UnitRule(("no/ul",), "no/100ml", multiplier=1e5, any_case=False),
    UnitRule(("no/10ul",), "no/100ml", multiplier=1e4, any_case=False),
    UnitRule(("g/kg", "psu", "‰"), "ppt"),
)


@dataclass(frozen=True)
class Rules:
    """Configuration for filtering and normalising raw rows."""

    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    water_types: tuple[str, ...] = WATER_TYPES
    non_water_fragments: tuple[str, ...] = NON_WATER_SUBSTRINGS
    non_water_word_endings: tuple[str, ...] = NON_WATER_WORD_ENDINGS
    non_quantitative_units: tuple[str, ...] = NON_QUANTITATIVE_UNITS
    administrative_fragments: tuple[str, ...] = ADMINISTRATIVE_SUBSTRINGS
    panel_tests: tuple[str, ...] = PANEL_TESTS
    unit_spellings: tuple[tuple[str, str], ...] = UNIT_SPELLINGS
    test_spellings: tuple[tuple[str, str], ...] = TEST_SPELLINGS
    unit_rules: tuple[UnitRule, ...] = UNIT_RULES
    plausible_ranges: Mapping[str, tuple[float, float]] = field(
        default_factory=PLAUSIBLE_RANGES.copy
    )
    # Placeholder grid coordinates assigned to samples from unregistered sites.
    placeholder_easting: int = 500000
    placeholder_northings: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 8)


DEFAULT_RULES = Rules()
