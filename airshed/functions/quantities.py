"""Sensor measurement parameter ids, valid ranges and unit conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.columns import ColumnOrName

# Parameter ids of the measurement API.
PM25 = 1
PM10 = 2
HUMIDITY = 8

# Sentinel values that sensors report in place of a measurement.
LOW_ERROR_CODE = -999
HIGH_ERROR_CODE = 9999

MAX_PARTICLES_UG_M3 = 1000

# Molar masses in g/mol, and molar volume in L/mol at 25 degrees Celsius and 1 atmosphere.
MOLAR_MASSES = {"no2": 46.01, "o3": 48.00, "co": 28.01, "so2": 64.07}
MOLAR_VOLUME = 24.45

POLLUTANTS = ("pm25", "pm10", "no2", "o3", "co", "so2")
STANDARD_UNITS = {
    **dict.fromkeys(POLLUTANTS, "ug/m3"),
    "temperature": "c",
    "humidity": "%",
}


def is_valid_measurement() -> Column:
    """Return true if ``value`` is strictly between the error codes, which also excludes NaN."""
    return (F.col("value") > LOW_ERROR_CODE) & (F.col("value") < HIGH_ERROR_CODE)


def is_valid_particulate(*parameter_ids: int) -> Column:
    """Return true for an in-range particulate concentration of one of the given parameters."""
    is_in_range = F.col("value").between(0, MAX_PARTICLES_UG_M3)
    return F.col("parameter_id").isin(*parameter_ids) & is_in_range


def is_valid_humidity() -> Column:
    """Return true for a relative humidity reading between 0 and 100 percent."""
    return (F.col("parameter_id") == HUMIDITY) & F.col("value").between(0, 100)


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name."""
    return F.lower(F.trim(name))


def normalize_units(units: ColumnOrName) -> Column:
    """Trim and lowercase units, mapping the micro sign and Greek mu to u and superscript 3 to 3."""
    return F.translate(
        normalize_name(units), "\N{MICRO SIGN}\N{GREEK SMALL LETTER MU}³", "uu3"
    )


def to_standard_units(value: Column, quantity: Column, units: Column) -> Column:
    """Convert a value to a ``std_value`` and ``std_units`` struct, or null if unsupported.

    ``quantity`` and ``units`` must already be normalized.
    """

    def build_result(std_value: Column, std_units: str) -> Column:
        return F.struct(
            std_value.alias("std_value"), F.lit(std_units).alias("std_units")
        )

    molar_mass = F.coalesce(
        *(F.when(quantity == gas, mass) for gas, mass in MOLAR_MASSES.items())
    )
    from_ppb = value * molar_mass / MOLAR_VOLUME
    return (
        F.when(units == "ug/m3", build_result(value, "ug/m3"))
        .when(units == "c", build_result(value, "c"))
        .when(units.isin("%", "percent"), build_result(value, "%"))
        .when(units == "f", build_result((value - 32) / 1.8, "c"))
        .when(
            (units == "ppb") & molar_mass.isNotNull(), build_result(from_ppb, "ug/m3")
        )
        .when(
            (units == "ppm") & molar_mass.isNotNull(),
            build_result(from_ppb * 1000, "ug/m3"),
        )
    )
