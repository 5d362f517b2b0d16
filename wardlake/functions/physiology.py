"""Physiological quantities derived from other measurements. Null inputs propagate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.columns import column

ROOM_AIR_FIO2 = 0.21


def mean_arterial_pressure(
    sbp: Column | str = "sbp", dbp: Column | str = "dbp"
) -> Column:
    """Compute mean arterial pressure, assuming diastole lasts twice as long as systole."""
    return (column(sbp) + 2 * column(dbp)) / 3


def shock_index(
    heart_rate: Column | str = "heart_rate", sbp: Column | str = "sbp"
) -> Column:
    """Return heart rate divided by systolic pressure, or null if the pressure is not positive."""
    return F.try_divide(column(heart_rate), F.when(column(sbp) > 0, column(sbp)))


def pf_ratio(pao2: Column | str = "pao2", fio2: Column | str = "fio2") -> Column:
    """Compute the PaO2/FiO2 ratio, assuming room air if FiO2 is null or not positive."""
    return column(pao2) / F.when(column(fio2) > 0, column(fio2)).otherwise(
        ROOM_AIR_FIO2
    )


def pao2_from_spo2(spo2: Column | str = "spo2") -> Column:
    """Estimate PaO2 from an oxygen saturation strictly between 0 and 100 percent.

    Uses Ellis's inversion (J Appl Physiol, 1989) of the Severinghaus dissociation curve.
    """
    saturation = column(spo2) / 100
    a = F.try_divide(11700 * saturation, 1 - saturation)
    b = F.sqrt(50**3 + a * a)
    return F.when((saturation > 0) & (saturation < 1), F.cbrt(b + a) - F.cbrt(b - a))
