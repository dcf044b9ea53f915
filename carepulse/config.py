"""Slice of the sources to analyse, and the fixed lookup values of the domain."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Official IBGE numeric code of each Brazilian state, by abbreviation.
STATE_CODES: dict[str, int] = {
    "RO": 11, "AC": 12, "AM": 13, "RR": 14, "PA": 15, "AP": 16, "TO": 17,
    "MA": 21, "PI": 22, "CE": 23, "RN": 24, "PB": 25, "PE": 26, "AL": 27,
    "SE": 28, "BA": 29, "MG": 31, "ES": 32, "RJ": 33, "SP": 35, "PR": 41,
    "SC": 42, "RS": 43, "MS": 50, "MT": 51, "GO": 52, "DF": 53,
}

# Short Portuguese month labels used on charts, for months '01'..'12'.
MONTH_LABELS: dict[str, str] = {
    "01": "Jan", "02": "Fev", "03": "Mar", "04": "Abr", "05": "Mai", "06": "Jun",
    "07": "Jul", "08": "Ago", "09": "Set", "10": "Out", "11": "Nov", "12": "Dez",
}

# Names given to the pressure profiles, from the highest mean admissions per bed down.
PROFILE_NAMES: tuple[str, ...] = ("Alta pressão", "Estável", "Capacidade ociosa")

# Decoded sex labels: '1' male, '3' female, anything else unknown.
SEX_MALE, SEX_FEMALE, SEX_UNKNOWN = "Masculino", "Feminino", "Ignorado"

# Stays strictly longer than this many days count as long stays.
LONG_STAY_DAYS = 90


@dataclass(frozen=True)
class Slice:
    """The state, years and months an analysis covers.

    Admission files are selected by the state's numeric code (the first two
    digits of the managing municipality), by reporting year and by zero-padded
    reporting month; the bed file by state abbreviation and ``YYYYMM`` period.
    """

    state: str = "SP"
    years: tuple[int, ...] = (2024,)
    months: tuple[int, ...] = (2, 6, 8, 12)

    def __post_init__(self) -> None:
        if self.state not in STATE_CODES:
            raise ValueError(f"unknown state abbreviation: {self.state!r}")
        if not self.years or not self.months:
            raise ValueError("a slice needs at least one year and one month")
        for m in self.months:
            if not 1 <= m <= 12:
                raise ValueError(f"month out of range: {m}")

    @property
    def state_code(self) -> str:
        return str(STATE_CODES[self.state])

    @property
    def year_texts(self) -> tuple[str, ...]:
        return tuple(str(y) for y in self.years)

    @property
    def month_texts(self) -> tuple[str, ...]:
        return tuple(f"{m:02d}" for m in self.months)

    @property
    def periods(self) -> tuple[int, ...]:
        return tuple(y * 100 + m for y in self.years for m in self.months)

    def admission_filter(self) -> Column:
        """Exact-text slice predicate on raw admission claims; pushes down to Parquet."""
        return (
            F.col("UF_ZI").startswith(self.state_code)
            & F.col("ANO_CMPT").isin(*self.year_texts)
            & F.col("MES_CMPT").isin(*self.month_texts)
        )

    def state_year_filter(self) -> Column:
        return F.col("UF_ZI").startswith(self.state_code) & F.col("ANO_CMPT").isin(*self.year_texts)

    def bed_filter(self) -> Column:
        return (F.col("UF") == self.state) & F.col("COMP").isin(*self.periods)


DEFAULT_SLICE = Slice()

# Two full years of every month, for seasonality that keeps years apart.
TWO_YEAR_SLICE = Slice(years=(2023, 2024), months=tuple(range(1, 13)))
