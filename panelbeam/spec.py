"""Column names and catalogues shared by every panel operator.

A panel is a table of values by entity, indicator and period. ``PanelSpec``
names those columns so that the same operators run on the education extract
(country, indicator code, year) and on panels derived from other tables
(nation, order priority, year).
"""

from __future__ import annotations

from dataclasses import dataclass

# The indicators the growth report covers, with the friendly label used in
# its output (code: label).
CATALOGUE: dict[str, str] = {
    "SE.ADT.LITR.ZS": "taxa_alfabetizacao_adulta",
    "SE.XPD.TOTL.GB.ZS": "pct_gasto_publico_em_educacao",
    "SE.XPD.TOTL.GD.ZS": "pct_pib_investido_em_educacao",
}

# Source headers of the published extract and their snake-case names; the
# stored long feed uses year_text and value_text for Year and Value.
SOURCE_HEADERS: dict[str, str] = {
    "Country Name": "country_name",
    "Country Code": "country_code",
    "Indicator Name": "indicator_name",
    "Indicator Code": "indicator_code",
    "Year": "year",
    "Value": "value",
    "year_text": "year",
    "value_text": "value",
}

# Summary columns and the header the report file uses for them.
REPORT_HEADERS: dict[str, str] = {
    "first_period": "ano_inicial",
    "last_period": "ano_final",
    "first_value": "valor_inicial",
    "last_value": "valor_final",
    "abs_growth": "crescimento_absoluto",
    "pct_growth": "crescimento_percentual",
    "indicator_label": "indicador_amigavel",
    "growth_rank": "ranking_crescimento",
}

ID_COLUMNS = ("country_name", "country_code", "indicator_name", "indicator_code")

SUMMARY_COLUMNS = (
    "first_period",
    "last_period",
    "first_value",
    "last_value",
    "abs_growth",
    "pct_growth",
    "indicator_label",
    "growth_rank",
)


@dataclass(frozen=True)
class PanelSpec:
    """Names of the entity, indicator, period and value columns of a panel."""

    entity: str = "country_name"
    indicator: str = "indicator_code"
    period: str = "year"
    value: str = "value"

    @property
    def series(self) -> list[str]:
        """Columns that identify one time series."""
        return [self.entity, self.indicator]

    @property
    def cross_section(self) -> list[str]:
        """Columns that identify one indicator in one period across entities."""
        return [self.indicator, self.period]

    @property
    def cell(self) -> list[str]:
        """Columns that identify one cell of the panel."""
        return [self.entity, self.indicator, self.period]


EDUCATION = PanelSpec()
