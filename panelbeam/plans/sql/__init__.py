"""Expected-result SQL for jobs whose result plain SQL can state.

Each constant computes the same rows as the job of the same name in
``panelbeam.plans.jobs``, written for DuckDB over views named after the
tables. The test suite runs them and compares. Jobs that depend on file
order (keep-first cleaning) are checked against a row-by-row model in
the tests instead, since a SQL view has no row order.
"""

from __future__ import annotations

from panelbeam.functions.text import NULL_TOKENS
from panelbeam.spec import CATALOGUE

YEARS = list(range(1970, 2018))

# Python's str.strip() white space, as an RE2 character class.
_WS = r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])$"


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_TOKENS = "(" + ", ".join(_lit(t) for t in NULL_TOKENS) + ")"
_CODES = "(" + ", ".join(_lit(c) for c in CATALOGUE) + ")"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _label(expr: str) -> str:
    whens = " ".join(f"WHEN {_lit(k)} THEN {_lit(v)}" for k, v in CATALOGUE.items())
    return f"CASE {expr} {whens} END"


SELECT_CODES_SQL = f"SELECT * FROM indicator_long WHERE indicator_code IN {_CODES}"

LABEL_CODES_SQL = f"SELECT *, {_label('indicator_code')} AS indicator_label FROM indicator_long"

DROP_MISSING_SQL = f"""
SELECT * FROM indicator_long
WHERE country_name IS NOT NULL AND country_name NOT IN {_TOKENS}
  AND indicator_code IS NOT NULL AND indicator_code NOT IN {_TOKENS}
  AND year_text IS NOT NULL AND year_text NOT IN {_TOKENS}
"""

RENAME_COLUMNS_SQL = """
SELECT country_name, country_code, indicator_name, indicator_code,
       year_text AS year, value_text AS value, source, loaded_at
FROM indicator_long
"""

UNPIVOT_PERIODS_SQL = f"""
SELECT country_name, country_code, indicator_name, indicator_code,
       unnest([{", ".join(_lit(str(y)) for y in YEARS)}]) AS year_text,
       unnest([{", ".join(f"y{y}" for y in YEARS)}]) AS value_text
FROM indicator_wide
"""

VALUE_PARSE_REPORT_SQL = f"""
WITH cells AS (
  SELECT unnest([{", ".join(str(y) for y in YEARS)}]) AS year,
         unnest([{", ".join(f"y{y}" for y in YEARS)}]) AS cell
  FROM indicator_wide
)
SELECT CAST(year AS INTEGER) AS year,
       count(*) AS cells,
       count(*) FILTER (WHERE cell IS NULL) AS null_cells,
       count(*) FILTER (WHERE cell IN {_TOKENS}) AS token_cells,
       count(*) FILTER (WHERE cell NOT IN {_TOKENS} AND regexp_matches({_strip('cell')}, '{_NUMBER}')) AS parsed_cells,
       count(*) FILTER (WHERE cell NOT IN {_TOKENS} AND NOT regexp_matches({_strip('cell')}, '{_NUMBER}')) AS junk_cells
FROM cells GROUP BY year
"""

UNMAPPED_CODES_SQL = f"""
WITH codes AS (SELECT indicator_code, count(*) AS n_rows FROM indicator_wide GROUP BY indicator_code)
SELECT c.indicator_code, c.n_rows,
       coalesce({_strip('c.indicator_code')} IN (SELECT series_code FROM series_meta), false) AS trimmed_match,
       coalesce(lower({_strip('c.indicator_code')}) IN (SELECT lower(series_code) FROM series_meta), false) AS case_match
FROM codes c
WHERE c.indicator_code IS NULL OR c.indicator_code NOT IN (SELECT series_code FROM series_meta)
"""

SYNTHETIC_PANEL_SQL = f"""
WITH ent AS (SELECT table_name AS country_name, country_code, income_group FROM country_meta WHERE region IS NOT NULL),
ind AS (SELECT series_code AS indicator_code, indicator_name FROM series_meta WHERE series_code IN {_CODES}),
grid AS (
  SELECT e.*, i.*, CAST(y.range AS INTEGER) AS year
  FROM ent e CROSS JOIN ind i CROSS JOIN range(2010, 2016) y
),
drawn AS (
  SELECT *, CAST(('0x' || substr(md5('42|' || country_code || '|' || indicator_code || '|' || CAST(year AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u
  FROM grid
)
SELECT country_name, country_code, indicator_name, indicator_code, year,
  CASE WHEN indicator_code = 'SE.ADT.LITR.ZS'
       THEN least(100.0, (CASE WHEN income_group = 'Low income' THEN 70.0 ELSE 90.0 END) + (0.5 + u) * (year - 2010))
       ELSE (CASE WHEN income_group = 'High income: member' THEN 4.0 ELSE 5.0 END) - 0.2 + 0.6 * u
  END AS value
FROM drawn
"""

MASK_PERIODS_SQL = f"""
SELECT country_name, country_code, indicator_name, indicator_code, year,
       CASE WHEN year = 2012 THEN NULL ELSE value END AS value
FROM ({SYNTHETIC_PANEL_SQL})
"""

NATION_PRIORITY_PANEL_SQL = """
WITH sums AS (
  SELECT c.c_nationkey AS k, o.o_orderpriority AS p, CAST(year(o.o_orderdate) AS INTEGER) AS y,
         CAST(sum(CAST(o.o_totalprice AS DECIMAL(18, 2))) * 100 AS DOUBLE) AS v
  FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
  GROUP BY 1, 2, 3
),
pr AS (SELECT DISTINCT o_orderpriority AS p FROM orders WHERE o_orderpriority IS NOT NULL),
grid AS (
  SELECT n.n_name, n.n_nationkey AS k, pr.p, CAST(y.range AS INTEGER) AS y
  FROM nation n CROSS JOIN pr CROSS JOIN range(1995, 2002) y
)
SELECT g.n_name, g.p AS o_orderpriority, g.y AS year,
  CASE WHEN g.p = '5-LOW' THEN NULL
       WHEN g.k % 8 = 0 AND g.p = '2-HIGH' THEN NULL
       WHEN (g.k + g.y) % 5 = 0 THEN NULL
       WHEN g.k = 7 AND g.y = 1995 THEN 0.0
       ELSE s.v END AS value
FROM grid g LEFT JOIN sums s ON s.k = g.k AND s.p = g.p AND s.y = g.y
"""

CUSTOMER_PRIORITY_PANEL_SQL = """
WITH sums AS (
  SELECT o_custkey, o_orderpriority, CAST(year(o_orderdate) AS INTEGER) AS year,
         CAST(sum(CAST(o_totalprice AS DECIMAL(18, 2))) * 100 AS DOUBLE) AS value
  FROM orders GROUP BY 1, 2, 3
),
cust AS (SELECT DISTINCT o_custkey FROM orders WHERE o_custkey IS NOT NULL),
pr AS (SELECT DISTINCT o_orderpriority FROM orders WHERE o_orderpriority IS NOT NULL),
grid AS (
  SELECT c.o_custkey, pr.o_orderpriority, CAST(y.range AS INTEGER) AS year
  FROM cust c CROSS JOIN pr CROSS JOIN range(1995, 2002) y
)
SELECT g.o_custkey, g.o_orderpriority, g.year, s.value
FROM grid g LEFT JOIN sums s USING (o_custkey, o_orderpriority, year)
"""


def _panel_growth(panel_sql: str, entity: str) -> str:
    """Two-step fill, endpoints, growth and rank of a unique-cell panel."""
    return f"""
WITH panel AS ({panel_sql}),
a AS (SELECT *, median(value) OVER (PARTITION BY {entity}, o_orderpriority) AS ma FROM panel),
b AS (SELECT *, coalesce(value, ma) AS va FROM a),
c AS (SELECT *, median(va) OVER (PARTITION BY o_orderpriority, year) AS mb FROM b),
filled AS (SELECT {entity}, o_orderpriority, year, coalesce(va, mb) AS value FROM c WHERE coalesce(va, mb) IS NOT NULL),
ends AS (
  SELECT {entity}, o_orderpriority, min(year) AS first_period, max(year) AS last_period,
         arg_min(value, year) AS first_value, arg_max(value, year) AS last_value
  FROM filled GROUP BY 1, 2
),
g AS (
  SELECT *, last_value - first_value AS abs_growth,
         CASE WHEN first_value = 0 THEN NULL ELSE (last_value - first_value) / first_value * 100 END AS pct_growth
  FROM ends
)
SELECT {entity}, o_orderpriority, first_period, last_period, first_value, last_value, abs_growth, pct_growth,
       CASE WHEN pct_growth IS NULL THEN NULL
            ELSE CAST(rank() OVER (PARTITION BY o_orderpriority ORDER BY pct_growth DESC NULLS LAST) AS BIGINT) END AS growth_rank
FROM g
ORDER BY o_orderpriority, growth_rank NULLS LAST, {entity}
"""


NATION_PRIORITY_GROWTH_SQL = _panel_growth(NATION_PRIORITY_PANEL_SQL, "n_name")
CUSTOMER_PRIORITY_GROWTH_SQL = _panel_growth(CUSTOMER_PRIORITY_PANEL_SQL, "o_custkey")

PRIORITY_PANEL_FILL_REPORT_SQL = f"""
WITH panel AS ({NATION_PRIORITY_PANEL_SQL}),
a AS (SELECT *, median(value) OVER (PARTITION BY n_name, o_orderpriority) AS ma FROM panel),
b AS (SELECT *, median(coalesce(value, ma)) OVER (PARTITION BY o_orderpriority, year) AS mb FROM a)
SELECT o_orderpriority, year, count(*) AS cells, count(value) AS observed,
       count(*) FILTER (WHERE value IS NULL AND ma IS NOT NULL) AS filled_series,
       count(*) FILTER (WHERE value IS NULL AND ma IS NULL AND mb IS NOT NULL) AS filled_cross,
       count(*) FILTER (WHERE value IS NULL AND ma IS NULL AND mb IS NULL) AS dropped
FROM b GROUP BY 1, 2
"""


def _clean_id(col: str) -> str:
    return _strip(f"CASE WHEN {col} IN {_TOKENS} THEN NULL ELSE {col} END")


def _number(expr: str) -> str:
    return f"CASE WHEN regexp_matches({_strip(expr)}, '{_NUMBER}') THEN TRY_CAST({_strip(expr)} AS DOUBLE) END"


# The typed wide panel: ids cleaned, one row per row and year, values parsed,
# rows without a name or code dropped; nulls and duplicates kept.
_TYPED_WIDE = f"""
SELECT country_name, country_code, indicator_name, indicator_code, CAST(year AS INTEGER) AS year,
       {_number('cell')} AS value
FROM (
  SELECT {_clean_id('country_name')} AS country_name, {_clean_id('country_code')} AS country_code,
         {_clean_id('indicator_name')} AS indicator_name, {_clean_id('indicator_code')} AS indicator_code,
         unnest([{", ".join(str(y) for y in YEARS)}]) AS year,
         unnest([{", ".join(f"y{y}" for y in YEARS)}]) AS cell
  FROM indicator_wide
)
WHERE country_name IS NOT NULL AND indicator_code IS NOT NULL
"""

_STEP_A = f"""
SELECT country_name, country_code, indicator_name, indicator_code, year, value AS observed,
       median(value) OVER (PARTITION BY country_name, indicator_code) AS ma
FROM ({_TYPED_WIDE})
"""

_STEPS = f"""
SELECT *, median(coalesce(observed, ma)) OVER (PARTITION BY indicator_code, year) AS mb
FROM ({_STEP_A})
"""

SERIES_MEDIANS_SQL = f"""
SELECT country_name, indicator_code, count(value) AS n_values, median(value) AS median
FROM ({_TYPED_WIDE}) GROUP BY 1, 2
"""

CROSS_SECTION_MEDIANS_SQL = f"""
SELECT indicator_code, year, count(coalesce(observed, ma)) AS n_values, median(coalesce(observed, ma)) AS median
FROM ({_STEP_A}) GROUP BY 1, 2
"""

IMPUTE_SERIES_MEDIAN_SQL = f"""
SELECT country_name, country_code, indicator_name, indicator_code, year, coalesce(observed, ma) AS value
FROM ({_STEP_A})
"""

IMPUTE_CROSS_SECTION_MEDIAN_SQL = f"""
SELECT country_name, country_code, indicator_name, indicator_code, year, coalesce(observed, ma, mb) AS value
FROM ({_STEPS})
"""

FILL_GAPS_SQL = f"""
SELECT country_name, country_code, indicator_name, indicator_code, year, coalesce(observed, ma, mb) AS value
FROM ({_STEPS}) WHERE coalesce(observed, ma, mb) IS NOT NULL
"""

GAP_FILL_REPORT_SQL = f"""
SELECT indicator_code, year, count(*) AS cells, count(observed) AS observed,
       count(*) FILTER (WHERE observed IS NULL AND ma IS NOT NULL) AS filled_series,
       count(*) FILTER (WHERE observed IS NULL AND ma IS NULL AND mb IS NOT NULL) AS filled_cross,
       count(*) FILTER (WHERE observed IS NULL AND ma IS NULL AND mb IS NULL) AS dropped
FROM ({_STEPS}) GROUP BY 1, 2
"""

ENTITY_FILL_REPORT_SQL = f"""
SELECT country_name, count(*) AS cells, count(observed) AS observed,
       count(*) FILTER (WHERE observed IS NULL AND ma IS NOT NULL) AS filled_series,
       count(*) FILTER (WHERE observed IS NULL AND ma IS NULL AND mb IS NOT NULL) AS filled_cross,
       count(*) FILTER (WHERE observed IS NULL AND ma IS NULL AND mb IS NULL) AS dropped
FROM ({_STEPS}) GROUP BY 1
"""

INDICATOR_COVERAGE_SQL = f"""
SELECT indicator_code, count(DISTINCT CASE WHEN value IS NOT NULL THEN country_name END) AS entities,
       count(value) AS observed_values,
       min(CASE WHEN value IS NOT NULL THEN year END) AS first_year,
       max(CASE WHEN value IS NOT NULL THEN year END) AS last_year
FROM ({_TYPED_WIDE}) GROUP BY 1
"""

ENTITY_COVERAGE_SQL = f"""
SELECT country_name, count(DISTINCT CASE WHEN value IS NOT NULL THEN indicator_code END) AS indicators,
       count(value) AS observed_values,
       min(CASE WHEN value IS NOT NULL THEN year END) AS first_year,
       max(CASE WHEN value IS NOT NULL THEN year END) AS last_year
FROM ({_TYPED_WIDE}) GROUP BY 1
"""

DUPLICATE_KEYS_SQL = f"""
SELECT country_name, indicator_code, year, count(*) AS n_rows, count(DISTINCT value) AS n_distinct_values,
       count(DISTINCT value) > 1 AS conflicting
FROM ({_TYPED_WIDE}) GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

_RENAMED = """
SELECT country_name, country_code, indicator_name, indicator_code, year_text AS year, value_text AS value,
       source, loaded_at
FROM indicator_long
"""

STRIP_TEXT_SQL = f"""
SELECT {_clean_id('country_name')} AS country_name, {_clean_id('country_code')} AS country_code,
       {_clean_id('indicator_name')} AS indicator_name, {_clean_id('indicator_code')} AS indicator_code,
       year, value, source, loaded_at
FROM ({_RENAMED})
"""

COERCE_NUMERIC_SQL = f"""
SELECT country_name, country_code, indicator_name, indicator_code,
       {_number('year')} AS year, {_number('value')} AS value, source, loaded_at
FROM ({_RENAMED})
"""

CAST_PERIOD_SQL = f"""
SELECT country_name, country_code, indicator_name, indicator_code,
       TRY_CAST(trunc(year) AS INTEGER) AS year, value, source, loaded_at
FROM ({COERCE_NUMERIC_SQL})
"""


def oracle_queries() -> dict[str, str]:
    """Map of job name to its expected-result SQL text."""
    return {
        "select_codes": SELECT_CODES_SQL,
        "label_codes": LABEL_CODES_SQL,
        "drop_missing": DROP_MISSING_SQL,
        "rename_columns": RENAME_COLUMNS_SQL,
        "unpivot_periods": UNPIVOT_PERIODS_SQL,
        "value_parse_report": VALUE_PARSE_REPORT_SQL,
        "unmapped_codes": UNMAPPED_CODES_SQL,
        "synthetic_panel": SYNTHETIC_PANEL_SQL,
        "mask_periods": MASK_PERIODS_SQL,
        "nation_priority_panel": NATION_PRIORITY_PANEL_SQL,
        "nation_priority_growth": NATION_PRIORITY_GROWTH_SQL,
        "customer_priority_growth": CUSTOMER_PRIORITY_GROWTH_SQL,
        "priority_panel_fill_report": PRIORITY_PANEL_FILL_REPORT_SQL,
        "series_medians": SERIES_MEDIANS_SQL,
        "cross_section_medians": CROSS_SECTION_MEDIANS_SQL,
        "impute_series_median": IMPUTE_SERIES_MEDIAN_SQL,
        "impute_cross_section_median": IMPUTE_CROSS_SECTION_MEDIAN_SQL,
        "fill_gaps": FILL_GAPS_SQL,
        "gap_fill_report": GAP_FILL_REPORT_SQL,
        "entity_fill_report": ENTITY_FILL_REPORT_SQL,
        "indicator_coverage": INDICATOR_COVERAGE_SQL,
        "entity_coverage": ENTITY_COVERAGE_SQL,
        "duplicate_keys": DUPLICATE_KEYS_SQL,
        "strip_text": STRIP_TEXT_SQL,
        "coerce_numeric": COERCE_NUMERIC_SQL,
        "cast_period": CAST_PERIOD_SQL,
    }
