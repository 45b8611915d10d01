"""Plain-Python versions of the panel semantics, row by row, for comparison.

Slow and single-threaded on purpose: every rule is written out directly so
the distributed plans can be checked against it on small tables.
"""

from __future__ import annotations

import math
import re
import statistics
from collections import defaultdict

NULL_TOKENS = {
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "-NaN", "nan", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
}
NUMBER = re.compile(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$|^[+-]?(?:[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])$")
CATALOGUE = {
    "SE.ADT.LITR.ZS": "taxa_alfabetizacao_adulta",
    "SE.XPD.TOTL.GB.ZS": "pct_gasto_publico_em_educacao",
    "SE.XPD.TOTL.GD.ZS": "pct_pib_investido_em_educacao",
}
IDS = ("country_name", "country_code", "indicator_name", "indicator_code")


def token_null(x):
    return None if x is None or x in NULL_TOKENS else x


def clean_id(x, null_text=None):
    x = token_null(x)
    if x is None:
        if null_text is None:
            return None
        x = null_text
    return x.strip()


def parse_number(x):
    if x is None:
        return None
    t = x.strip()
    if not NUMBER.match(t):
        return None
    return float(t)


def median(values):
    return statistics.median(values) if values else None


def typed_wide(rows, null_text=None):
    """rows: list of dicts of the wide table in file order -> typed rows with position."""
    out = []
    years = [c for c in rows[0] if re.fullmatch(r"y\d{4}", c)] if rows else []
    for pos, r in enumerate(rows):
        ids = {c: clean_id(r[c], null_text) for c in IDS}
        if ids["country_name"] is None or ids["indicator_code"] is None:
            continue
        for c in years:
            out.append({**ids, "year": int(c[1:]), "value": parse_number(r[c]), "pos": pos, "raw": r[c]})
    return out


def fill_two_step(typed, entity="country_name", indicator="indicator_code", period="year"):
    """Every typed row with its filled value (None if neither step fills it) and its source."""
    series = defaultdict(list)
    for r in typed:
        if r["value"] is not None:
            series[(r[entity], r[indicator])].append(r["value"])
    med_a = {k: median(v) for k, v in series.items()}
    after_a = []
    for r in typed:
        v, src = r["value"], "observed"
        if v is None:
            v = med_a.get((r[entity], r[indicator]))
            src = "series" if v is not None else None
        after_a.append((r, v, src))
    cross = defaultdict(list)
    for r, v, _ in after_a:
        if v is not None:
            cross[(r[indicator], r[period])].append(v)
    med_b = {k: median(v) for k, v in cross.items()}
    out = []
    for r, v, src in after_a:
        if v is None:
            v = med_b.get((r[indicator], r[period]))
            src = "cross" if v is not None else None
        out.append({**r, "value": v, "fill": src})
    return out, med_a, med_b


def clean(typed, entity="country_name", indicator="indicator_code", period="year"):
    filled, _, _ = fill_two_step(typed, entity, indicator, period)
    kept = {}
    for r in sorted(filled, key=lambda r: r["pos"]):
        if r["value"] is None:
            continue
        key = (r[entity], r[indicator], r[period])
        if key not in kept:
            kept[key] = r
    return list(kept.values())


def growth(clean_rows, entity="country_name", indicator="indicator_code", period="year", null_infinite=False):
    by = defaultdict(list)
    for r in clean_rows:
        by[(r[entity], r[indicator])].append(r)
    out = []
    for (e, i), rs in by.items():
        rs.sort(key=lambda r: r[period])
        f, last = rs[0], rs[-1]
        fv, lv = f["value"], last["value"]
        if fv == 0:
            pct = None
        else:
            pct = (lv - fv) / fv * 100
            if math.isnan(pct) or (null_infinite and math.isinf(pct)):
                pct = None
        out.append({entity: e, indicator: i, "first_period": f[period], "last_period": last[period],
                    "first_value": fv, "last_value": lv, "abs_growth": lv - fv, "pct_growth": pct})
    groups = defaultdict(list)
    for r in out:
        groups[r[indicator]].append(r)
    for rs in groups.values():
        for r in rs:
            p = r["pct_growth"]
            r["growth_rank"] = None if p is None else 1 + sum(1 for o in rs if o["pct_growth"] is not None and o["pct_growth"] > p)
    return out


def ordered(rows):
    """Rows in a total order that tolerates nulls, for comparing multisets."""
    return sorted(rows, key=lambda r: tuple((x is None, "" if x is None else repr(x)) for x in r))
