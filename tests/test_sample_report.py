"""The whole growth report on a small extract whose summary is known."""

from __future__ import annotations

import csv
import io
import os
import tempfile

import pytest

from panelbeam.plans.report import run_growth_report

# Six countries and three indicators with generated values; 2012 is missing everywhere.
EXTRACT = """\
Country Name,Country Code,Indicator Name,Indicator Code,2010,2011,2012,2013,2014,2015
Brazil,BRA,"Adult literacy rate, population 15+ years, both sexes (%)",SE.ADT.LITR.ZS,70.0,71.21289437009389,,74.1069561840788,75.00179028970004,74.77658255301002
Brazil,BRA,Government expenditure on education as % of total expenditure (%),SE.XPD.TOTL.GB.ZS,4.931161078151837,5.39454362103624,,4.920032528646621,5.311799982348025,4.932561502635297
Brazil,BRA,Government expenditure on education as % of GDP (%),SE.XPD.TOTL.GD.ZS,4.8421801786442265,5.335366460242325,,4.964452063088394,5.128792462220392,5.224895738794594
United States,USA,"Adult literacy rate, population 15+ years, both sexes (%)",SE.ADT.LITR.ZS,90.0,91.07082347298277,,93.95308709373487,93.93766016354091,96.91381302764279
United States,USA,Government expenditure on education as % of total expenditure (%),SE.XPD.TOTL.GB.ZS,5.0319414407245535,5.114313528659753,,5.021878051155767,5.117085831196352,5.225578615935182
United States,USA,Government expenditure on education as % of GDP (%),SE.XPD.TOTL.GD.ZS,5.070282922930568,5.002753502316899,,5.054910491410516,5.353387935188432,5.339763422650049
Singapore,SGP,"Adult literacy rate, population 15+ years, both sexes (%)",SE.ADT.LITR.ZS,90.0,90.87897273242588,,91.57996206215172,95.14702835144307,95.49064397467417
Singapore,SGP,Government expenditure on education as % of total expenditure (%),SE.XPD.TOTL.GB.ZS,4.372998762553631,3.955697934586298,,4.046639450634429,4.11895768062212,4.190432818533565
Singapore,SGP,Government expenditure on education as % of GDP (%),SE.XPD.TOTL.GD.ZS,4.264642620268017,4.089308635081931,,4.164350621354897,3.8365926744877528,4.2093607117588245
Finland,FIN,"Adult literacy rate, population 15+ years, both sexes (%)",SE.ADT.LITR.ZS,90.0,91.22624318234723,,92.88009482175747,94.36558941396012,97.12296694724374
Finland,FIN,Government expenditure on education as % of total expenditure (%),SE.XPD.TOTL.GB.ZS,5.351956540093576,5.076653464341386,,5.100831697535136,5.053844408789278,5.2771327512192325
Finland,FIN,Government expenditure on education as % of GDP (%),SE.XPD.TOTL.GD.ZS,5.322141566610553,5.039510975223355,,4.81042957943656,5.27996620670384,4.801907447421262
Angola,AGO,"Adult literacy rate, population 15+ years, both sexes (%)",SE.ADT.LITR.ZS,70.0,71.49667616365629,,72.9902746636083,75.36411222485408,74.2602262358444
Angola,AGO,Government expenditure on education as % of total expenditure (%),SE.XPD.TOTL.GB.ZS,4.86119357867307,5.322631680177335,,5.2301468009137935,5.253446703126921,5.336710802047758
Angola,AGO,Government expenditure on education as % of GDP (%),SE.XPD.TOTL.GD.ZS,4.9127274016252205,5.146966821277688,,5.218094001781817,5.08631855695342,5.2454198045933405
Japan,JPN,"Adult literacy rate, population 15+ years, both sexes (%)",SE.ADT.LITR.ZS,90.0,90.6989332595384,,91.66065628938964,95.70060916026311,94.88331488213943
Japan,JPN,Government expenditure on education as % of total expenditure (%),SE.XPD.TOTL.GB.ZS,5.323199066094449,4.942609489139869,,4.964689389628578,4.970833310589005,5.112403922999908
Japan,JPN,Government expenditure on education as % of GDP (%),SE.XPD.TOTL.GD.ZS,5.231259473267497,4.8528419374337215,,4.843301261533889,5.347887940477632,4.979272814505075
"""
# The summary of that extract, as published with it.
SUMMARY = """\
country_name,indicator_code,ano_inicial,ano_final,valor_inicial,valor_final,crescimento_absoluto,crescimento_percentual,indicador_amigavel,ranking_crescimento
Finland,SE.ADT.LITR.ZS,2010,2015,90.0,97.12296694724374,7.122966947243739,7.91440771915971,taxa_alfabetizacao_adulta,1
United States,SE.ADT.LITR.ZS,2010,2015,90.0,96.9138130276428,6.913813027642803,7.68201447515867,taxa_alfabetizacao_adulta,2
Brazil,SE.ADT.LITR.ZS,2010,2015,70.0,74.77658255301002,4.776582553010016,6.823689361442879,taxa_alfabetizacao_adulta,3
Singapore,SE.ADT.LITR.ZS,2010,2015,90.0,95.49064397467416,5.490643974674157,6.10071552741573,taxa_alfabetizacao_adulta,4
Angola,SE.ADT.LITR.ZS,2010,2015,70.0,74.2602262358444,4.260226235844399,6.086037479777714,taxa_alfabetizacao_adulta,5
Japan,SE.ADT.LITR.ZS,2010,2015,90.0,94.88331488213944,4.8833148821394445,5.425905424599383,taxa_alfabetizacao_adulta,6
Angola,SE.XPD.TOTL.GB.ZS,2010,2015,4.86119357867307,5.336710802047758,0.4755172233746885,9.781902647548703,pct_gasto_publico_em_educacao,1
United States,SE.XPD.TOTL.GB.ZS,2010,2015,5.0319414407245535,5.225578615935182,0.19363717521062807,3.8481603470875467,pct_gasto_publico_em_educacao,2
Brazil,SE.XPD.TOTL.GB.ZS,2010,2015,4.931161078151837,4.932561502635297,0.0014004244834593393,0.02839948769193741,pct_gasto_publico_em_educacao,3
Finland,SE.XPD.TOTL.GB.ZS,2010,2015,5.351956540093576,5.2771327512192325,-0.07482378887434304,-1.39806420911323,pct_gasto_publico_em_educacao,4
Japan,SE.XPD.TOTL.GB.ZS,2010,2015,5.323199066094449,5.112403922999908,-0.21079514309454073,-3.959933500086029,pct_gasto_publico_em_educacao,5
Singapore,SE.XPD.TOTL.GB.ZS,2010,2015,4.372998762553631,4.190432818533565,-0.18256594402006598,-4.174845544970057,pct_gasto_publico_em_educacao,6
Brazil,SE.XPD.TOTL.GD.ZS,2010,2015,4.8421801786442265,5.224895738794594,0.3827155601503671,7.903786022632568,pct_pib_investido_em_educacao,1
Angola,SE.XPD.TOTL.GD.ZS,2010,2015,4.9127274016252205,5.2454198045933405,0.33269240296811997,6.772050956013949,pct_pib_investido_em_educacao,2
United States,SE.XPD.TOTL.GD.ZS,2010,2015,5.070282922930568,5.339763422650049,0.2694804997194806,5.31490064392154,pct_pib_investido_em_educacao,3
Singapore,SE.XPD.TOTL.GD.ZS,2010,2015,4.264642620268017,4.2093607117588245,-0.055281908509192235,-1.296284669821125,pct_pib_investido_em_educacao,4
Japan,SE.XPD.TOTL.GD.ZS,2010,2015,5.231259473267497,4.979272814505075,-0.251986658762422,-4.81694054844939,pct_pib_investido_em_educacao,5
Finland,SE.XPD.TOTL.GD.ZS,2010,2015,5.322141566610553,4.801907447421262,-0.5202341191892916,-9.774901938969029,pct_pib_investido_em_educacao,6
"""


def test_sample_extract_gives_its_published_summary(spark):
    source = os.path.join(tempfile.mkdtemp(prefix="panelbeam-t-"), "extract.csv")
    with open(source, "w", encoding="utf-8") as file:
        file.write(EXTRACT)
    found = run_growth_report(spark, source, os.path.join(os.path.dirname(source), "report")).collect()
    expected = list(csv.DictReader(io.StringIO(SUMMARY)))
    assert len(found) == len(expected)
    for row, known in zip(found, expected):
        for name, text in known.items():
            assert row[name] == (pytest.approx(float(text), abs=1e-9) if isinstance(row[name], (int, float)) else text)
