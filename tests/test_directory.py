"""Fund directory over small made-up registry lines and statement rows."""

import datetime as dt

from fundspark.operators.directory import fund_directory
from fundspark.sources.registry import fund_registry_scan
from rows import clean_rows

HEADER = ("RUN_ADM;NOMBRE_ADM;RUN_FM;NOMBRE_FM;NOMBRE_CORTO;FECHA_DEPOSITO;NUMERO_REGISTRO;"
          "TIPO_FONDO;FECHA_INICIO;FECHA_TERMINO;MONEDA")
# Made-up registry lines: fund 1 twice (a later deposit wins) and once repeated exactly,
# fund 2 closed at the end of 2024, fund 3 registered but never reporting, and a line
# without a fund id.
LINES = [
    HEADER,
    "",
    "10;ADM UNO;1;FONDO UNO ANTIGUO;UNO;01/01/2010;R1;FONDO MUTUO;01/02/2010;;PESOS",
    "10;ADM UNO;1;$$FONDO UNO;UNO;5/3/2016;R1;FONDO MUTUO;01/02/2010;-;PESOS",
    "10;ADM UNO;1;$$FONDO UNO;UNO;5/3/2016;R1;FONDO MUTUO;01/02/2010;-;PESOS",
    "20;ADM DOS;2;FONDO DOS;DOS;01/01/2015;R2;FONDO MUTUO;01/01/2015;31/12/2024;DOLAR",
    "20;ADM DOS;3;FONDO TRES;TRES;01/01/2015;R3;FONDO MUTUO;01/01/2015;;PESOS",
    "20;ADM DOS;x;SIN RUN;SR;01/01/2015;R4;FONDO MUTUO;01/01/2015;;PESOS",
]


def registry(spark):
    rows = [(i, line) for i, line in enumerate(LINES)]
    return fund_registry_scan(spark.createDataFrame(rows, "line_no long, line string"))


def history(spark):
    return clean_rows(spark, [
        # Fund 1: series A ends early; series B reports to the last day with a restated row.
        dict(fund_id=1, series="A", as_of="2025-01-02", net_assets=10.0),
        dict(fund_id=1, series="A", as_of="2025-01-03", net_assets=11.0),
        dict(fund_id=1, series="B", as_of="2025-01-03", net_assets=20.0),
        dict(fund_id=1, series="B", as_of="2025-01-06", net_assets=21.0),
        dict(fund_id=1, series="B", as_of="2025-01-06", net_assets=22.0, nav=101.0),
        # Fund 1 also has a row without a series name on its last day.
        dict(fund_id=1, series=None, as_of="2025-01-06", net_assets=5.0),
        # Fund 2 keeps reporting after its registry end date.
        dict(fund_id=2, series="A", as_of="2024-12-30", net_assets=None),
        dict(fund_id=2, series="A", as_of="2025-01-02", net_assets=None),
        # Fund 4 reports without being registered.
        dict(fund_id=4, series="A", as_of="2025-01-02", net_assets=7.0),
    ])


def test_directory_joins_registry_and_statements(spark):
    out = {r["fund_id"]: r.asDict() for r in fund_directory(registry(spark), history(spark))
           .collect()}
    assert sorted(out) == [1, 2, 3, 4]

    one = out[1]
    assert one["fund_name"] == "FONDO UNO" and one["registry_lines"] == 2
    assert one["end_date"] is None and one["after_end"] is False
    assert (one["first_statement"], one["last_statement"]) == (dt.date(2025, 1, 2),
                                                               dt.date(2025, 1, 6))
    # Named series only; the last day's assets sum every row of that day.
    assert one["series_count"] == 2
    assert one["last_net_assets"] == 21.0 + 22.0 + 5.0

    two = out[2]
    assert two["end_date"] == dt.date(2024, 12, 31) and two["after_end"] is True
    assert two["last_net_assets"] is None and two["currency"] == "DOLAR"

    three = out[3]
    assert three["in_registry"] and not three["has_statements"]
    assert three["last_statement"] is None and three["after_end"] is False

    four = out[4]
    assert four["has_statements"] and not four["in_registry"] and four["fund_name"] is None
    assert four["series_count"] == 1 and four["last_net_assets"] == 7.0
