import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from fundspark.sources import categories as CAT
from fundspark.sources import macro as M
from fundspark.sources import registry as REG
from fundspark.sources import statements as S

HEADER = ";".join(f for f, _, _ in S.FILE_FIELDS)
# Made-up statement lines in the regulator's layout.
ROW_1 = ("4410;Casa Norte;7312;20220607;731.5;PROM;S;12.25;C;3.0;8.5;61.0;"
         "11.75;716.75;17;2;N;0.4;0.15;0.07;0.02;0.0;0.9;;")
ROW_2 = ("4410;Casa Norte;7313;20220609;98.0;EUR;N;0.0;F-1;0.0;1.5;7.0;"
         "13.6;95.2;3;0;S;0.11;0.0;0.05;0.01;0.3;0.0;1.02;1.07")


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")


def test_statement_file_scan_and_clean(spark, scratch):
    write(scratch, "ffmm_20220607.txt", [ROW_1])
    rows = S.statement_clean(S.read_statement_files(spark, scratch)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["as_of"] == dt.date(2022, 6, 7)
    assert (r["has_institutional"], r["pension"]) == (True, False)
    assert (r["adj_factor"], r["dist_factor"]) == (1.0, 1.0)
    assert r["series_key"] == "7312-C" and "manager_name" not in r.asDict()


def test_folder_scan_union_and_dedup(spark, scratch):
    write(scratch, "ffmm_a.txt", [ROW_1])
    write(scratch, "ffmm_b.txt", [ROW_2, ROW_1])
    write(scratch, "descarga.txt", [ROW_2])
    clean = S.statement_clean(S.read_statement_files(spark, scratch))
    assert clean.count() == 3
    assert S.history_rows(clean).count() == 2


def test_missing_file_raises(spark, scratch):
    with pytest.raises(AnalysisException):
        S.read_statement_files(spark, os.path.join(scratch, "none")).count()


def test_swapped_header_is_rejected(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    fields = HEADER.split(";")
    fields[0], fields[2] = fields[2], fields[0]
    with open(os.path.join(scratch, "ffmm_x.txt"), "w") as f:
        f.write(";".join(fields) + "\n" + ROW_1 + "\n")
    with pytest.raises(Exception):
        S.read_statement_files(spark, scratch).collect()


def test_rejects_and_clean_account_for_every_line(spark):
    texts = ["20240115", "20210231", " 20200115", "2021-03-05", "", None]
    raw = spark.createDataFrame(
        [("f.txt", 1, "A", t) for t in texts],
        "source_file string, fund_id bigint, series string, as_of_text string")
    rej = {(r["as_of_text"], r["reason"]) for r in S.statement_rejects(raw).collect()}
    assert rej == {("20210231", "invalid"), (" 20200115", "invalid"), ("2021-03-05", "invalid"),
                   ("", "null"), (None, "null")}


def test_landing_screen(spark):
    # Made-up landing manifest.
    landed = spark.createDataFrame(
        [(1, "l/b/ffmm_1.txt", 5000), (2, "l/b/ffmm_1.TXT", 5000), (3, "l/b/ffmm_2.txt", 999),
         (4, "l/b/ffmm_3.txt.crdownload", 5000), (5, "l/b/descarga.txt", 5000),
         (6, "l/b/ffmm_4 (1).txt", 200)],
        "file_id bigint, path string, length bigint")
    got = {r["file_id"]: (r["usable"], r["reason"])
           for r in S.landing_file_screen(landed).collect()}
    assert got == {1: (True, "ok"), 2: (False, "name"), 3: (False, "small"), 4: (False, "name"),
                   5: (False, "name"), 6: (False, "small")}


def test_registry_scan(spark):
    # Made-up registry download.
    lines = ["", "RUN_ADM;NOMBRE_ADM;RUN_FM;NOMBRE_FM;NOMBRE_CORTO;FECHA_DEPOSITO;NUMERO_REGISTRO;"
             "TIPO_FONDO;FECHA_INICIO;FECHA_TERMINO;MONEDA", "   ",
             "76;ADM ÑUÑOA;9809;$$FONDO X$$;X;5/3/2016;7327;FONDO MUTUO;01/02/2018;;$$PESOS",
             "76;ADM ÑUÑOA;9810;FONDO Y;Y;14/02/2020;4899;FONDO MUTUO;24/6/2020;31/02/2020;DOLAR"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    rows = REG.fund_registry_scan(df).orderBy("fund_id").collect()
    assert len(rows) == 2
    assert rows[0]["fund_name"] == "FONDO X" and rows[0]["currency"] == "PESOS"
    assert rows[0]["deposit_date"] == dt.date(2016, 3, 5) and rows[0]["end_date"] is None
    assert rows[1]["end_date"] is None and rows[1]["start_date"] == dt.date(2020, 6, 24)
    assert rows[0]["manager_name"] == "ADM ÑUÑOA"


def docs(spark):
    schema = ("doc_id bigint, fetched_at timestamp_ntz, categoria string, num_categoria int, "
              "rows array<struct<Fondo:string, FondoFull:string, Moneda:string, Run:string, "
              "Tipoinv:string, adm:string, Rent1A:string>>")
    t = dt.datetime
    # Made-up feed documents of two snapshot days.
    return spark.createDataFrame([
        (1, t(2025, 5, 5, 10, 0), "BALANCEADO MODERADO", 13,
         [("Fondo a", "9809-apv-free", "$", "9809", "Retail / Pequeño Inversor", "x", "1%")]),
        (2, t(2025, 5, 5, 10, 9), "ACCIONARIO NACIONAL", 17, None),
        (3, t(2025, 6, 3, 9, 0), "BALANCEADO MODERADO", 13,
         [("Fondo a", "9809-B", "$", "9809", "RETAIL / PEQUEÑO INVERSOR", "x", None),
          ("Fondo b", "77", "$", "77", "RETAIL / PEQUEÑO INVERSOR", "y", None)]),
        (4, t(2025, 6, 3, 9, 5, 7, 123456), "DEUDA", 20, []),
    ], schema)


def test_feed_flatten(spark):
    rows = CAT.category_feed_flatten(docs(spark)).orderBy("doc_id", "fund_series").collect()
    assert len(rows) == 3
    assert rows[0]["series"] == "APV-FREE" and rows[0]["investor_type"] == P_RETAIL
    assert rows[0]["month"] == "2025-05" and rows[0]["fund_id"] == 9809
    assert rows[1]["series"] is None


P_RETAIL = CAT.RETAIL


def test_snapshot_round_trip_and_overwrite(spark, scratch):
    snaps = CAT.category_snapshots(docs(spark))
    store = os.path.join(scratch, "snapshots")
    CAT.write_category_snapshots(snaps, store)
    CAT.write_category_snapshots(snaps.where("snapshot_id = '20250603'"), store)
    back = CAT.read_category_snapshots(spark, store)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, snaps.collect()))
    assert {r["snapshot_ts"] for r in back.where("snapshot_id = '20250603'").collect()} == {
        dt.datetime(2025, 6, 3, 9, 5, 7, 123456)}
    latest = CAT.latest_snapshot(back, "2025-06-30").collect()
    assert {r["snapshot_id"] for r in latest} == {"20250603"}
    assert all(r["is_fresh"] for r in latest)
    assert not any(r["is_fresh"] for r in CAT.latest_snapshot(back, "2025-07-01").collect())


def test_macro_table_fill(spark):
    catalog = M.ticker_catalog(spark.createDataFrame(
        [(1, '{"UF": {"TICKER": "U", "NOMBRE": "uf", "CODIGO": "UF"}, '
             '"DOLAR": {"TICKER": "D", "NOMBRE": "dólar", "CODIGO": "PROM"}}')],
        "doc_id bigint, body string"))
    t = dt.datetime(2025, 1, 1)
    d = dt.date
    obs = spark.createDataFrame([
        (1, "U", d(2024, 1, 1), 10.0, t), (2, "U", d(2024, 1, 3), 11.0, t),
        (3, "D", d(2024, 1, 2), 900.0, t), (4, "D", d(2024, 1, 2), 905.0, dt.datetime(2025, 2, 1)),
        (5, "U", d(2024, 1, 4), None, t), (6, "X", d(2024, 1, 9), 1.0, t)],
        "obs_id bigint, ticker string, as_of date, value double, fetched_at timestamp_ntz")
    rows = {r["as_of"]: r for r in M.macro_table(obs, catalog).collect()}
    assert sorted(rows) == [d(2024, 1, i) for i in range(1, 5)]
    assert [rows[d(2024, 1, i)]["uf"] for i in range(1, 5)] == [10.0, 10.0, 11.0, 11.0]
    assert [rows[d(2024, 1, i)]["usd"] for i in range(1, 5)] == [None, 905.0, 905.0, 905.0]
    raw = {r["as_of"]: r for r in M.macro_table(obs, catalog, fill=False).collect()}
    assert raw[d(2024, 1, 4)]["uf"] is None
    fx = {(r["as_of"], r["currency"]): r["fx"] for r in M.fx_rates(M.macro_table(obs, catalog)).collect()}
    assert fx[(d(2024, 1, 1), "PROM")] is None and fx[(d(2024, 1, 3), "PROM")] == 905.0


def test_registry_text_file_round_trip(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    path = os.path.join(scratch, "registry.txt")
    # Made-up registry download: header, a blank line and two funds.
    with open(path, "w", encoding="utf-8") as f:
        f.write("RUN_ADM;NOMBRE_ADM;RUN_FM;NOMBRE_FM;NOMBRE_CORTO;FECHA_DEPOSITO;"
                "NUMERO_REGISTRO;TIPO_FONDO;FECHA_INICIO;FECHA_TERMINO;MONEDA\n\n"
                "10;ADM;1;$$FONDO UNO;UNO;5/3/2016;R1;FONDO MUTUO;01/02/2010;;$$PESOS\n"
                "10;ADM;2;FONDO DOS;DOS;05/03/2016;R2;FONDO MUTUO;01/02/2010;31/02/2020;DOLAR\n")
    lines = REG.read_registry_text(spark, path)
    assert [r["line_no"] for r in lines.orderBy("line_no").collect()] == sorted(
        r["line_no"] for r in lines.collect())
    rows = {r["fund_id"]: r for r in REG.fund_registry_scan(lines).collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["fund_name"] == "FONDO UNO" and rows[1]["currency"] == "PESOS"
    assert rows[1]["deposit_date"] == dt.date(2016, 3, 5) == rows[2]["deposit_date"]
    assert rows[1]["end_date"] is None and rows[2]["end_date"] is None
