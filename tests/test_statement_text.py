"""Statement text files come back value by value, and lines that do not fit are set aside."""

import pytest

from storeledger.sources.exports import STATEMENTS, import_export, read_delimited
from storeledger.sources.statements import STATEMENT_SCHEMA

HEADER = ",".join(f"{f.name} " for f in STATEMENT_SCHEMA)


def test_text_is_kept_and_broken_lines_are_set_aside(spark, tmp_path):
    # Made-up statement lines with every awkward character.
    lines = [
        'f.csv,1,bank,T1,NULL,,"1.234,56",NULL,01/04/2026," Anna ""Pia"" ",,"due\nrighe, è \\ qui\\"',
        "f.csv,2,card,NULL,Pagamento,5000123.0,10.00,,2026-04-01 10:00:00,\"\",null,a\\b ",
        "f.csv,3,card,too,few",
        "f.csv,4,card,a,b,c,d,e,f,g,h,i,too many",
    ]
    (tmp_path / "in.csv").write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8", newline="")
    good = import_export(read_delimited(spark, str(tmp_path / "in.csv"), STATEMENTS), str(tmp_path / "broken"))
    assert [tuple(r) for r in good.orderBy("row_no").collect()] == [
        ("f.csv", 1, "bank", "T1", None, "", "1.234,56", None, "01/04/2026", ' Anna "Pia" ', "", "due\nrighe, è \\ qui\\"),
        ("f.csv", 2, "card", None, "Pagamento", "5000123.0", "10.00", "", "2026-04-01 10:00:00", "", "null", "a\\b "),
    ]
    broken = [r.broken_text for r in spark.read.parquet(str(tmp_path / "broken")).collect()]
    assert sorted(broken) == sorted(lines[2:])
    assert good.count() == 2


def test_columns_are_found_by_header_name(spark, tmp_path):
    # A made-up export with foreign header names, in another order and with a column that nobody asked for.
    text = ' Importo ;Note;"CODICE"\n12.5000;"a;b";007\nx;;8\n1;only two\n;NULL;9\n'
    (tmp_path / "in.csv").write_text(text, encoding="utf-8", newline="")
    layout = {"code": ("codice", "string"), "amount": ("importo", "decimal(18,4)")}
    rows = read_delimited(spark, str(tmp_path / "in.csv"), layout, ";")
    good = import_export(rows, str(tmp_path / "broken"))
    assert {(r["code"], str(r["amount"])) for r in good.collect()} == {("007", "12.5000"), ("9", "None")}
    assert sorted(r[0] for r in spark.read.parquet(str(tmp_path / "broken")).collect()) == ["1;only two", "x;;8"]
    with pytest.raises(ValueError, match="prezzo"):
        read_delimited(spark, str(tmp_path / "in.csv"), {"price": ("prezzo", "long")}, ";")
