"""Round trips through the file formats the library reads."""

from __future__ import annotations

import zipfile

import pytest
from registry_geo.sources.text_files import scan_crosswalk, scan_positional_csv

# Made-up registry text exercising the CSV rules: quotes, separators and line
# breaks inside values, a trailing backslash, short and long records.
EDGE_TEXT = (
    '"1";"SÃO";""\n'
    '"2";"a""b";"c;d"\n'
    '"3";"end\\";"l1\nl2"\n'
    '"4"\n'
    '"5";"x";"y";"surplus"\n'
)


def test_positional_csv_rules(spark, tmp_path):
    path = tmp_path / "part.csv"
    path.write_bytes(EDGE_TEXT.encode("latin-1"))
    got = sorted(tuple(r) for r in scan_positional_csv(spark, str(path), ["A", "B", "C"]).collect())
    assert got == [("1", "SÃO", None), ("2", 'a"b', "c;d"), ("3", "end\\", "l1\nl2"), ("4", None, None),
                   ("5", "x", "y")]


def test_crosswalk_scan_is_strict(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_bytes("Código SIAFI;Código IBGE;Nome;UF\n643;5000643;SÃO JOSÉ D'OESTE/X;MS\n".encode("latin-1"))
    assert [tuple(r) for r in scan_crosswalk(spark, str(good)).collect()] == [
        (643, 5000643, "SÃO JOSÉ D'OESTE/X", "MS")]
    for line in ("64x;5000643;X;MS", ";5000643;X;MS", "643;;X;MS", '643;"";X;MS'):
        bad = tmp_path / "bad.csv"
        bad.write_bytes(f"a;b;c;d\n{line}\n".encode("latin-1"))
        with pytest.raises(Exception, match="not an integer"):
            scan_crosswalk(spark, str(bad)).collect()


def _workbook(path, sheets, active):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    with zipfile.ZipFile(path, "w") as zf:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><bookViews>'
                    f'<workbookView activeTab="{active}"/></bookViews><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{rel}/worksheet" Target="worksheets/s{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">{rels}</Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>CNPJ</t></si>'
                    f'<si><t xml:space="preserve"> 00.000.123/0001-05 </t></si></sst>')
        for i, (_, xml) in enumerate(sheets):
            zf.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{main}"><sheetData>{xml}</sheetData></worksheet>')
