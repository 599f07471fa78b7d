"""Write small ``.xlsx`` workbooks with ``zipfile`` for reader tests.

Cells are given per row as ``{column letter: cell}``, where a cell is a
``str`` (stored as a shared string), ``("inline", text)``, a number,
``("date", serial)`` (date-styled number), ``("formula", expr, cached)``
or ``("bool", 0|1)``.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_workbook(sheets: list[tuple[str, list[tuple[int, dict]]]], date1904: bool = False) -> bytes:
    strings: list[str] = []

    def sst(text):
        if text not in strings:
            strings.append(text)
        return strings.index(text)

    sheet_xml = []
    for _, rows in sheets:
        out = []
        for r, cells in rows:
            cs = []
            for col, cell in cells.items():
                ref = f"{col}{r}"
                if isinstance(cell, str):
                    cs.append(f'<c r="{ref}" t="s"><v>{sst(cell)}</v></c>')
                elif isinstance(cell, tuple) and cell[0] == "inline":
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(cell[1])}</t></is></c>')
                elif isinstance(cell, tuple) and cell[0] == "date":
                    cs.append(f'<c r="{ref}" s="1"><v>{cell[1]}</v></c>')
                elif isinstance(cell, tuple) and cell[0] == "formula":
                    cs.append(f'<c r="{ref}"><f>{escape(cell[1])}</f><v>{cell[2]}</v></c>')
                elif isinstance(cell, tuple) and cell[0] == "bool":
                    cs.append(f'<c r="{ref}" t="b"><v>{cell[1]}</v></c>')
                else:
                    cs.append(f'<c r="{ref}"><v>{cell}</v></c>')
            out.append(f'<row r="{r}">{"".join(cs)}</row>')
        sheet_xml.append(f'<?xml version="1.0"?><worksheet xmlns="{NS}"><sheetData>{"".join(out)}</sheetData></worksheet>')

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types/>')
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        entries = "".join(
            f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>' for i, (name, _) in enumerate(sheets, 1)
        )
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook xmlns="{NS}" xmlns:r="{RNS}">{pr}<sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/styles.xml", f'<?xml version="1.0"?><styleSheet xmlns="{NS}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, xml in enumerate(sheet_xml, 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", xml)
        si = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{NS}">{si}</sst>')
    return buf.getvalue()
