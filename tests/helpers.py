"""Small builders for hand-made input rows."""

from pyspark.sql import functions as F


def ordered(df):
    """Add table-order columns (position of each built row) like a landed table has."""
    from pyspark.sql import Window

    return df.withColumns(
        {"_file": F.lit("built"), "_line": F.row_number().over(Window.orderBy(F.monotonically_increasing_id())).cast("bigint")}
    )


def rows(df, *columns):
    """Collected rows as tuples of the given columns, sorted with nulls first."""
    out = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))


def write_workbook(path, banner, header, rows):
    """A two-sheet workbook (a cover sheet, then the data sheet) with shared strings."""
    import zipfile
    from xml.sax.saxutils import escape

    strings = []

    def cell(ref, value):
        if value is None:
            return ""
        if isinstance(value, str):
            strings.append(value)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}"><v>{value!r}</v></c>'

    def sheet(lines):
        body = "".join(
            f'<row r="{n}">' + "".join(cell(f"{chr(65 + i)}{n}", v) for i, v in enumerate(line)) + "</row>"
            for n, line in enumerate(lines, start=1)
        )
        return f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>'

    cover = sheet([["cover"]])
    data = sheet([banner, header, *rows])
    shared = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="cover" sheetId="1" r:id="rId7"/><sheet name="data" sheetId="2" r:id="rId3"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}"><Relationship Id="rId3" Type="{rel}/worksheet" Target="worksheets/sheet9.xml"/><Relationship Id="rId7" Type="{rel}/worksheet" Target="/xl/worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", cover)
        z.writestr("xl/worksheets/sheet9.xml", data)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{shared}</sst>')
