"""What the files of a listing hold: their sheets and header rows, as a table.

Nothing here fails on a faulty file; it is listed with what could be read, so
that a job can tell beforehand which inputs it would stumble over.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tallymatch.errors import SourceError
from tallymatch.sources.csv_files import PATH, _first_record
from tallymatch.sources.workbook import Workbook, _header

SHEETS = "array<struct<name string, header array<string>>>"


def _sheets(path: str, content: bytes) -> list[dict]:
    if not path.endswith(".xlsx"):
        return [{"name": None, "header": _first_record(content)}]
    try:
        book = Workbook(content, path)
    except (SourceError, KeyError, SyntaxError):  # no zip archive, no workbook in it, or broken XML
        return []
    out = []
    for name, _ in book.sheets:
        try:
            first = next(book.rows(name), None)
        except (KeyError, SyntaxError):
            first = None
        out.append({"name": name, "header": [n for _, n in _header(first[1])] if first else []})
    return out


def _read(batches) -> Iterator:
    import pyarrow as pa

    kind = pa.list_(pa.struct([("name", pa.string()), ("header", pa.list_(pa.string()))]))
    for batch in batches:
        paths = batch.column(PATH).to_pylist()
        sheets = [_sheets(p, c or b"") for p, c in zip(paths, batch.column("content").to_pylist())]
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(sheets, kind)], names=[PATH, "sheets"])


def catalogue(files: DataFrame) -> DataFrame:
    """``path`` and ``sheets`` (name and header) of every file, in order.

    A CSV file is one sheet without name.  A workbook that can't be read has
    no sheets, and an empty sheet or file has an empty header.
    """
    return files.select(PATH, "content").mapInArrow(_read, f"{PATH} string, sheets {SHEETS}")


from tallymatch.shipping import ship_with_tasks

ship_with_tasks(__name__)
