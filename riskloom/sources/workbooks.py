"""Spreadsheet workbooks (.xlsx): the first sheet of every workbook in a folder as one table.

Spark has no workbook source, so files are listed and loaded with the
``binaryFile`` source and each one is decoded on an executor in
``mapInPandas`` with the standard-library ``zipfile`` and XML parser:
shared and inline strings, numbers, and date-time cells (by number format).
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.functions.shipping import ship_module

ship_module(__name__)

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(27, 37)) | {45, 46, 47} | set(range(50, 59))


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[ydhs]", code)) or ("m" in code and ":" in code)


def _serial_to_datetime(value: float, base: dt.datetime) -> dt.datetime:
    micros = round(value * 86_400_000_000)
    return base + dt.timedelta(microseconds=micros)


def read_first_sheet(data: bytes, limit: int | None = None) -> tuple[list[str], list[list[object]]]:
    """Header and data rows of a workbook's first sheet (text, float or datetime cells; None when empty)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", NS)
        rid = first.get(f"{{{NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", NS) if r.get("Id") == rid)
        sheet_path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        pr = wb.find("m:workbookPr", NS)
        base = dt.datetime(1904, 1, 1) if pr is not None and pr.get("date1904") in ("1", "true") \
            else dt.datetime(1899, 12, 30)
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS)]
        date_styles: set[int] = set()
        if "xl/styles.xml" in z.namelist():
            st = ET.fromstring(z.read("xl/styles.xml"))
            custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in st.findall("m:numFmts/m:numFmt", NS)}
            for i, xf in enumerate(st.findall("m:cellXfs/m:xf", NS)):
                fid = int(xf.get("numFmtId", "0"))
                if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                    date_styles.add(i)
        rows: list[list[object]] = []
        for row in ET.fromstring(z.read(sheet_path)).iter(f"{{{NS['m']}}}row"):
            cells: dict[int, object] = {}
            for c in row.findall("m:c", NS):
                kind, style = c.get("t", "n"), int(c.get("s", "0"))
                v = c.find("m:v", NS)
                if kind == "inlineStr":
                    node = c.find("m:is", NS)
                    value = _text(node) if node is not None else None
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind in ("str", "e"):
                    value = v.text
                elif kind == "b":
                    value = v.text == "1"
                else:
                    num = float(v.text)
                    value = _serial_to_datetime(num, base) if style in date_styles else num
                cells[_col_index(c.get("r"))] = value
            width = max(cells) + 1 if cells else 0
            rows.append([cells.get(i) for i in range(width)])
            if limit is not None and len(rows) > limit:
                break
    if not rows:
        return [], []
    header = [str(h) if h is not None else f"column_{i + 1}" for i, h in enumerate(rows[0])]
    return header, rows[1:]


def _as_text(v: object) -> str | None:
    if v is None:
        return None
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else str(v)


def _decoder(schema: T.StructType, source_col: str):
    names = [f.name for f in schema.fields if f.name != source_col]
    kinds = {f.name: f.dataType for f in schema.fields}

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out: dict[str, list] = {n: [] for n in names}
            sources: list[str] = []
            for path, content in zip(pdf["path"], pdf["content"]):
                header, rows = read_first_sheet(bytes(content))
                pos = {h: i for i, h in enumerate(header)}
                for r in rows:
                    if all(v is None for v in r):
                        continue
                    for n in names:
                        i = pos.get(n)
                        v = r[i] if i is not None and i < len(r) else None
                        if isinstance(kinds[n], (T.TimestampType, T.TimestampNTZType)):
                            out[n].append(v if isinstance(v, dt.datetime) else None)
                        else:
                            out[n].append(_as_text(v))
                    sources.append(path.rsplit("/", 1)[-1])
            frame = pd.DataFrame(out, columns=names)
            for n in names:
                if isinstance(kinds[n], (T.TimestampType, T.TimestampNTZType)):
                    frame[n] = pd.to_datetime(frame[n])
            frame[source_col] = sources
            yield frame

    return decode


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType | str,
                   source_col: str = "source_file") -> DataFrame:
    """Rows of the first sheet of every ``.xlsx`` file in ``folder``, with the file name in ``source_col``.

    ``schema`` names the sheet columns to keep and their types (STRING or
    TIMESTAMP); the source column is appended.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    out_schema = T.StructType([*schema.fields, T.StructField(source_col, T.StringType())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")
    return files.mapInPandas(_decoder(out_schema, source_col), out_schema)
