"""Read stored cell values from XLSX workbooks and body text from DOCX documents.

Both formats are zip archives of XML parts, for which Spark has no built-in reader. These helpers
run on executors, one file at a time, and raise on unreadable input.
"""

import io
import posixpath
import re
from collections.abc import Iterator
from xml.etree import ElementTree
from zipfile import ZipFile

_RUN_SYMBOLS = {"tab": "\t", "ptab": "\t", "br": "\n", "cr": "\n", "noBreakHyphen": "-"}


def _local_name(qualified_name: str) -> str:
    return qualified_name.rpartition("}")[2]


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both ID and type. Use '' for the package."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    targets = {}
    if rels_path not in archive.namelist():
        return targets
    for rel in ElementTree.fromstring(archive.read(rels_path)):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.get("Target"))
        ).lstrip("/")
        targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = target
    return targets


def _elements(archive: ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """Yield a part's elements with the given tag, without loading the whole part into memory."""
    for _, element in ElementTree.iterparse(archive.open(part)):
        if _local_name(element.tag) == tag:
            yield element
            element.clear()


def _extract_rich_text(item: ElementTree.Element) -> str:
    return "".join(
        t.text or "" for t in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _column_index(cell_reference: str) -> int:
    index = 0
    for letter in re.match("[A-Z]{1,3}", cell_reference)[0]:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def read_first_sheet_rows(content: bytes) -> Iterator[dict[int, str]]:
    """Yield the first sheet's non-empty rows as raw cell text keyed by zero-based column index."""
    archive = ZipFile(io.BytesIO(content))
    workbook_path = _read_relationships(archive, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    relationships = _read_relationships(archive, workbook_path)
    first_sheet = ElementTree.fromstring(archive.read(workbook_path)).find(
        "{*}sheets/{*}sheet"
    )
    rel_id = {_local_name(name): value for name, value in first_sheet.items()}["id"]
    shared_strings = []
    strings_path = relationships.get("sharedStrings", "xl/sharedStrings.xml")
    if strings_path in archive.namelist():
        shared_strings = [
            _extract_rich_text(item) for item in _elements(archive, strings_path, "si")
        ]

    for row in _elements(archive, relationships[rel_id], "row"):
        values, column = {}, -1
        for cell in row.iterfind("{*}c"):
            column = _column_index(cell.get("r")) if cell.get("r") else column + 1
            value = cell.findtext("{*}v")
            if cell.get("t") == "inlineStr":
                value = "".join(map(_extract_rich_text, cell.iterfind("{*}is")))
            elif cell.get("t") == "s" and value:
                value = shared_strings[int(value)]
            if value:
                values[column] = value
        if values:
            yield values


def _extract_run_text(run: ElementTree.Element) -> Iterator[str]:
    for child in run:
        tag = _local_name(child.tag)
        if tag == "t":
            yield child.text or ""
        elif not {"page", "column"} & {*child.attrib.values()}:
            yield _RUN_SYMBOLS.get(tag, "")


def read_body_paragraphs(content: bytes) -> Iterator[str]:
    """Yield the text of each top-level paragraph in the document body, including hyperlink text."""
    archive = ZipFile(io.BytesIO(content))
    document_path = _read_relationships(archive, "").get(
        "officeDocument", "word/document.xml"
    )
    body = ElementTree.fromstring(archive.read(document_path)).find("{*}body")
    if body is None:
        raise ValueError("Not a word-processor document")
    for paragraph in body.iterfind("{*}p"):
        runs = []
        for child in paragraph:
            runs += [child] if _local_name(child.tag) == "r" else child.findall("{*}r")
        yield "".join(text for run in runs for text in _extract_run_text(run))
