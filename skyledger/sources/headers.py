"""Header scans: FITS header cards as one keyword map per file.

Raw exposures contribute their primary header, processed images their ``SCI``
extension header. Cards are parsed by :mod:`skyledger.functions.cards` inside
each row, so the scan is a narrow transformation with no shuffle.

:func:`read_fits_headers` reads the cards straight from FITS files, one task
per batch of paths, touching only the header blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cards import header_map
from .archive import ScanResult

FITS_BLOCK = 2880
CARD = 80


def parse_headers(
    df: DataFrame,
    path_col: str = "path",
    cards_col: str = "cards",
    error_col: str | None = "read_error",
    drop_blank_eq: bool = False,
    one_per_path: bool = False,
) -> ScanResult:
    """``(path, header)`` for rows with cards; the others to ``errors`` with their reason.

    With ``one_per_path`` a file read several times gives one row: the cards
    are shuffled by path and each header is parsed inside the ``groupBy(path)``
    aggregate that follows, spread over the shuffle partitions however the
    input files were laid out. Besides collapsing repeated reads, this makes
    the parsed map an aggregate output, so filters on header values are
    applied to the parsed map instead of being pushed below it and parsing
    every header again.
    """
    has_col = bool(error_col) and error_col in df.columns
    has_error = F.col(error_col).isNotNull() if has_col else F.lit(False)
    readable = F.col(cards_col).isNotNull() & ~has_error
    header = header_map(F.col(cards_col), F.col(path_col), drop_blank_eq)
    if one_per_path:
        rows = (
            df.where(readable)
            .repartition(F.col(path_col))
            .groupBy(F.col(path_col).alias("path"))
            .agg(F.max_by(header, F.col(cards_col)).alias("header"))
        )
    else:
        rows = df.where(readable).select(F.col(path_col).alias("path"), header.alias("header"))
    reason = F.coalesce(F.col(error_col), F.lit("no header cards")) if has_col else F.lit("no header cards")
    errors = df.where(~readable).select(F.col(path_col).alias("path"), reason.alias("error"))
    return ScanResult(rows, errors)


def exposure_header_scan(raw_headers: DataFrame) -> ScanResult:
    """Primary headers of raw exposure files, one per file however often it was read."""
    return parse_headers(raw_headers, one_per_path=True)


def image_header_scan(image_headers: DataFrame) -> ScanResult:
    """``SCI`` headers of processed ``immask`` images."""
    return parse_headers(image_headers)


def _header_cards(stream, extname: str | None) -> tuple[list[str] | None, int, str | None]:
    """Cards of the primary header (or of extension ``extname``) and the HDU count seen."""
    hdus = 0
    while True:
        cards: list[str] = []
        while True:
            block = stream.read(FITS_BLOCK)
            if len(block) < FITS_BLOCK:
                if hdus == 0 and not cards:
                    return None, 0, "truncated or empty file"
                return None, hdus, None
            text = block.decode("ascii", errors="replace")
            chunk = [text[i : i + CARD] for i in range(0, FITS_BLOCK, CARD)]
            cards.extend(chunk)
            if any(c.startswith("END") and c[3:].strip() == "" for c in chunk):
                break
        end = next(i for i, c in enumerate(cards) if c.startswith("END") and c[3:].strip() == "")
        cards = cards[: end + 1]
        hdus += 1
        values = {c[:8].strip(): c[10:].split("/")[0].strip() for c in cards if c[8:10] == "= "}
        name = values.get("EXTNAME", "").strip("' ")
        if extname is None and hdus == 1:
            return cards, hdus, None
        if extname is not None and name == extname:
            return cards, hdus, None
        bitpix = abs(int(values.get("BITPIX", "8")))
        naxis = int(values.get("NAXIS", "0"))
        size = 0
        if naxis > 0:
            size = 1
            for k in range(1, naxis + 1):
                size *= int(values.get(f"NAXIS{k}", "0"))
            size = bitpix // 8 * int(values.get("GCOUNT", "1")) * (int(values.get("PCOUNT", "0")) + size)
        skip = (size + FITS_BLOCK - 1) // FITS_BLOCK * FITS_BLOCK
        stream.seek(stream.tell() + skip)


def read_fits_headers(paths: DataFrame, extname: str | None = None, path_col: str = "path") -> DataFrame:
    """``(path, cards, read_error)`` read from FITS files on any Arrow-supported filesystem.

    Only header blocks are read; data units are skipped by seeking, and
    tile-compressed (``.fz``) headers are plain text, so nothing is
    decompressed. Each task handles one Arrow batch of paths.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            out_cards, out_errors = [], []
            for path in batch[path_col]:
                try:
                    filesystem, inner = fs.FileSystem.from_uri(path if "://" in path else "file://" + path)
                    with filesystem.open_input_file(inner) as stream:
                        cards, _, error = _header_cards(stream, extname)
                    if cards is None and error is None:
                        error = f"extension {extname} not found"
                    out_cards.append(cards)
                    out_errors.append(error)
                except (OSError, ValueError) as exc:
                    out_cards.append(None)
                    out_errors.append(str(exc))
            yield pd.DataFrame({"path": batch[path_col], "cards": out_cards, "read_error": out_errors})

    return paths.select(F.col(path_col)).mapInPandas(read, "path string, cards array<string>, read_error string")


def count_fits_hdus(paths: DataFrame, path_col: str = "path") -> DataFrame:
    """``(path, n_hdus, read_error)``: the number of header-data units in each FITS file."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            counts, errors = [], []
            for path in batch[path_col]:
                try:
                    filesystem, inner = fs.FileSystem.from_uri(path if "://" in path else "file://" + path)
                    with filesystem.open_input_file(inner) as stream:
                        _, n, error = _header_cards(stream, "\0never")
                    counts.append(n)
                    errors.append(error)
                except (OSError, ValueError) as exc:
                    counts.append(None)
                    errors.append(str(exc))
            yield pd.DataFrame({"path": batch[path_col], "n_hdus": counts, "read_error": errors})

    return paths.select(F.col(path_col)).mapInPandas(count, "path string, n_hdus long, read_error string")
