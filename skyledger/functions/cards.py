"""FITS header cards to a keyword-to-value map, as one Spark expression.

A header is an array of 80-character cards. Per the FITS standard
(Pence et al. 2010): the keyword is columns 1-8, a value indicator ``= `` in
columns 9-10, then the value up to an unquoted ``/``. Quoted strings lose the
quotes, a doubled quote stands for one quote and trailing blanks are not
significant. The long-string convention continues a string that ends in ``&``
with the quoted text of the following ``CONTINUE`` cards.

The whole header is folded inside the row with ``aggregate``, so parsing needs
no explode and no shuffle, however many cards or headers there are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .paths import base_name, strip_fz

# Keywords that carry commentary rather than a value.
COMMENTARY_KEYWORDS = ("COMMENT", "HISTORY", "", "END")

_ENTRY = "array<struct<k:string,v:string>>"
_QUOTED = r"^'((?:[^']|'')*)'"
_D_EXPONENT = r"^[+-]?(\d+\.?\d*|\.\d+)[Dd][+-]?\d+$"


def card_keyword(card: Column) -> Column:
    return F.trim(F.substring(card, 1, 8))


def card_value(card: Column) -> Column:
    """Value text of a card (string unquoted, number as written, ``D`` read as ``E``)."""
    body = F.substring(card, 11, 70)
    lead = F.ltrim(body)
    quoted = F.rtrim(F.replace(F.regexp_extract(lead, _QUOTED, 1), F.lit("''"), F.lit("'")))
    bare = F.trim(F.regexp_extract(body, r"^([^/]*)", 1))
    number = F.when(bare.rlike(_D_EXPONENT), F.translate(bare, "Dd", "EE")).otherwise(bare)
    return F.when(lead.startswith("'"), quoted).otherwise(number)


def _parsed_cards(cards: Column) -> Column:
    """Each card as ``(k, v, eq, blank_eq)``: keyword, value text, value indicator, blank keyword with ``=``.

    Parsing every card once up front keeps the fold below to cheap field
    lookups.
    """
    return F.transform(
        cards,
        lambda c: F.struct(
            card_keyword(c).alias("k"),
            card_value(c).alias("v"),
            (F.substring(c, 9, 2) == "= ").alias("eq"),
            c.rlike(r"^\s*=").alias("blank_eq"),
        ),
    )


def _fold_step(acc: Column, card: Column, drop_blank_eq: bool) -> Column:
    key, value = card["k"], card["v"]
    is_value_card = card["eq"] & ~key.isin(*COMMENTARY_KEYWORDS) & (key != "CONTINUE")
    if drop_blank_eq:
        is_value_card = is_value_card & ~card["blank_eq"]
    last = F.element_at(acc, -1)
    pending = (F.size(acc) > 0) & F.coalesce(last["v"].endswith("&"), F.lit(False))
    joined = F.concat(F.substring(last["v"], F.lit(1), F.length(last["v"]) - 1), value)
    extended = F.concat(
        F.slice(acc, F.lit(1), F.size(acc) - 1),
        F.array(F.struct(last["k"].alias("k"), joined.alias("v"))),
    )
    appended = F.concat(
        F.filter(acc, lambda e: e["k"] != key),
        F.array(F.struct(key.alias("k"), value.alias("v"))),
    )
    return (
        F.when(is_value_card, appended)
        .when((key == "CONTINUE") & pending, extended)
        .otherwise(acc)
    )


def header_entries(cards: Column, drop_blank_eq: bool = False) -> Column:
    """Array of ``(k, v)`` structs, one per keyword; a repeated keyword keeps its last value."""
    start = F.array().cast(_ENTRY)
    return F.aggregate(_parsed_cards(cards), start, lambda acc, c: _fold_step(acc, c, drop_blank_eq))


def header_map(cards: Column, path: Column | None = None, drop_blank_eq: bool = False) -> Column:
    """``map<string,string>`` of a header; adds ``FILEPATH`` and ``FILENAME`` when a path is given.

    ``FILENAME`` is the base name without ``.fz``.
    """
    entries = header_entries(cards, drop_blank_eq)
    if path is not None:
        extra = F.array(
            F.struct(F.lit("FILEPATH").alias("k"), path.alias("v")),
            F.struct(F.lit("FILENAME").alias("k"), strip_fz(base_name(path)).alias("v")),
        )
        entries = F.concat(F.filter(entries, lambda e: ~e["k"].isin("FILEPATH", "FILENAME")), extra)
    return F.map_from_entries(entries)


def keyword_value(cards: Column, keyword: str) -> Column:
    """Value text of the last card of one keyword, without parsing the whole header.

    A filter over the card array, so it is cheap enough for checks that need
    a single keyword (an extension count, say) from many headers. The cards
    after it are looked at only when the value ends in ``&``, which the next
    ``CONTINUE`` cards up to another keyword go on with.
    """

    def named(card: Column) -> Column:
        return (card_keyword(card) == keyword) & (F.substring(card, 9, 2) == "= ")

    value = card_value(F.try_element_at(F.filter(cards, named), F.lit(-1)))
    after = F.array_position(F.reverse(F.transform(cards, named)), True) - 1
    later = F.filter(cards, lambda card, place: place >= F.size(cards) - after)

    def step(read: Column, card: Column) -> Column:
        key, text = card_keyword(card), read["text"]
        goes_on = (key == "CONTINUE") & text.endswith("&") & read["open"]
        other = (F.substring(card, 9, 2) == "= ") & ~key.isin(*COMMENTARY_KEYWORDS)
        joined = F.concat(F.substring(text, F.lit(1), F.length(text) - 1), card_value(card))
        return F.struct(F.when(goes_on, joined).otherwise(text).alias("text"), (read["open"] & ~other).alias("open"))

    whole = F.aggregate(later, F.struct(value.alias("text"), F.lit(True).alias("open")), step, lambda read: read["text"])
    return F.when(value.endswith("&"), whole).otherwise(value)
