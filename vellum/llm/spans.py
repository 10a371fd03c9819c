"""Positions of pattern matches in text, from built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Matches are walked over in blocks, as adding to an array copies it.
BLOCK = 256


def match_starts(found: Column, between: Column) -> Column:
    """Where each match starts, from the matches and the text between them, in one walk over both."""
    steps = F.zip_with(between, found, lambda gap, value: F.struct(
        F.char_length(gap).alias("gap"), F.coalesce(F.char_length(value), F.lit(0)).alias("length")))

    def begin(starts: str) -> Column:
        return F.struct(F.lit(0).alias("end"), F.array().cast(starts).alias("starts"))

    def walk(done: Column, step: Column) -> Column:
        start = done["end"] + step["gap"]
        return F.struct((start + step["length"]).alias("end"), F.concat(done["starts"], F.array(start)).alias("starts"))

    def join(done: Column, block: Column) -> Column:
        moved = F.transform(block["starts"], lambda start: done["end"] + start)
        return F.struct((done["end"] + block["end"]).alias("end"), F.concat(done["starts"], F.array(moved)).alias("starts"))

    def in_blocks(steps: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda first: F.aggregate(F.slice(steps, first, BLOCK), begin("array<int>"), walk))
        return F.aggregate(blocks, begin("array<array<int>>"), join, lambda done: F.flatten(done["starts"]))

    return F.get(F.transform(F.array(steps), in_blocks), F.lit(0))


def match_spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Leftmost non-overlapping matches of a pattern as an array of (start, end, kind, value).

    ``keep`` takes a match's text and says whether it stays.  Positions count code points, from 0,
    and the end is exclusive.  They follow from the text between the matches, which a split by
    the same pattern gives; it runs only on texts that have a match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kept = F.filter(F.transform(found, lambda value, i: F.struct(i.alias("i"), value.alias("value"))),
                    lambda match: keep(match["value"]) if keep else F.lit(True))

    def placed(starts: Column) -> Column:
        return F.transform(kept, lambda match: F.struct(
            F.get(starts, match["i"]).alias("start"), (F.get(starts, match["i"]) + F.char_length(match["value"])).alias("end"),
            F.lit(kind).alias("kind"), match["value"].alias("value")))

    # In an array of one, the starts are computed once and not for every match.
    starts = F.array(match_starts(found, F.split(text, pattern, -1)))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    return F.when(F.size(kept) > 0, F.get(F.transform(starts, placed), F.lit(0))).otherwise(none)
