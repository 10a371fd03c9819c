"""Cleaning recipes: normalise values before they are joined into cells.

A recipe is a set of options.  Whatever order the options are given in, the steps always run
in this order: escape, strip tags, lower, upper, ucfirst, remove diacritics, alphanumeric,
alphabetic, cut to ``max_length``, integer, year, code-table recode, cut again, prepend,
append.  A null or empty input value skips every step (affixes included); a value that a
step empties still goes through the later steps.

Everything except the recode is a column expression; the recode is a broadcast join against
the code table (see :mod:`vellum.operators.clean`), so :meth:`Recipe.before_table` and
:meth:`Recipe.after_table` split the chain around it.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions import text as tx

TABLE_MODES = ("label", "code", "both")


@dataclass(frozen=True)
class Recipe:
    """One saved cleaning recipe.  Unknown options are ignored by :meth:`from_options`."""

    escape: bool = False
    strip_tags: bool = False
    lower: bool = False
    upper: bool = False
    ucfirst: bool = False
    remove_diacritics: bool = False
    alphanumeric: bool = False
    alphabetic: bool = False
    max_length: int = 0
    integer: bool = False
    year: bool = False
    table: int | None = None
    table_mode: str = "label"
    table_strict: bool = False
    table_keep_original: bool = False
    prepend: str = ""
    append: str = ""

    @staticmethod
    def from_options(options: dict | list | tuple | None) -> "Recipe":
        """Build a recipe from a dict of options, or a list of flag names."""
        if options is None:
            return Recipe()
        if isinstance(options, (list, tuple)):
            options = {name: True for name in options}
        known = {f.name for f in fields(Recipe)}
        return Recipe(**{k: v for k, v in options.items() if k in known})

    @property
    def is_empty(self) -> bool:
        return self == Recipe()

    def before_table(self, value: Column) -> Column:
        """Steps up to and including ``year``.  May turn the value null (``year`` of 0)."""
        v = value
        if self.escape:
            v = tx.escape_html(v)
        if self.strip_tags:
            v = tx.strip_tags(v)
        if self.lower:
            v = F.lower(v)
        if self.upper:
            v = F.upper(v)
        if self.ucfirst:
            v = tx.ucfirst(v)
        if self.remove_diacritics:
            v = tx.remove_diacritics(v)
        if self.alphanumeric:
            v = tx.alphanumeric(v)
        if self.alphabetic:
            v = tx.alphabetic(v)
        if self.max_length:
            v = F.substring(v, 1, int(self.max_length))
        if self.integer:
            v = tx.leading_integer(v).cast("string")
        if self.year:
            n = tx.leading_integer(v)
            v = F.when(n != 0, n.cast("string"))
        return v

    def after_table(self, value: Column) -> Column:
        """Steps after the recode: cut again, prepend, append (a null reads as '')."""
        v = value
        if self.max_length:
            v = F.substring(F.coalesce(v, F.lit("")), 1, int(self.max_length))
        if self.prepend:
            v = F.concat(F.lit(self.prepend), F.coalesce(v, F.lit("")))
        if self.append:
            v = F.concat(F.coalesce(v, F.lit("")), F.lit(self.append))
        return v

    def table_key(self, value: Column) -> Column:
        """Recode input: tags stripped, trimmed, folded unless strict."""
        v = tx.php_trim(tx.strip_tags(F.coalesce(value, F.lit(""))))
        return v if self.table_strict else tx.fold_key(v)

    def apply(self, value: Column) -> Column:
        """The whole chain as one expression; only valid for recipes without a code table."""
        if self.table is not None:
            raise ValueError("a recode needs the code table join; use operators.clean.clean_cells")
        return skip_empty(value, self.after_table(self.before_table(value)))


def skip_empty(value: Column, cleaned: Column) -> Column:
    """Null and '' inputs stay as they are."""
    return F.when(value.isNull() | (value == ""), value).otherwise(cleaned)
