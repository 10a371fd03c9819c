"""Value rendering: how one stored value becomes text.

Each value carries its own datatype, so one property can mix links, URIs, numbers and text.
These expressions work on the columns of ``property_values`` and never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.functions.text import escape_html, leading_integer, php_trim, php_truthy

URI_FORMS = ("uri", "label", "label_uri", "uri_label", "html")
LINK_FORMS = ("id", "identifier", "identifier_id", "title", "url", "url_title")


@dataclass(frozen=True)
class RenderOptions:
    """How values are rendered in field-based exports.

    ``uri_types`` lists the datatypes rendered as URIs by the plain renderer; link values
    (datatypes starting with ``resource``) use ``link_format``.  ``public_only`` ignores
    private values and renders links to private or missing records as ``''``.  ``link_url`` is the
    address of a linked record without its id, by default that of its admin page.
    """

    link_format: str = "id"
    uri_format: str = "uri_label"
    uri_types: tuple[str, ...] = ("uri",)
    base_url: str = ""
    identifier_term: str = "dcterms:identifier"
    public_only: bool = False
    link_url: str | None = None


def is_link(datatype: Column) -> Column:
    return datatype.startswith("resource")


def is_uri_family(datatype: Column) -> Column:
    return (datatype == "uri") | datatype.startswith("valuesuggest:")


def uri_label(uri: Column, text: Column) -> Column:
    """URI and trimmed label joined by one space, then trimmed; a null URI reads as ''."""
    return php_trim(F.concat(F.coalesce(uri, F.lit("")), F.lit(" "), php_trim(F.coalesce(text, F.lit("")))))


def uri_form(form: str, uri: Column, text: Column) -> Column:
    """Render a URI value in one of :data:`URI_FORMS`."""
    label = php_trim(F.coalesce(text, F.lit("")))
    u = F.coalesce(uri, F.lit(""))
    if form == "uri":
        return u
    if form == "label":
        return label
    if form == "label_uri":
        return F.when(F.length(label) > 0, label).otherwise(u)
    if form == "uri_label":
        return uri_label(uri, text)
    if form == "html":
        shown = F.when(F.length(label) > 0, label).otherwise(u)
        return F.concat(F.lit('<a href="'), escape_html(u), F.lit('">'), escape_html(shown), F.lit("</a>"))
    raise ValueError(f"unknown uri form {form!r}")


def render_plain(datatype: Column, text: Column, uri: Column, linked_id: Column,
                 uri_types: tuple[str, ...] = ("uri",), uri_format: str = "uri_label") -> Column:
    """Plain text of a value for field exports: links as ids, URIs with their label, text as stored."""
    return (F.when(is_link(datatype), F.coalesce(linked_id.cast("string"), F.lit("")))
            .when(datatype.isin(*uri_types), uri_form(uri_format, uri, text))
            .otherwise(F.coalesce(text, F.lit(""))))


def render_typed(datatype: Column, text: Column, uri: Column, linked_id: Column) -> Column:
    """Text of a value by datatype: link ids, URI with label, integers, booleans, pass-through."""
    return (F.when(is_link(datatype), F.coalesce(linked_id.cast("string"), F.lit("")))
            .when(is_uri_family(datatype), uri_label(uri, text))
            .when(datatype.isin("xsd:integer", "integer"), leading_integer(text).cast("string"))
            .when(datatype.isin("xsd:boolean", "boolean"), php_truthy(text))
            .otherwise(F.coalesce(text, F.lit(""))))


def render_html_value(datatype: Column, text: Column, uri: Column, linked_id: Column) -> Column:
    """HTML of a non-link value: ``html`` unchanged, URIs as anchors, the rest escaped."""
    return (F.when(datatype == "html", F.coalesce(text, F.lit("")))
            .when(datatype == "uri", uri_form("html", uri, text))
            .otherwise(escape_html(render_typed(datatype, text, uri, linked_id))))
