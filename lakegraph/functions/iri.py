"""IRI templates filled from the columns of a row with built-in Spark expressions.

A template is text with column paths in braces, such as
``table/{table_catalog}/{table_schema}/{table_name}``; dots in a path enter
structs. ``{path}`` puts the value in form-encoded (letters, digits and
``. - * _`` kept, space to ``+``, every other UTF-8 byte as ``%XX``); ``{+path}``
puts it in as it is. A NULL value prints as the text ``null``, so that an IRI is
never NULL: such IRIs stay visible to audits rather than being lost.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Placeholder:
    path: str
    encoded: bool = True


def column(path: str) -> Column:
    """The value at a dotted path; names may hold any other characters."""
    return F.col(".".join(f"`{part.replace('`', '``')}`" for part in path.split(".")))


@cache
def parse_template(template: str, plain_marks: bool = True) -> tuple[str | Placeholder, ...]:
    """Texts and placeholders of a template, in order.

    ``plain_marks`` tells whether ``{+path}`` is understood; otherwise the sign
    belongs to the path. Raises ValueError for a brace that is never closed.
    """
    pieces: list[str | Placeholder] = []
    rest = template
    while "{" in rest:
        text, rest = rest.split("{", 1)
        if "}" not in rest:
            raise ValueError(f"unclosed brace in {template!r}")
        path, rest = rest.split("}", 1)
        plain = plain_marks and path.startswith("+")
        pieces += [text] if text else []
        pieces.append(Placeholder(path[1:] if plain else path, not plain))
    return (*pieces, rest) if rest else tuple(pieces)


def template_text(prefix: str, pieces: tuple[str | Placeholder, ...], values: Mapping[str, Column] | None = None) -> Column:
    """The prefix and the filled pieces as one text; ``values`` replace columns of the row."""
    parts = [F.lit(prefix)]
    for piece in pieces:
        if isinstance(piece, str):
            parts.append(F.lit(piece))
            continue
        value = (values[piece.path] if values else column(piece.path)).cast("string")
        parts.append(F.coalesce(F.url_encode(value) if piece.encoded else value, F.lit("null")))
    return F.concat(*parts)


def fill_template(ns: str, template: str, **values: Column) -> Column:
    """IRI of a template under a namespace, from columns of the row or from given values."""
    return template_text(ns, parse_template(template), values)


def iri_kind(ns: str, iri: str | Column) -> Column:
    """Entity kind of an IRI: first path segment after the namespace, or 'region'."""
    c = F.col(iri) if isinstance(iri, str) else iri
    rest = F.substring(c, len(ns) + 1, 1 << 30)
    return (
        F.when(c.startswith(ns), F.substring_index(rest, "/", 1))
        .when(c.startswith("region/"), F.lit("region"))
    )
