"""Telling complete JSON text from damaged or foreign text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\r\n"


def is_json(text: Column, opening: str) -> Column:
    """Whether ``text`` is one JSON value that begins with ``opening`` (``[`` or ``{``).

    Only white space may surround it.  As the member of an object, a value
    leaves exactly that object's own keys; text after its end would add some
    or break the object.  NULL is not JSON.
    """
    wrapped = F.concat(F.lit('{"v":'), text, F.lit(',"end":1}'))
    complete = F.json_object_keys(wrapped) == F.array(F.lit("v"), F.lit("end"))
    return F.coalesce(complete & F.ltrim(text, F.lit(BLANKS)).startswith(opening), F.lit(False))
