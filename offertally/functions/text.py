"""Number text in Java's style: printing result floats and reading CSV cells.

Printing follows Java's ``Float.toString`` specification: the shortest
decimal (at least two significant digits considered) that reads back to the
same 32-bit float; plain notation with at least one fraction digit when the
decimal exponent is between -3 and 6 (``100.0``, ``56.666668``, ``0.001``),
else ``d.dddE<n>`` (``1.25E7``, ``1.0E-4``); ``NaN``, ``Infinity`` and
``-Infinity``.  Spark's float-to-string cast defers to the JVM's
``Float.toString``, which on Java 17 prints more digits than needed for some
values (``3.31719808E8`` for ``3.317198E8``), so the digits are found here
with built-in expressions: the first rendering ``%.<k>e`` that reads back to
the value.

Reading accepts Java's float syntax: an optional sign, then ``NaN``,
``Infinity`` or a decimal with optional exponent and an optional f/d suffix,
after removing surrounding white space and control characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java float syntax (decimal, exponent, optional f/F/d/D suffix, NaN, Infinity).
JAVA_FLOAT_PATTERN = r"^[+-]?(NaN|Infinity|(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))$"
# Spellings of true and false accepted for boolean cells, any letter case.
TRUE_WORDS = ["true", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "no", "n", "off", "0"]

_FORMAT_SQL = """
CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING)
     WHEN isnan({x}) THEN 'NaN'
     WHEN {x} = CAST('Infinity' AS FLOAT) THEN 'Infinity'
     WHEN {x} = CAST('-Infinity' AS FLOAT) THEN '-Infinity'
     WHEN {x} = 0 THEN CASE WHEN power(CAST({x} AS DOUBLE), -1) < 0 THEN '-0.0' ELSE '0.0' END
     ELSE concat(CASE WHEN {x} < 0 THEN '-' ELSE '' END, transform(transform(array({chosen}),
       ch -> named_struct(
         'd', regexp_replace(concat(substr(ch, 1, 1), regexp_extract(ch, '[.]([0-9]*)e', 1)), '0+$', ''),
         'e', CAST(regexp_extract(ch, 'e([+-][0-9]+)$', 1) AS INT))),
       r -> transform(array(named_struct('d', CASE WHEN r.d = '' THEN '0' ELSE r.d END, 'e', r.e)),
         s -> CASE
           WHEN s.e BETWEEN 0 AND 6 THEN concat(
             substr(rpad(s.d, greatest(s.e + 1, length(s.d)), '0'), 1, s.e + 1), '.',
             CASE WHEN length(s.d) > s.e + 1 THEN substr(s.d, s.e + 2) ELSE '0' END)
           WHEN s.e BETWEEN -3 AND -1 THEN concat('0.', repeat('0', -s.e - 1), s.d)
           ELSE concat(substr(s.d, 1, 1), '.',
             CASE WHEN length(s.d) > 1 THEN substr(s.d, 2) ELSE '0' END, 'E', CAST(s.e AS STRING))
         END)[0])[0])
END
"""


def java_float_text_sql(expr_sql: str) -> str:
    """SQL text of :func:`java_float_text` over the SQL expression ``expr_sql``.

    The magnitude is rendered once as ``%.<k>e`` for k = 1..9.  For p = 2..9
    significant digits the candidate is rendering p - 1, which rounds half
    up; when the value lies exactly half way (rendering p is exact and ends
    in 5) and that rounding made the last digit odd, the lower neighbour is
    taken instead, so ties go to the even digit.  The first candidate that
    reads back to the same float gives the digits.  Higher-order functions
    keep each rendering computed once and the expression small.
    """
    x = f"CAST(({expr_sql}) AS FLOAT)"
    ax = f"abs({x})"
    ad = f"CAST({ax} AS DOUBLE)"
    renders = (f"transform(sequence(1, 9), k -> "
               f"format_string(concat('%.', CAST(k AS STRING), 'e'), {ad}))")
    candidates = ("transform(sequence(1, 8), i -> CASE "
                  f"WHEN CAST(r[i] AS DOUBLE) = {ad} AND regexp_extract(r[i], '([0-9])e', 1) = '5' "
                  "AND CAST(regexp_extract(r[i - 1], '([0-9])e', 1) AS INT) % 2 = 1 "
                  "THEN regexp_replace(r[i], '[0-9]e', 'e') ELSE r[i - 1] END)")
    chosen = (f"transform(array({renders}), r -> transform(array({candidates}), c -> coalesce("
              f"try_element_at(filter(c, v -> CAST(v AS FLOAT) = {ax}), 1), c[7]))[0])[0]")
    return _FORMAT_SQL.format(x=x, chosen=chosen)


def java_float_text(column: str) -> Column:
    """Column ``column`` rounded to a 32-bit float, printed as Java prints it."""
    return F.expr(java_float_text_sql(f"`{column}`"))


def trim_java(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020, as Java's trim."""
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def is_java_float_text(trimmed: Column) -> Column:
    return trimmed.rlike(JAVA_FLOAT_PATTERN)


def parse_java_float(text: Column) -> Column:
    """Java float text to a 32-bit float; null for blank or unreadable text."""
    t = trim_java(text)
    body = F.regexp_replace(t, "[fFdD]$", "")
    return (F.when(~is_java_float_text(t), F.lit(None).cast("float"))
            .when(t.rlike("^[+-]?NaN$"), F.lit(float("nan")).cast("float"))
            .when(t.rlike("^[+]?Infinity$"), F.lit(float("inf")).cast("float"))
            .when(t == "-Infinity", F.lit(float("-inf")).cast("float"))
            .otherwise(body.try_cast("float")))


def is_bad_float_cell(text: Column) -> Column:
    """Not blank and not Java float text."""
    t = trim_java(text)
    return (t != "") & ~is_java_float_text(t)


def parse_boolean_word(text: Column) -> Column:
    """true/yes/y/on/1 and false/no/n/off/0 in any case; otherwise null."""
    t = F.lower(text)
    return (F.when(t.isin(*TRUE_WORDS), F.lit(True))
            .when(t.isin(*FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def is_bad_boolean_cell(text: Column) -> Column:
    t = F.lower(text)
    return (trim_java(t) != "") & ~t.isin(*TRUE_WORDS, *FALSE_WORDS)
