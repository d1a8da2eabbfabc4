"""Decoding of labeled points and vectors from their text forms.

Accepted forms of a labeled point (one space may follow a comma in the
dense and sparse forms, nowhere else):

- dense   ``(y,[x1,x2,...])``
- sparse  ``(y,(n,[i1,i2,...],[v1,v2,...]))`` with strictly increasing
  indices below ``n``; absent entries are 0.0
- legacy  ``y,x1 x2 ...`` with single spaces between features

A vector is the dense ``[x1,...]`` or sparse ``(n,[i...],[v...])`` form with
no label.  Numbers are ASCII decimals with optional sign, fraction and
exponent, or ``NaN``.  Anything else (blank lines, headers, cut lines, plain
CSV, doubled spaces, non-ASCII characters) is invalid.

Everything is a native Spark expression, so the decoding runs inside the JVM on
every executor.  Its cost is in proportion to the length of a line: the shape is
checked with one anchored regular expression, and a list of numbers is checked,
split and cast as a whole, each step once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent; or the literal NaN.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN"
NUMBER_TOKEN = rf"^(?:{NUMBER})\z"
INDEX_TOKEN = r"^[0-9]+\z"
# A list of numbers has these characters only.  Casts to double take more forms than
# ``NUMBER``, but of those a list like this can only hold a NaN with a sign.
NUMBER_LIST = r"^(?:[0-9.,eE+-]++|(?<![+-])NaN)++\z"
INDEX_LIST = r"^[0-9,]++\z"

_TOKEN = r"[^,\[\]() ]*"
_LIST = r"[^\[\]()]*"
_SEP = ", ?"

DENSE_POINT = rf"^\(({_TOKEN}), ?\[({_LIST})\]\)\z"
SPARSE_POINT = rf"^\(({_TOKEN}), ?\(({_TOKEN}), ?\[({_LIST})\], ?\[({_LIST})\]\)\)\z"
LEGACY_POINT = rf"^({_TOKEN}),([^,\[\]()]*)\z"
DENSE_VECTOR = rf"^\[({_LIST})\]\z"
SPARSE_VECTOR = rf"^\(({_TOKEN}), ?\[({_LIST})\], ?\[({_LIST})\]\)\z"

def _is_number(token: Column) -> Column:
    return token.rlike(NUMBER_TOKEN)


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _list(body: Column, form: str, kind: str, sep: str = ",") -> Column:
    """The numbers of a list as an array, or NULL if a token is none or the list is empty.
    With commas one space may follow each."""
    if sep == ",":
        body = F.replace(body, F.lit(", "), F.lit(","))
    else:  # a comma is no part of a number
        body = F.translate(body, f"{sep},", ", ")
    numbers = lambda b: F.when(b.rlike(form), F.split(b, ",").try_cast(f"array<{kind}>"))
    return _once(_once(body, numbers), lambda x: F.when(F.forall(x, lambda v: v.isNotNull()), x))


def _sparse(size: Column, indices: Column, values: Column) -> Column:
    """Dense values of a sparse ``(n,[idx],[vals])`` body, or NULL if it is invalid."""
    zeros = lambda n: F.array_repeat(F.lit(0.0), n)

    def spread(b: Column) -> Column:
        n, at, x = b["n"], b["at"], b["x"]
        before = lambda k: F.when(k > 0, F.get(at, k - 1)).otherwise(F.lit(-1))
        filled = F.flatten(F.transform(at, lambda i, k: F.concat(zeros(i - before(k) - 1), F.array(F.get(x, k)))))
        rising = F.forall(F.sequence(F.lit(0), F.size(at) - 1), lambda k: F.get(at, k) > before(k))
        last = F.element_at(at, -1)
        return (F.when(b["empty"], zeros(n))
                .when((F.size(at) == F.size(x)) & (last < n) & rising, F.concat(filled, zeros(n - last - 1))))

    body = F.struct(F.when(size.rlike(INDEX_TOKEN), size.try_cast("int")).alias("n"),
                    ((indices == "") & (values == "")).alias("empty"),
                    _list(indices, INDEX_LIST, "int").alias("at"), _list(values, NUMBER_LIST, "double").alias("x"))
    return _once(body, lambda b: F.when(b["n"] >= 1, spread(b)))


def decode_point(line: Column | str) -> Column:
    """Struct ``(valid, label, features)`` for one text line.

    Invalid lines give ``valid = false`` and NULL label and features."""
    line = F.col(line) if isinstance(line, str) else line
    part = lambda form, k: F.regexp_extract(line, form, k)
    number = lambda token: _once(token, lambda t: F.when(_is_number(t), t.try_cast("double")))
    point = lambda label, features: F.struct(number(label).alias("label"), features.alias("features"))
    found = (F.when(line.rlike(DENSE_POINT), point(part(DENSE_POINT, 1), _list(part(DENSE_POINT, 2), NUMBER_LIST, "double")))
             .when(line.rlike(SPARSE_POINT), point(part(SPARSE_POINT, 1), _sparse(*(part(SPARSE_POINT, k) for k in (2, 3, 4)))))
             .when(line.rlike(LEGACY_POINT), point(part(LEGACY_POINT, 1), _list(part(LEGACY_POINT, 2), NUMBER_LIST, "double", " "))))

    def checked(p: Column) -> Column:
        valid = p["label"].isNotNull() & p["features"].isNotNull()
        return F.struct(valid.alias("valid"), F.when(valid, p["label"]).alias("label"), F.when(valid, p["features"]).alias("features"))
    return _once(found, checked)


def decode_vector(line: Column | str) -> Column:
    """Struct ``(valid, features)`` for one unlabeled vector line."""
    line = F.col(line) if isinstance(line, str) else line
    part = lambda form, k: F.regexp_extract(line, form, k)
    found = (F.when(line.rlike(DENSE_VECTOR), _list(part(DENSE_VECTOR, 1), NUMBER_LIST, "double"))
             .when(line.rlike(SPARSE_VECTOR), _sparse(*(part(SPARSE_VECTOR, k) for k in (1, 2, 3)))))
    return _once(found, lambda x: F.struct(x.isNotNull().alias("valid"), x.alias("features")))


def all_finite(features: Column | str) -> Column:
    """True when no feature is NaN or infinite (NULL arrays give false)."""
    features = F.col(features) if isinstance(features, str) else features
    return F.coalesce(
        F.forall(features, lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))),
        F.lit(False))


def has_nan(label: Column | str, features: Column | str) -> Column:
    """True when the label or any feature is NaN."""
    label = F.col(label) if isinstance(label, str) else label
    features = F.col(features) if isinstance(features, str) else features
    return F.isnan(label) | F.exists(features, lambda x: F.isnan(x))


def encode_point(label: Column | str, features: Column | str) -> Column:
    """Dense text form ``(y,[x1,...])`` of a labeled point."""
    label = F.col(label) if isinstance(label, str) else label
    features = F.col(features) if isinstance(features, str) else features
    body = F.array_join(F.transform(features, lambda x: x.cast("string")), ",")
    return F.concat(F.lit("("), label.cast("string"), F.lit(",["), body, F.lit("])"))


def with_decoded_point(df, line: str = "line"):
    """``df`` plus ``valid``, ``label`` and ``features`` of its text column.

    The decoder runs inside a one-row generator, so it is evaluated once per
    line: Catalyst cannot copy it into later filters or push those filters
    below a repartition of the raw lines."""
    return df.select("*", F.inline(F.array(decode_point(line))))


def with_decoded_vector(df, line: str = "line"):
    """``df`` plus ``valid`` and ``features`` of its vector text column."""
    return df.select("*", F.inline(F.array(decode_vector(line))))


# The same decoding in DuckDB SQL, used by the SQL statements of the jobs
# that test against DuckDB.  ``{src}`` is a relation with a ``line`` column;
# the result keeps its columns and adds ``valid``, ``label`` and ``features``.
_DUCK_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN"
_DUCK_DENSE = r"\(([^,\[\]() ]*), ?\[([^\[\]()]*)\]\)"
_DUCK_SPARSE = r"\(([^,\[\]() ]*), ?\(([^,\[\]() ]*), ?\[([^\[\]()]*)\], ?\[([^\[\]()]*)\]\)\)"
_DUCK_LEGACY = r"([^,\[\]() ]*),([^,\[\]()]*)"
_DUCK_VDENSE = r"\[([^\[\]()]*)\]"
_DUCK_VSPARSE = r"\(([^,\[\]() ]*), ?\[([^\[\]()]*)\], ?\[([^\[\]()]*)\]\)"

DUCK_DECODE_POINTS_SQL = f"""
SELECT * EXCLUDE (form, label_tok, body, size_tok, idx_body, val_body, btoks, itoks, vtoks,
                  idx, vals, size, ok),
       ok AS valid,
       CASE WHEN ok THEN TRY_CAST(label_tok AS DOUBLE) END AS label,
       CASE WHEN ok THEN
         CASE WHEN form = 's'
              THEN list_transform(range(size), lambda i: coalesce(vals[list_position(idx, i)], 0.0::DOUBLE))
              ELSE list_transform(btoks, lambda t: TRY_CAST(t AS DOUBLE)) END
       END AS features
FROM (
  SELECT *,
    coalesce(form IS NOT NULL AND regexp_full_match(label_tok, '{_DUCK_NUMBER}') AND
      CASE WHEN form IN ('d', 'l')
           THEN body <> '' AND list_bool_and(list_transform(btoks, lambda t: regexp_full_match(t, '{_DUCK_NUMBER}')))
           ELSE regexp_full_match(size_tok, '[0-9]+') AND size >= 1
                AND len(itoks) = len(vtoks)
                AND coalesce(list_bool_and(list_transform(itoks, lambda t: regexp_full_match(t, '[0-9]+'))), true)
                AND coalesce(list_bool_and(list_transform(vtoks, lambda t: regexp_full_match(t, '{_DUCK_NUMBER}'))), true)
                AND idx = list_sort(list_distinct(idx))
                AND coalesce(list_max(idx), -1) < size
      END, false) AS ok
  FROM (
    SELECT *,
      list_transform(itoks, lambda t: TRY_CAST(t AS BIGINT)) AS idx,
      list_transform(vtoks, lambda t: TRY_CAST(t AS DOUBLE)) AS vals,
      TRY_CAST(size_tok AS BIGINT) AS size
    FROM (
      SELECT *,
        CASE form WHEN 'd' THEN string_split_regex(body, ', ?') WHEN 'l' THEN string_split(body, ' ') END AS btoks,
        CASE WHEN idx_body <> '' THEN string_split_regex(idx_body, ', ?') ELSE []::VARCHAR[] END AS itoks,
        CASE WHEN val_body <> '' THEN string_split_regex(val_body, ', ?') ELSE []::VARCHAR[] END AS vtoks
      FROM (
        SELECT *,
          CASE form WHEN 'd' THEN regexp_extract(line, '{_DUCK_DENSE}', 1)
                    WHEN 's' THEN regexp_extract(line, '{_DUCK_SPARSE}', 1)
                    WHEN 'l' THEN regexp_extract(line, '{_DUCK_LEGACY}', 1) END AS label_tok,
          CASE form WHEN 'd' THEN regexp_extract(line, '{_DUCK_DENSE}', 2)
                    WHEN 'l' THEN regexp_extract(line, '{_DUCK_LEGACY}', 2) END AS body,
          CASE form WHEN 's' THEN regexp_extract(line, '{_DUCK_SPARSE}', 2) END AS size_tok,
          CASE form WHEN 's' THEN regexp_extract(line, '{_DUCK_SPARSE}', 3) END AS idx_body,
          CASE form WHEN 's' THEN regexp_extract(line, '{_DUCK_SPARSE}', 4) END AS val_body
        FROM (
          SELECT *,
            CASE WHEN regexp_full_match(line, '{_DUCK_DENSE}') THEN 'd'
                 WHEN regexp_full_match(line, '{_DUCK_SPARSE}') THEN 's'
                 WHEN regexp_full_match(line, '{_DUCK_LEGACY}') THEN 'l' END AS form
          FROM ({{src}})
        )
      )
    )
  )
)
"""

DUCK_DECODE_VECTORS_SQL = f"""
SELECT * EXCLUDE (form, body, size_tok, idx_body, val_body, btoks, itoks, vtoks, idx, vals, size, ok),
       ok AS valid,
       CASE WHEN ok THEN
         CASE WHEN form = 's'
              THEN list_transform(range(size), lambda i: coalesce(vals[list_position(idx, i)], 0.0::DOUBLE))
              ELSE list_transform(btoks, lambda t: TRY_CAST(t AS DOUBLE)) END
       END AS features
FROM (
  SELECT *,
    coalesce(form IS NOT NULL AND
      CASE WHEN form = 'd'
           THEN body <> '' AND list_bool_and(list_transform(btoks, lambda t: regexp_full_match(t, '{_DUCK_NUMBER}')))
           ELSE regexp_full_match(size_tok, '[0-9]+') AND size >= 1
                AND len(itoks) = len(vtoks)
                AND coalesce(list_bool_and(list_transform(itoks, lambda t: regexp_full_match(t, '[0-9]+'))), true)
                AND coalesce(list_bool_and(list_transform(vtoks, lambda t: regexp_full_match(t, '{_DUCK_NUMBER}'))), true)
                AND idx = list_sort(list_distinct(idx))
                AND coalesce(list_max(idx), -1) < size
      END, false) AS ok
  FROM (
    SELECT *,
      list_transform(itoks, lambda t: TRY_CAST(t AS BIGINT)) AS idx,
      list_transform(vtoks, lambda t: TRY_CAST(t AS DOUBLE)) AS vals,
      TRY_CAST(size_tok AS BIGINT) AS size
    FROM (
      SELECT *,
        CASE WHEN form = 'd' THEN string_split_regex(body, ', ?') END AS btoks,
        CASE WHEN idx_body <> '' THEN string_split_regex(idx_body, ', ?') ELSE []::VARCHAR[] END AS itoks,
        CASE WHEN val_body <> '' THEN string_split_regex(val_body, ', ?') ELSE []::VARCHAR[] END AS vtoks
      FROM (
        SELECT *,
          CASE form WHEN 'd' THEN regexp_extract(line, '{_DUCK_VDENSE}', 1) END AS body,
          CASE form WHEN 's' THEN regexp_extract(line, '{_DUCK_VSPARSE}', 1) END AS size_tok,
          CASE form WHEN 's' THEN regexp_extract(line, '{_DUCK_VSPARSE}', 2) END AS idx_body,
          CASE form WHEN 's' THEN regexp_extract(line, '{_DUCK_VSPARSE}', 3) END AS val_body
        FROM (
          SELECT *,
            CASE WHEN regexp_full_match(line, '{_DUCK_VDENSE}') THEN 'd'
                 WHEN regexp_full_match(line, '{_DUCK_VSPARSE}') THEN 's' END AS form
          FROM ({{src}})
        )
      )
    )
  )
)
"""
