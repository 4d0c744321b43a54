"""JSON-line checks on top of Spark's VARIANT type.

``try_parse_json`` stops at the end of the first value and ignores what
follows, so ``{"a": 1} trailing`` would parse.  A line is one JSON object
only when ``[<line>, "<sentinel>"]`` parses as a two-element array whose
first element is an object and whose second is the sentinel: trailing text,
a second value or a cut-off object all break that array.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Marker appended after the line; a real line would have to end in it to fool the check.
_SENTINEL = "shoplens:end-of-line:7f3a91"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key, as JSON does: the last value counts.  By default Spark can't parse them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a bound variable.

    The optimizer copies an aliased expression into every place that uses
    it (a filter pushed below a projection, for one), and lambda bodies are
    evaluated without common-subexpression elimination.  Binding a costly
    value, such as a parsed document, through a one-element ``transform``
    keeps it to one evaluation per row.
    """
    return F.transform(F.array(value), body).getItem(0)


def parse_object(line: Column) -> Column:
    """The line as a VARIANT when it is exactly one JSON object, else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f', "{_SENTINEL}"]')))

    def check(w):
        single = ((F.try_variant_get(w, "$[1]", "string") == F.lit(_SENTINEL))
                  & F.try_variant_get(w, "$[2]", "variant").isNull())
        return F.when(single, F.try_variant_get(w, "$[0]", "variant"))

    starts_object = line.rlike(r"^[ \t\r\n]*\{")
    return F.when(starts_object, let(wrapped, check))


def is_single_value(line: Column) -> Column:
    """True when the line is exactly one JSON value of any kind (surrounding space allowed)."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f', "{_SENTINEL}"]')))

    def check(w):
        return F.coalesce((F.try_variant_get(w, "$[1]", "string") == F.lit(_SENTINEL))
                          & F.try_variant_get(w, "$[2]", "variant").isNull()
                          & F.try_variant_get(w, "$[0]", "variant").isNotNull(), F.lit(False))

    return let(wrapped, check)


def field(doc: Column, name: str) -> Column:
    """A top-level field as a VARIANT; null when absent (a JSON null is kept)."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


# JSON kinds told apart by the type checks.  Numbers are split by whether
# their value is whole and fits 32 or 64 bits; arrays by whether their
# elements are objects (an empty or all-null array counts as both).
STRING, BOOLEAN, OBJECT = ["string"], ["boolean"], ["object"]
INT32, INT64 = ["int32"], ["int32", "int64"]
NUMBER = ["int32", "int64", "number"]
ARRAY = ["array", "object_array"]
OBJECT_ARRAY = ["object_array"]
ABSENT_OR_NULL = ("absent", "null")


def kind(value: Column) -> Column:
    """JSON kind of one VARIANT value (see the kind lists above)."""
    return let(value, lambda v: let(F.schema_of_variant(v), lambda schema: _kind_of(v, schema)))


def _kind_of(value: Column, schema: Column) -> Column:
    def size(dec):  # only numbers are read as decimals
        whole = dec.isNotNull() & (dec == F.floor(dec))
        return (F.when(whole & dec.between(-(2 ** 31), 2 ** 31 - 1), F.lit("int32"))
                .when(whole & dec.between(-(2 ** 63), 2 ** 63 - 1), F.lit("int64"))
                .otherwise(F.lit("number")))

    number = (schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
              | schema.startswith("DECIMAL"))
    return (F.when(value.isNull(), F.lit("absent"))
            .when(schema == "VOID", F.lit("null"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY<OBJECT") | (schema == "ARRAY<VOID>"),
                  F.lit("object_array"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(number, let(F.try_variant_get(value, "$", "decimal(38,6)"), size))
            .otherwise(F.lit("other")))


def first_failing_field(doc: Column, rules: dict[str, list[str]],
                        nullable: bool = True) -> Column:
    """Name of the first field (in rule order) whose kind is not allowed.

    With ``nullable`` an absent field or a JSON null always passes; without
    it, they always fail.  The test is one lambda over the field names, so
    the generated code does not grow with the number of fields.
    """
    names = F.array(*[F.lit(n) for n in rules])
    allowed = F.array(*[F.array(*[F.lit(k) for k in ks]) if ks else F.array().cast("array<string>")
                        for ks in rules.values()])

    def first_bad(fields):
        def failing(name, i):
            def judge(k):
                ok = F.array_contains(F.element_at(allowed, i + 1), k)
                ok = (ok | k.isin(*ABSENT_OR_NULL)) if nullable else (ok & ~k.isin(*ABSENT_OR_NULL))
                return F.when(~ok, name)

            return let(kind(F.try_element_at(fields, name)), judge)

        return F.try_element_at(F.filter(F.transform(names, failing), lambda x: x.isNotNull()), F.lit(1))

    # Bound here, the document is taken apart once, not again for each field and test.
    return let(F.try_variant_get(doc, "$", "map<string,variant>"), first_bad)
