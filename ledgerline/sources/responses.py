"""Review-service responses: decode JSON bodies, explode review lists, flatten key paths.

Parsing uses Spark's own JSON functions, so the work stays in the JVM and is split
across tasks like any other column.  They print numbers anew (``4.50`` becomes
``4.5``), so numbers are turned into marked strings before a body is parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

REVIEW_FIELDS = ["author_info", "rating", "pros", "cons"]
_REVIEW = StructType([StructField(f, StringType(), True) for f in REVIEW_FIELDS])
RESPONSE_SCHEMA = StructType([
    StructField("result", StructType([
        StructField("reviews", ArrayType(_REVIEW, True), True),
    ]), True),
])

# Marks a string that was a number; a private-use character, which no text should hold.
_MARK = "\ue000"
# The next number outside strings, with everything since the last one.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


# Spark's parser also takes single quotes and NaN, which JSON does not have.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def valid_json(body: str = "body") -> Column:
    """Whether the text is exactly one JSON value, with nothing behind it.

    The parser stops where its value ends, so text behind the body shows only in a frame that it
    cannot close: the body has to fit into a list and into an object.
    """
    in_list = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", _STRICT)
    in_object = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "map<string,string>", _STRICT)
    return F.coalesce((F.size(in_list) == 1) & (F.size(in_object) == 1), F.lit(False))


def _numbers_marked(body: str = "body") -> Column:
    return F.regexp_replace(body, _NUMBER, f'$1"{_MARK}$2"')


def _as_spelt(value: str) -> Column:
    return F.regexp_replace(value, f'"?{_MARK}([0-9.eE+-]+)"?', "$1")


def decode_reviews(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``result.reviews`` of each valid response.

    Each response belongs to its own ticker.  Error bodies, malformed JSON, a
    missing ``result`` and empty lists give no rows; repeated reviews stay.
    Columns: ``keep`` columns, ticker, page_no, record_pos and the four fields as text.
    """
    parsed = responses.where(valid_json()).select(
        *keep, "ticker", "page_no", F.from_json(_numbers_marked(), RESPONSE_SCHEMA).alias("_doc"))
    exploded = parsed.select(*keep, "ticker", "page_no",
                             F.posexplode(F.col("_doc.result.reviews")).alias("record_pos", "_r"))
    return exploded.select(*keep, "ticker", "page_no", F.col("record_pos").cast("int"),
                           *[_as_spelt(f"_r.{f}").alias(f) for f in REVIEW_FIELDS])


def rejection_reason() -> Column:
    """Why a response adds nothing: 'malformed', 'no_result' or null when it is usable."""
    reviews_text = F.get_json_object("body", "$.result.reviews")
    is_array = reviews_text.startswith("[")
    return (F.when(~valid_json(), F.lit("malformed"))
            .when(reviews_text.isNull() | ~is_array, F.lit("no_result")))


# Leaf paths of a response object, joined by '__'.  A list stays whole as JSON
# text and an empty object contributes nothing.
RESPONSE_LEAF_PATHS = ["id", "result__page__number", "result__page__source__url", "cost", "elapsed",
                       "error", "code", "result__reviews"]


def _schema_of(paths: list[list[str]]) -> StructType:
    """Nested structs that end in a string at every path."""
    below: dict[str, list[list[str]]] = {}
    for first, *rest in paths:
        below.setdefault(first, []).append(rest)
    return StructType([StructField(name, _schema_of(rests) if rests[0] else StringType()) for name, rests in below.items()])


def flatten_fields(responses: DataFrame, paths: list[str] = RESPONSE_LEAF_PATHS) -> DataFrame:
    """response_id and one text column per leaf path; malformed bodies give no row.

    A leaf keeps its JSON text: numbers as spelt, strings unquoted, lists as JSON.
    """
    split = [p.split("__") for p in paths]
    parsed = responses.where(valid_json() & F.ltrim("body").startswith("{")) \
        .select("response_id", F.from_json(_numbers_marked(), _schema_of(split)).alias("_doc"))
    return parsed.select("response_id", *[_as_spelt(".".join(["_doc", *p])).alias("__".join(p)) for p in split])
