"""Personal data in whole texts: fixed formats, and identifiers found by their context.

Mail addresses, IP addresses, card numbers and phone numbers have formats of their own.  They
also serve as seeds: the words in front of them become patterns, a pattern is trusted by the
share of its distinct values that are known or themselves trusted, and round by round the
trusted patterns reveal identifiers of any other format.

Only spans and their contexts are grouped and joined; texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, whole_text

_BYTE = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Formats in the order they are reported.  Possessive quantifiers and look-arounds only keep
# long runs of matching characters from being scanned again and again.
FORMATS: dict[str, str] = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:(?![\x20-](?![0-9]))[\x20\-0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# An identifier of unknown format: at least six characters in one piece, one of them a digit.
IDENTIFIER = r"(?<![A-Za-z0-9@._%+/-])(?=[A-Za-z@._%+/-]*+[0-9])[A-Za-z0-9@._%+/-]{5,}[A-Za-z0-9]"
CONTEXT = "context"
LAST_WORDS = r"(?:[^\s]+\s+)?[^\s]+\s*$"
# Characters before a match in which its last two words are sought first.
NEARBY = 40
# Rounds end once they add less than this to the summed trust of all contexts.
SETTLED = 1e-3
LEAST_SUPPORT = 3.0
LEAST_TRUST = 0.6


def _matches(text: Column, pattern: str) -> Column:
    """``(start, end, value)`` of every match, counted in characters from 0, end exclusive."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        match = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(match)).alias("found"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda end: end["found"])
    return F.when(text.rlike(pattern), F.filter(walked, lambda match: match["value"].isNotNull())).otherwise(none)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _with_context(text: Column, matches: Column, kind: str) -> Column:
    def add(match: Column) -> Column:
        near = F.substring(text, F.greatest(match["start"] - NEARBY, F.lit(0)) + 1, F.least(match["start"], F.lit(NEARBY)))
        whole = near.rlike(r"\s" + r"[^\s]+\s+[^\s]+\s*$")
        before = F.when(whole, near).otherwise(F.substring(text, F.lit(1), match["start"]))
        return F.struct(F.lit(kind).alias("kind"), match["start"].alias("start"), match["end"].alias("end"),
                        match["value"].alias("value"),
                        F.lower(F.trim(F.regexp_extract(before, LAST_WORDS, 0))).alias("context"))

    return F.transform(matches, add)


def formatted(text: Column) -> Column:
    """Spans of the fixed formats: ``(kind, start, end, value, context)`` by kind, then start."""
    def of(kind: str, pattern: str) -> Column:
        return _with_context(text, F.filter(_matches(text, pattern), lambda match: _valid(kind, match["value"])), kind)

    return F.concat(*[of(kind, pattern) for kind, pattern in FORMATS.items()])


def trusted_contexts(mentions: DataFrame) -> DataFrame:
    """Contexts that mostly stand before personal data, from ``(context, value, known)`` rows.

    A context's trust is the summed trust in its distinct values over their number plus one; a
    known value counts 1, any other as much as its most trusted context, if that passes the
    limits.  Trust only ever rises, so rounds go on until it no longer does.
    """
    links = stored(mentions.where(F.length("context") > 0).groupBy("context", "value")
                   .agg(F.max(F.col("known").cast("double")).alias("trust")), "contexts")
    values, before = links, 0.0
    while True:
        contexts = values.groupBy("context").agg(F.sum("trust").alias("support"), F.count("*").alias("n")) \
            .where((F.col("support") >= LEAST_SUPPORT) & (F.col("support") >= LEAST_TRUST * (F.col("n") + 1)))
        contexts = stored(contexts.select("context", (F.col("support") / (F.col("n") + 1)).alias("context_trust")), "trusted")
        total = contexts.agg(F.sum("context_trust")).first()[0] or 0.0
        if total - before < SETTLED:
            return contexts.select("context")
        before = total
        best = links.where("trust < 1").join(contexts, "context").groupBy("value").agg(F.max("context_trust").alias("best"))
        values = links.join(best, "value", "left") \
            .select("context", "value", F.greatest("trust", F.coalesce("best", F.lit(0.0))).alias("trust"))


def _scanned(documents: DataFrame, id: str, text: str) -> DataFrame:
    content = whole_text(text)
    spans = documents.select(F.col(id).alias("id"), F.xxhash64(content).alias("text_hash"), content.alias("text"),
                             formatted(content).alias("base"), _matches(content, IDENTIFIER).alias("others"))
    apart = F.filter("others", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    return stored(spans.select("id", "text_hash", "base", _with_context(F.col("text"), apart, CONTEXT).alias("others")), "spans")


def _discovered(scanned: DataFrame) -> DataFrame:
    """``(id, text_hash, found)`` for documents with identifiers behind trusted contexts."""
    known = scanned.select(F.explode("base").alias("m")).select("m.context", "m.value", F.lit(True).alias("known"))
    other = scanned.select(F.explode("others").alias("m")).select("m.context", "m.value", F.lit(False).alias("known"))
    trusted = trusted_contexts(known.union(other))
    mentions = scanned.select("id", "text_hash", F.explode("others").alias("m")).withColumn("context", F.col("m.context"))
    return stored(mentions.join(trusted, "context").groupBy("id", "text_hash")
                  .agg(F.array_sort(F.collect_set(F.struct("m.kind", "m.start", "m.end"))).alias("found")), "discovered")


def _with_found(documents: DataFrame, found: DataFrame, id: str, text_hash: Column) -> DataFrame:
    found = found.select(F.col("id").alias("_id"), F.col("text_hash").alias("_text_hash"), F.col("found").alias("_found"))
    return documents.join(found, F.col(id).eqNullSafe(F.col("_id")) & (text_hash == F.col("_text_hash")), "left")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row, the number of spans of each format, a hash of these spans, and all spans.

    ``spans`` lists ``kind:start:end`` by kind, those found by context last.  A null text counts
    as empty, and repeated rows each get their row.
    """
    scanned = _scanned(documents, id, text)
    counts = [F.size(F.array_remove("base.kind", kind)) for kind in FORMATS]
    counts = [(F.size("base") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(FORMATS, counts)]
    rows = _with_found(scanned, _discovered(scanned), "id", F.col("text_hash"))
    both = F.concat_ws(",", F.when(F.size("base") > 0, _listed(F.col("base"))), _listed(F.col("_found")))
    return rows.select(F.col("id").alias(id), *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                       both.alias("spans"))


def _united(spans: Column) -> Column:
    """Overlapping ``(start, end, kind)`` spans joined into one, of the longest one's kind; by start."""
    none = F.array().cast("array<struct<start:int,end:int,kind:string,longest:int>>")

    def add(so_far: Column, span: Column) -> Column:
        size = span["end"] - span["start"]
        last = F.get(so_far, F.size(so_far) - 1)
        union = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"),
                         F.when(size > last["longest"], span["kind"]).otherwise(last["kind"]).alias("kind"),
                         F.greatest(last["longest"], size).alias("longest"))
        alone = F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"), size.alias("longest"))
        return F.when(span["start"] < last["end"], F.concat(F.slice(so_far, 1, F.size(so_far) - 1), F.array(union))) \
            .otherwise(F.concat(so_far, F.array(alone)))

    return F.aggregate(F.array_sort(spans), none, add)


def redacted_documents(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents with every span of personal data replaced by its kind, as in ``<email>``.

    Overlapping spans are replaced as one, by the kind of the longest.  Null texts stay null.
    """
    found = _discovered(_scanned(documents, id, text))
    content = F.col(text)
    spans = F.concat(F.transform(formatted(content), lambda s: F.struct(s["start"], s["end"], s["kind"])), F.coalesce(
        F.transform("_found", lambda s: F.struct(s["start"], s["end"], s["kind"])), F.array()))

    def cover(so_far: Column, span: Column) -> Column:
        return F.overlay(so_far, F.concat(F.lit("<"), span["kind"], F.lit(">")), span["start"] + 1, span["end"] - span["start"])

    clean = F.aggregate(F.reverse(_united(spans)), content, cover)
    return _with_found(documents, found, id, F.xxhash64(whole_text(text))).withColumn(text, clean).select(*documents.columns)
