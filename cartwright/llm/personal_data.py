"""Personal data in texts: fixed patterns, and identifiers that stand where such data stands.

Emails, IP addresses, card and phone numbers are found by pattern. They seed a graph of
contexts (the two words before an identifier) and values: a context is trusted for a kind
as far as its values are of that kind, a value as far as its contexts are trusted, and both
are scored in turns. Identifiers that no pattern knows are reported where a trusted context
names their kind, such as a phone number in an unusual layout after "call me at", also with spaces
and brackets, or an address in words like "jane at example dot org".

Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.sources.store import materialize

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Possessive repeats and the look-behinds keep the matches and make long runs of characters cheap.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_TOKEN = r"(?<![A-Za-z0-9._/@+-])(?=(?:[A-Za-z._/-]*+[0-9]){5})[A-Za-z0-9._/-]*+(?<=[A-Za-z0-9])"
_GROUPED = r"(?<![A-Za-z0-9._/@+-])(?<![0-9)][\x20])(?=(?:[\x20()./-]*+[0-9]){5})\(?[0-9]{1,4}+\)?(?:[\x20./-]{0,2}+\(?[0-9]{1,4}+\)?){1,6}+(?![\x20]?[0-9]|[A-Za-z])"
_WRITTEN = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:\x20(?i:at)\x20|\x20?[(\[](?i:at)[)\]]\x20?)[A-Za-z0-9-]++(?:(?:\x20(?i:dot)\x20|\x20?[(\[](?i:dot)[)\]]\x20?)[A-Za-z0-9-]++)++"
_IDENTIFIER = f"{_TOKEN}|{_GROUPED}|{_WRITTEN}"  # unbroken, a number in groups, an address in words


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


#: Kind, pattern and further condition on a match, in the order in which equal starts are listed.
KINDS: list[tuple[str, str, Callable[[Column], Column]]] = [
    ("email", _EMAIL, lambda m: F.lit(True)),
    ("ip", _IP, lambda m: m.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    ("card", _CARD, lambda m: (F.length(_digits(m)) <= 19) & F.call_function("luhn_check", _digits(m))),
    ("phone", _PHONE, lambda m: F.length(_digits(m)).between(9, 15)),
]
_FAR = 2**31 - 1
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string,context:string>>"


def _computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with further columns, each evaluated once per row.

    An expression that a lambda refers to is otherwise evaluated anew for each element of its array.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _running(values: Column, combine: Callable[[Column, Column], Column], begin: int) -> Column:
    """``combine`` of all values up to each one. Blocks of about the root of their number keep the copying small."""

    def scan(part: Column, first: Column) -> Column:
        return F.aggregate(part, F.array(first), lambda found, x: F.concat(found, F.array(combine(F.element_at(found, -1), x))))

    size = F.greatest(F.ceil(F.sqrt(F.size(values))), F.lit(1)).cast("int")
    starts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), size)
    parts = F.transform(starts, lambda at: F.slice(values, at + 1, size))
    first = F.lit(begin)
    before = scan(F.transform(parts, lambda part: F.aggregate(part, first, lambda a, b: combine(a, b))), first)
    scanned = F.zip_with(parts, F.slice(before, F.lit(1), F.size(parts)), lambda part, at: F.slice(scan(part, at), F.lit(2), F.size(part)))
    return F.flatten(scanned)


def _with_spans(rows: DataFrame, text: Column, patterns: list[tuple[str, str | None]]) -> DataFrame:
    """Add an array column ``spans_<i>`` for each pattern and kind; ``end`` is exclusive, in code points."""
    columns, numbers = rows.columns, range(len(patterns))
    found = {f"m{i}": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for i, (p, _) in enumerate(patterns)}
    rows = _computed(rows, **found, **{f"g{i}": F.split(text, p, -1) for i, (p, _) in enumerate(patterns)})
    lengths = [[F.transform(f"{x}{i}", F.length) for x in "gm"] for i in numbers]
    rows = _computed(rows, **{f"s{i}": F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda a, b: a + b) for i, (gaps, matches) in enumerate(lengths)})
    rows = _computed(rows, **{f"e{i}": _running(F.col(f"s{i}"), lambda a, b: a + b, 0) for i in numbers})

    def span(i: int) -> Callable[[Column, Column], Column]:
        def build(match: Column, k: Column) -> Column:
            end = F.get(f"e{i}", k)
            context = F.trim(F.regexp_extract(F.lower(F.right(F.get(f"g{i}", k), F.lit(80))), r"(\S+\s+)?\S+\s*$", 0))
            kind = F.lit(patterns[i][1]).cast("string")
            return F.struct((end - F.length(match)).alias("start"), F.lit(i).alias("rank"), end.alias("end"), kind.alias("kind"), match.alias("value"), context.alias("context"))

        return build

    return _computed(rows, **{f"spans_{i}": F.transform(f"m{i}", span(i)).cast(_SPAN) for i in numbers}).select(*columns, *[f"spans_{i}" for i in numbers])


def _valid(spans: str, valid: Callable[[Column], Column]) -> Column:
    return F.filter(spans, lambda s: valid(s["value"]))


def with_identifiers(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base``, every match of the fixed patterns by start and then kind, and ``other``, identifiers apart from them."""
    columns = rows.columns
    value = F.coalesce(F.col(text), F.lit(""))
    rows = _with_spans(rows, value, [*[(p, k) for k, p, _ in KINDS], (_IDENTIFIER, None)])
    kept = [_valid(f"spans_{i}", valid) for i, (_, _, valid) in enumerate(KINDS)]
    rows = _computed(rows, base=F.array_sort(F.concat(*kept)))
    rows = _computed(rows, every=F.array_sort(F.concat("base", f"spans_{len(KINDS)}")))
    ends = F.transform("every", lambda s: F.when(s["kind"].isNotNull(), s["end"]).otherwise(0))
    starts = F.reverse(F.transform("every", lambda s: F.when(s["kind"].isNotNull(), s["start"]).otherwise(_FAR)))
    rows = _computed(rows, ends=ends, starts=starts)
    rows = _computed(rows, reached=_running(F.col("ends"), F.greatest, 0), next=F.reverse(_running(F.col("starts"), F.least, _FAR)))
    apart = F.filter("every", lambda s, i: s["kind"].isNull() & (F.get("reached", i) <= s["start"]) & (F.get("next", i) >= s["end"]))
    return rows.select(*columns, "base", apart.alias("other"))


def trusted_contexts(spans: DataFrame, rounds: int = 3, prior: float = 2.0) -> DataFrame:
    """Score contexts by the kinds of the values that they stand before.

    ``spans`` has context, value and kind, NULL for an identifier of no known kind. A known
    value counts fully for its kind, an unknown one by the mean trust in its contexts; a
    context's trust is the sum over its values divided by their number plus ``prior``.
    Returns context, kind and trust. Repeated rows count once.
    """
    edges = materialize(spans.where("context <> ''").select("context", "value", "kind").distinct(), spans.sparkSession, "context_graph")
    values = edges.groupBy("context").agg(F.count_distinct("value").alias("values"))
    known = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    links = edges.select("context", "value").distinct()
    unknown = edges.where("kind is null").select("context", "value").distinct()
    degree = unknown.groupBy("value").agg(F.count("*").alias("contexts"))
    scores = known
    for turn in range(rounds):
        summed = links.join(scores, "value").groupBy("context", "kind").agg(F.sum("score").alias("score"))
        trust = summed.join(values, "context").select("context", "kind", (F.col("score") / (F.col("values") + prior)).alias("trust"))
        trust = materialize(trust, spans.sparkSession, "context_trust")
        if turn < rounds - 1:
            guessed = unknown.join(trust, "context").groupBy("value", "kind").agg(F.sum("trust").alias("trust")).join(degree, "value")
            scores = known.unionByName(guessed.select("value", "kind", (F.col("trust") / F.col("contexts")).alias("score")))
    return trust


def find_personal_data(docs: DataFrame, least_trust: float = 0.6) -> DataFrame:
    """One row per row of ``docs``: row_key, doc_id, ``base`` (pattern matches) and ``discovered`` spans.

    ``row_key`` is a hash of doc_id and text. Spans are structs with start, end (exclusive,
    in code points), kind and value. A NULL text counts as empty; repeated rows get the same
    spans, other columns are ignored, an empty table gives no rows.
    """
    rows = with_identifiers(docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key")))
    rows = materialize(rows.select("row_key", "doc_id", "base", "other"), docs.sparkSession, "personal_data")
    spans = rows.select("row_key", F.explode(F.concat("base", "other")).alias("span")).select("row_key", "span", "span.*")
    trust = trusted_contexts(spans).where(F.col("trust") >= least_trust)
    best = trust.groupBy("context").agg(F.max_by("kind", F.struct("trust", "kind")).alias("likeliest"), F.max(F.when(F.col("kind") == "email", F.col("kind"))).alias("address"))
    new = spans.where("kind is null").select("row_key", "span", "context", "value").distinct().join(best, "context")
    new = new.withColumn("named", F.when(F.col("value").rlike(f"^(?:{_WRITTEN})$"), F.col("address")).otherwise(F.col("likeliest"))).where("named is not null")
    ranks = F.create_map(*[F.lit(x) for i, (k, _, _) in enumerate(KINDS) for x in (k, i)])
    named = F.col("span").withField("kind", F.col("named")).withField("rank", ranks[F.col("named")])
    new = new.groupBy("row_key").agg(F.array_sort(F.collect_list(named)).alias("discovered"))
    return rows.join(new, "row_key", "left").select("row_key", "doc_id", "base", F.coalesce("discovered", F.array().cast(_SPAN)).alias("discovered"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(rows: DataFrame, text: str, spans: str) -> DataFrame:
    """``rows`` with each span of ``text``, given by start, replaced by its kind in brackets; overlapping ones give one placeholder."""
    columns = rows.columns
    rows = _computed(rows, __ends=F.transform(spans, lambda s: s["end"]))
    rows = _computed(rows, __reached=F.concat(F.array(F.lit(0)), _running(F.col("__ends"), F.greatest, 0)))

    def piece(s: Column, i: Column) -> Column:
        at = F.get("__reached", i)
        return F.when(s["start"] >= at, F.concat(F.substring(text, at + 1, s["start"] - at), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")

    rest = F.substring(text, F.element_at("__reached", -1) + 1, F.length(text))
    whole = F.concat(F.array_join(F.transform(spans, piece), ""), rest)
    return rows.withColumn(text, F.when(F.size(spans) > 0, whole).otherwise(F.col(text))).select(*columns)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by placeholders; rows, order of columns and NULL texts stay."""
    columns = docs.columns
    found = find_personal_data(docs).where((F.size("base") > 0) | (F.size("discovered") > 0))
    spans = found.select(F.col("row_key").alias("__key"), F.col("doc_id").alias("__doc"), F.array_sort(F.concat("base", "discovered")).alias("__spans")).dropDuplicates(["__key", "__doc"])
    same = (F.col("__key") == F.xxhash64("doc_id", "text")) & F.col("__doc").eqNullSafe(F.col("doc_id"))
    joined = docs.join(spans, same, "left").withColumn("__spans", F.coalesce("__spans", F.array().cast(_SPAN)))
    return masked(joined, "text", "__spans").select(*columns)
