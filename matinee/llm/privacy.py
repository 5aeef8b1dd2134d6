"""Finding and removing personal data, and the words that would give it away, in built-in functions.

Patterns find the protected entities: email addresses, IP addresses, card and phone numbers. Masking
an entity is not enough if a word beside it, such as a rare surname, points to it. Following Sánchez
and Batet (2016), an entity e holds ``-log p(e)`` of information, of which a term t discloses the
pointwise mutual information ``log(p(e | t) / p(e))``. The probabilities are shares of all
documents.

A term that discloses enough of an entity is generalized or removed in the documents that hold this
entity. Every entity is scored against all terms of its documents, however few those are: the rarest
entities identify the most. A term that no other document has gives a one-off entity away entirely,
even if the two met by chance. A document without an entity is never changed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    forall,
    inline,
    length,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from matinee.llm.expressions import (
    extract_span_texts,
    let,
    find_matches,
    total,
    to_valid_utf8,
)
from matinee.operators.joins import lookup_join
from matinee.sources.scratch import materialize, short_lived_shuffles

TERM = r"[\p{L}\p{M}\p{N}]+"

# The entities, by kind. Possessive repeats and look-behinds keep the search linear on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# What stands in the text for each kind of span: the entities, then the revealing terms.
REPLACEMENTS = {
    "email": "[EMAIL]",
    "ip": "[IP]",
    "card": "[CARD]",
    "phone": "[PHONE]",
    "name": "[NAME]",
    "number": "[NUMBER]",
    "word": "[WORD]",
    "removed": "",
}

_SPANS = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Thresholds:
    """The shares of an entity's information from which a term is generalized, and removed.

    A generalized term gives way to its class: name, number or word. At a share of 1, the term never
    occurs without the entity.
    """

    generalize: float = 0.9
    remove: float = 1.0


def find_personal_data(
    documents: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """``doc_id, spans`` and the sanitized ``text`` for each row of ``doc_id, text``.

    The spans are ``kind, start, end``, in the order of ``REPLACEMENTS`` and then by start. Entities
    are the leftmost matches that do not overlap within their kind and pass its check: parts up to
    255, 13 to 19 digits with a Luhn check digit, 9 to 15 digits. Different kinds may overlap.

    A null text has no spans and stays null. Every row is answered and counts as a document, whether
    it is repeated or its id is null. An empty table gives no rows.
    """
    found = _sanitize_documents(documents.select("doc_id", "text"), thresholds)
    return found.select("rest.doc_id", "spans", "text")


def sanitize(documents: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Every row with all its columns, and ``text`` as ``find_personal_data`` leaves it."""
    columns = (
        col(name) if name == "text" else col("rest")[name].alias(name)
        for name in documents.columns
    )
    return _sanitize_documents(documents, thresholds).select(*columns)


def entities(text: Column) -> Column:
    """The protected entities of a text: an array of ``kind, start, end, value``."""

    def of_kind(kind: str, source: Column) -> Column:
        mark, is_valid = _VALIDATORS[kind]
        found = F.filter(
            find_matches(source, PATTERNS[kind]), lambda match: is_valid(match["value"])
        )
        named = transform(found, lambda match: _make_span(lit(kind), match, "value"))
        return when(source.contains(mark), named).otherwise(array())

    return let(
        text, lambda source: concat(*(of_kind(kind, source) for kind in PATTERNS))
    )


def rewrite(text: Column, spans: Column) -> Column:
    """The text with each span replaced by what ``REPLACEMENTS`` has for its kind."""
    replacements = create_map(
        *(lit(part) for pair in REPLACEMENTS.items() for part in pair)
    )
    in_order = sort_array(
        transform(spans, lambda s: struct(s["start"], s["kind"].alias("k")))
    )
    pieces = zip_with(
        extract_span_texts(text, _find_gaps(text, spans)),
        in_order,
        lambda kept, span: concat_ws("", kept, try_element_at(replacements, span["k"])),
    )
    return array_join(pieces, "")


def _sanitize_documents(documents: DataFrame, thresholds: Thresholds) -> DataFrame:
    """``spans``, the new ``text`` and the ``rest`` of each row. Only those with entities move."""
    others = (
        col(f"`{name.replace('`', '``')}`")
        for name in documents.columns
        if name != "text"
    )
    # Parquet has no empty structs. The filler takes the one name that no other column can have.
    rows = documents.select(struct(lit(0).alias("text"), *others).alias("rest"), "text")
    # A generator keeps the optimizer from searching once for the filter and again for the result.
    searched = rows.select(
        "*", explode(array(entities(to_valid_utf8()))).alias("entities")
    )
    with short_lived_shuffles(documents.sparkSession):
        holders = materialize(
            searched.filter(size("entities") > 0).withColumns(
                {"holder": monotonically_increasing_id(), "text": to_valid_utf8()}
            )
        )
        exposed = materialize(_attach_subjects(holders))
        revealing = materialize(_find_revealing_terms(exposed, documents, thresholds))

    base = transform("entities", lambda entity: _make_span(entity["kind"], entity))
    changed = (
        holders.join(_find_term_spans(exposed, revealing), "holder", "left")
        .withColumn("spans", concat(base, coalesce("term_spans", array())))
        .select("rest", "spans", rewrite(col("text"), col("spans")).alias("text"))
    )
    untouched = searched.filter(size("entities") == 0)
    return changed.union(untouched.select("rest", array().cast(_SPANS), "text"))


def _attach_subjects(holders: DataFrame) -> DataFrame:
    """The holders of entities, each with the ``subjects`` that its terms could reveal.

    Entities that occur in exactly the same documents have the same statistics, and form one
    subject. A much-copied list of thousands of addresses so counts its terms once, not once per
    address.
    """
    mentions = holders.select(
        "holder", explode(array_distinct("entities.value")).alias("value")
    )
    subject = struct(
        bit_xor(xxhash64("holder")).alias("id"), count("*").alias("n_entity")
    )
    by_value = mentions.groupBy("value").agg(subject.alias("subject"))
    subjects = (
        lookup_join(mentions, by_value, ["value"])
        .groupBy("holder")
        .agg(collect_set("subject").alias("subjects"))
    )
    return holders.drop("rest").join(subjects, "holder")


def _find_revealing_terms(
    exposed: DataFrame, documents: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """``subject, term, is_removed`` wherever the term discloses enough of the subject."""
    terms = array_distinct(regexp_extract_all(to_valid_utf8(), lit(TERM), 0))
    each_term = explode(terms).alias("term")
    alone = documents.select(each_term).groupBy("term").agg(count("*").alias("n_term"))
    together = (
        exposed.select("subjects", each_term)
        .select(explode("subjects").alias("subject"), "term")
        .groupBy("subject", "term")
        .agg(count("*").alias("n_both"))
    )
    information = log(documents.count() / col("subject.n_entity"))
    undisclosed = log(col("n_term") / col("n_both"))
    share = 1 - try_divide(undisclosed, information)
    return (
        lookup_join(together, alone, ["term"])
        .filter(share >= thresholds.generalize)
        .select("subject", "term", (share >= thresholds.remove).alias("is_removed"))
    )


def _find_term_spans(exposed: DataFrame, revealing: DataFrame) -> DataFrame:
    """For each holder, where the terms that reveal its entities stand outside those entities."""
    text = col("text")
    gaps = _find_gaps(text, col("entities"))
    places = (
        exposed.select(
            "holder",
            "subjects",
            inline(
                arrays_zip(
                    gaps["start"].alias("at"),
                    extract_span_texts(text, gaps).alias("gap"),
                )
            ),
        )
        .select("holder", "subjects", "at", inline(find_matches(col("gap"), TERM)))
        .selectExpr(
            "holder",
            "explode(subjects) AS subject",
            "value AS term",
            "at + start AS start",
            "at + end AS end",
        )
    )
    kind = (
        when(bool_or("is_removed"), "removed")
        .when(col("term").rlike(r"^\p{Lu}"), "name")
        .when(col("term").rlike(r"\p{N}"), "number")
        .otherwise("word")
    )
    place = array_position(array(*map(lit, REPLACEMENTS)), col("kind"))
    span = struct("kind", "start", "end").alias("span")
    return (
        lookup_join(places, revealing, ["subject", "term"])
        .groupBy("holder", "term", "start", "end")
        .agg(kind.alias("kind"))
        .groupBy("holder")
        .agg(sort_array(collect_list(struct(place, span)))["span"].alias("term_spans"))
    )


def _find_gaps(text: Column, spans: Column) -> Column:
    """The stretches before, between and after the spans. Between overlapping ones they are void."""
    starts = array_prepend(sort_array(spans["end"]), 0)
    ends = array_append(sort_array(spans["start"]), length(text))
    return arrays_zip(starts.alias("start"), ends.alias("end"))


def _make_span(kind: Column, match: Column, *more: str) -> Column:
    fields = (match[name].alias(name) for name in ("start", "end", *more))
    return struct(kind.alias("kind"), *fields)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return when(place % 2 == 0, digit).otherwise(doubled)

    checksum = total(transform(reverse(_extract_digits(value)), luhn_term))
    return size(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


# For each kind: a string that a text must contain to be worth searching, and the check of a match.
_VALIDATORS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": ("@", lambda value: lit(True)),
    "ip": (".", _is_ip),
    "card": ("", _is_card),
    "phone": ("+", lambda value: size(_extract_digits(value)).between(9, 15)),
}
