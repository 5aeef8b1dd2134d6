"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import defaultdict

from matinee.llm import privacy, queries
from tests.llm.support import read_input_rows, sha256, create_texts_df
from tests.support import assert_same_rows, data_folder, physical_plan, collect_rows


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits):
    return (
        sum([*digits[::-2], *(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])])
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(extract_digits(v)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_revealing_spans(texts):
    """Yield ``(text_index, start, end, is_removed)`` for each revealing term.

    Scores every term against every entity in the same text by brute force.
    """
    spans = [
        [(span["start"], span["end"]) for span in reference_spans(text)]
        for text in texts
    ]
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    for i, text in enumerate(texts):
        for term in re.findall(r"[^\W_]+", text):
            docs_by_term[term].add(i)
        for start, end in spans[i]:
            docs_by_entity[text[start:end]].add(i)

    def disclosure_ratio(term, entity):
        posterior = len(docs_by_term[term] & docs_by_entity[entity]) / max(
            len(docs_by_term[term]), 1
        )
        prior = len(docs_by_entity[entity]) / len(texts)
        return posterior and 1 - math.log(posterior) / math.log(prior)

    for i, text in enumerate(texts):
        masked_text = text
        for start, end in spans[i]:
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        for term in re.finditer(r"[^\W_]+", masked_text if spans[i] else ""):
            max_disclosure = max(
                disclosure_ratio(term[0], text[start:end]) for start, end in spans[i]
            )
            if max_disclosure >= 0.9:
                yield i, *term.span(), max_disclosure >= 1


def collect_sanitized_texts(spark, texts):
    result_df = privacy.find_personal_data(create_texts_df(spark, enumerate(texts)))
    return [text for _, text in sorted(collect_rows(result_df, "doc_id", "text"))]


def test_entity_spans_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(1)
    fragments = [
        *"a@._-+ (😀1",
        "x@y.z",
        "10.0",
        "255.256",
        "007",
        "+1 555",
        "4111111111111111",
        "0100",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(30)))) for i in range(3000)
    ]
    rows += [(None, "a@b.c_d@e.f"), (-1, None), *rows[:9]]
    result_df = privacy.find_personal_data(
        create_texts_df(spark, rows), privacy.Thresholds(math.inf, math.inf)
    )
    assert_same_rows(
        collect_rows(result_df, "doc_id", "spans"),
        [(i, reference_spans(text)) for i, text in rows],
    )


def test_masks_entities_including_overlapping_spans(spark):
    texts = [
        "é jo@10.0.0.1 😀 +1 (555) 010-0199.",
        "4111 1111 1111 1111",
        "4111 1111 1111 1112",
        None,
    ]
    masked = ["é [EMAIL][IP] 😀 [PHONE].", "[CARD]", texts[2], None]
    assert collect_sanitized_texts(spark, [*texts, "é"]) == [*masked, "é"]
    assert collect_sanitized_texts(spark, texts) == [
        " [EMAIL][IP] 😀 [PHONE].",
        *masked[1:],
    ]


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    long_runs = [
        "a" * 300_000 + " @",
        "1" * 300_000 + ".",
        "1 " * 150_000,
        "+1" + "(" * 300_000,
    ]
    texts = [
        *long_runs,
        "a@b" + ".c" * 100_000,
        " ".join(f"u{i}@example.org" for i in range(20_000)),
    ]
    assert collect_sanitized_texts(spark, texts) == [
        *long_runs,
        "[EMAIL]",
        " ".join(["[EMAIL]"] * 20_000),
    ]


def test_redacts_terms_according_to_disclosure_ratio(spark):
    # "Quillon" discloses 100% of the email address's information content, "Vexbury", "glazier"
    # and "17b" 96%, and "town" 76%. Each trailing x/y term is unique, so it also discloses 100%.
    pii_texts = [
        f"the Quillon of Vexbury, glazier 17b, q@example.org town {'xy'[i % 2] * i}"
        for i in range(8)
    ]
    clean_texts = [
        "the Vexbury glazier 17b",
        *["the town of"] * 8,
        *["the rest of it"] * 140,
    ]
    unique_entity_texts = ["Rarename has r@example.org"]
    assert collect_sanitized_texts(
        spark, pii_texts + clean_texts + unique_entity_texts
    ) == [
        *["the  of [NAME], [WORD] [NUMBER], [EMAIL] town "] * 8,
        *clean_texts,
        "  [EMAIL]",
    ]


def test_removes_revealing_terms_for_entities_in_one_or_two_documents(spark):
    filler = "the rest " * 100
    unique_entity_texts = [f"Rarename has r@example.org {filler}Farname"]
    shared_entity_texts = ["Twiname has 10.0.0.1", "10.0.0.1 has Twiname"]
    clean_texts = ["it has the rest"] * 20
    assert collect_sanitized_texts(
        spark, unique_entity_texts + shared_entity_texts + clean_texts
    ) == [f" has [EMAIL] {filler}", " has [IP]", "[IP] has ", *clean_texts]


def test_generalizes_name_that_nearly_discloses_a_unique_entity(spark):
    # "Rarename" occurs in 2 of 2,002 documents, one of which contains the email address,
    # so it discloses 91% of the address's information content.
    clean_texts = ["Rarename has it", *["it has the rest"] * 2000]
    texts = ["Rarename has r@example.org", *clean_texts]
    assert collect_sanitized_texts(spark, texts) == ["[NAME] has [EMAIL]", *clean_texts]


def test_revealing_terms_match_brute_force_reference(spark):
    texts = [text or "" for (text,) in read_input_rows("sf0.01", "documents", "text")]
    result_df = privacy.find_personal_data(create_texts_df(spark, enumerate(texts)))
    spans_df = result_df.selectExpr("doc_id", "inline(spans)")
    revealing_spans = [
        (i, start, end, kind == "removed")
        for i, kind, start, end in collect_rows(spans_df)
        if kind not in REFERENCE_RULES
    ]
    assert revealing_spans
    assert_same_rows(revealing_spans, list(reference_revealing_spans(texts)))


def test_entity_in_every_document_has_no_revealing_terms(spark):
    assert (
        collect_sanitized_texts(spark, ["Ask help@example.org"] * 5)
        == ["Ask [EMAIL]"] * 5
    )


def test_sanitize_preserves_columns_and_uses_no_python_udfs(spark):
    result_df = privacy.sanitize(
        create_texts_df(spark, [(1, "at 10.0.0.1"), (2, "at ease")])
    )
    assert collect_rows(result_df) == collect_rows(
        create_texts_df(spark, [(1, "at [IP]"), (2, "at ease")])
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))


def test_personal_data_job_reports_reference_spans_and_none_for_clean_documents(spark):
    results_by_id = {
        doc_id: values
        for doc_id, *values in collect_rows(
            queries.personal_data(spark, data_folder("sf0.01"))
        )
    }
    for doc_id, text in read_input_rows("sf0.01", "documents", "doc_id", "text"):
        expected_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in reference_spans(text)
        )
        *counts, digest, spans = results_by_id.pop(doc_id)
        assert counts == [
            expected_spans.count(kind) for kind in REFERENCE_RULES
        ] and digest == sha256(expected_spans)
        assert spans.startswith(expected_spans) and bool(spans) == bool(expected_spans)
    assert not results_by_id
