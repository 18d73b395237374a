"""Tests for license detection. The notices are public license texts; all surrounding text is synthetic."""

import random
import re
import textwrap
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
)
from wattbook.llm import licenses, queries
from wattbook.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from wattbook.llm.licenses import LicenseCatalog, find_matching_blocks, scan_licenses


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_matches(text: str | None, catalog: LicenseCatalog) -> list[tuple]:
    """Match every block against every template by brute force.

    Return (block start, template index, label, containment, shared bigrams) for each match.
    """
    templates = [
        (label, set(pairwise(words_of(template))))
        for label, template in catalog.templates
    ]
    stride = max(len(words_of(template)) for _, template in catalog.templates)
    paragraphs = [[]]
    paragraph_offset = 0
    matches = []
    for line_words in map(words_of, (text or "").split("\n")):
        paragraphs[-1] += line_words
        paragraphs += [] if line_words else [[]]
    for paragraph in paragraphs:
        for start in range(0, len(paragraph), stride):
            block_bigrams = set(pairwise(paragraph[start : start + 2 * stride + 1]))
            for template_index, (label, template_bigrams) in enumerate(templates):
                if (
                    containment := len(block_bigrams & template_bigrams)
                    / len(template_bigrams)
                ) >= catalog.min_containment:
                    matches.append(
                        (
                            paragraph_offset + start,
                            template_index,
                            label,
                            containment,
                            block_bigrams & template_bigrams,
                        )
                    )
        paragraph_offset += len(paragraph)
    return matches


def reference_scan(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    template_matches = [
        match[2:] for match in reference_matches(text, LicenseCatalog())
    ]
    phrases = [(label, words_of(phrase)) for label, phrase in LICENSE_PHRASES]
    phrase_matches = [
        (offset, label)
        for offset in range(len(words))
        for label, phrase in phrases
        if words[offset : offset + len(phrase)] == phrase
    ]
    offsets = [offset for offset, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    template_labels = {
        label
        for label, containment, bigrams in template_matches
        if not any(
            (other_containment, len(other_bigrams)) > (containment, len(bigrams))
            and bigrams <= other_bigrams
            for _, other_containment, other_bigrams in template_matches
        )
    }
    score = max(
        [
            float(bool(phrase_matches)),
            *(containment for _, containment, _ in template_matches),
        ]
    )
    offset_range = min(offsets, default=None), max(offsets, default=None)
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        *offset_range,
        ",".join(sorted(phrase_labels)),
        ",".join(sorted(phrase_labels | template_labels)),
        score,
    )


def test_document_licenses_match_brute_force(spark, small):
    actual = queries.document_licenses(spark, small).collect()
    rows = queries.read_table(spark, small, "documents").collect()
    assert sort_rows(actual) == sort_rows(
        reference_scan(row.doc_id, row.text) for row in rows
    )
    assert {row.labels for row in actual} >= {
        "",
        "mit",
        "apache-2",
        "cc-by-nc",
        "gpl-3",
        "all-rights-reserved",
    }


@pytest.mark.parametrize("containment", [0.3, 0.7, 1])
def test_candidate_filters_have_no_false_negatives_near_threshold(spark, containment):
    rng = random.Random(1)
    templates = [
        (f"t{i % 7}", generate_text(rng, rng.randrange(2, 14), 9)) for i in range(30)
    ]
    texts = [
        separator.join(generate_text(rng, rng.randrange(70), 12) for _ in range(3))
        for separator in ["\n\n", "\n", "\n * \n"] * 20
    ]
    catalog = LicenseCatalog(templates, (), containment)
    expected = [
        (doc_id, *match[:4])
        for doc_id, text in enumerate(texts)
        for match in reference_matches(text, catalog)
    ]
    assert len(expected) > 300
    assert sort_rows(
        find_matching_blocks(documents(spark, texts), catalog).collect()
    ) == sort_rows(expected)


def test_labels_each_commented_notice_at_end_of_long_paragraph(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng, rng.randrange(2000))
        + textwrap.indent("\n" + textwrap.fill(text.upper(), 30), " * ")
        for _, text in LICENSE_TEMPLATES
    ]
    actual = sorted(
        scan_licenses(documents(spark, texts), LicenseCatalog(phrases=())).collect()
    )
    assert [(row.labels, row.score) for row in actual] == [
        (label, 1) for label, _ in LICENSE_TEMPLATES
    ]


def test_detects_reworded_and_dual_notices_but_ignores_scattered_words(spark):
    mit_notice = max(
        (text for label, text in LICENSE_TEMPLATES if label == "mit"), key=len
    )
    texts = [
        mit_notice.replace("any person", "anyone").replace("merge, ", ""),
        "GNU General Public License, version 2, or GNU General Public License, version 3",
        f" {generate_text(random.Random(3), 200)} ".join(textwrap.wrap(mit_notice, 60)),
        "All rights\n\nreserved, under the\n\nMIT license; CC-BY-NC",
    ]
    reworded, dual, scattered, split = sorted(
        scan_licenses(documents(spark, texts)).collect()
    )
    assert (
        reworded.labels == "mit" and reworded.n_base == 0 and 0.8 < reworded.score < 1
    )
    assert (dual.labels, scattered.labels, scattered.score) == ("gpl-2,gpl-3", "", 0)
    assert split[1:] == (10, 2, 3, 7, "cc-by-nc,mit", "cc-by-nc,mit", 1)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "under the"),
        (21, "mit license cc by"),
        (22, "nc all rights"),
    ]
    rows += [(23, "reserved"), (23, "cc by nc " * 50_000)] + [
        (None, "All rights reserved", None, None)
    ] * 2
    docs = documents(spark, rows, clashing=True).withColumns(
        dict.fromkeys(("labels", "score", "n_words"), F.lit("x"))
    )
    assert sort_rows(scan_licenses(docs.coalesce(1)).collect()) == sort_rows(
        reference_scan(*row[:2]) for row in rows
    )
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        scan_licenses(documents(spark, ["CC BY-NC 4.0"]), LicenseCatalog((), ()))
        .first()
        .labels
        == ""
    )


def test_join_plan_has_no_shuffle(spark):
    plan = (
        find_matching_blocks(documents(spark, ["text"]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Exchange hashpartitioning|NestedLoop|Python", plan)


def test_rejects_invalid_catalogs(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_CATALOG_WORDS", 20)
    for catalog in (
        LicenseCatalog(),
        LicenseCatalog([("a", "word")]),
        LicenseCatalog((), [("a", "?")]),
        LicenseCatalog((), (), 0),
    ):
        with pytest.raises(ValueError):
            scan_licenses(documents(spark, []), catalog)
