from __future__ import annotations

import math
import random
import re

from meterline.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from meterline.llm.licenses import scan_licenses, create_templates_df
from meterline.llm.queries import license_matches
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, read_corpus_table
from tests.sessions import plans_run


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def stretches(doc_shingles, template_shingles):
    """Yield (containment, first word, last word) for each window that starts at a run of template shingles."""
    for start, shingle in enumerate(doc_shingles):
        if shingle in template_shingles and not (
            start and doc_shingles[start - 1] in template_shingles
        ):
            window = enumerate(
                doc_shingles[start : start + math.ceil(1.5 * len(template_shingles))],
                start,
            )
            hits = {
                candidate: position
                for position, candidate in window
                if candidate in template_shingles
            }
            yield len(hits) / len(template_shingles), start + 1, max(hits.values()) + 3


def brute_force(rows, templates=LICENSE_TEMPLATES):
    expected = []
    shingle_sets = [set(shingles(template.text)) for template in templates]
    for doc_id, doc_shingles in (
        (doc_id, shingles(text)) for doc_id, text in set(rows)
    ):
        for template, template_shingles in zip(templates, shingle_sets):
            best = max(
                stretches(doc_shingles, template_shingles),
                key=lambda window: window[0],
                default=[0],
            )
            if best[0] >= 0.8:
                expected.append((doc_id, *template[:2], *best))
    return expected


def test_two_notices_do_not_combine_into_false_match(spark):
    text = "Under the GNU General Public License, version 3. Parts are under the Apache License, Version 2.0."
    assert collect_sorted(scan_licenses(documents(spark, [(1, text)]))) == [
        (1, "Apache-2.0", "permissive", 1.0, 13, 17),
        (1, "GPL-3.0", "copyleft", 1.0, 3, 8),
    ]


def test_detects_every_template_regardless_of_position_and_line_wrapping(large):
    rows = [
        (
            10 * index + padding,
            f"{prose(index, padding)} {template.text.upper().replace(' ', sep)} {prose(padding, padding)}",
        )
        for index, template in enumerate(LICENSE_TEMPLATES)
        for padding, sep in enumerate(
            [" ", "\n * ", " ", "\t", " ", "\n# ", " ", " ", " "]
        )
    ]
    actual = collect_sorted(scan_licenses(documents(large, rows)))
    assert {
        (doc_id, LICENSE_TEMPLATES[doc_id // 10].license) for doc_id, _ in rows
    } <= {row[:2] for row in actual}
    assert_same_rows(actual, brute_force(rows))


def test_altered_texts_match_by_template_containment(spark):
    rng = random.Random(1)
    terms = prose(7, 100).split()
    templates = [
        LicenseTemplate("own", "made up", " ".join(terms)),
        LicenseTemplate("short", "made up", "two words"),
    ]
    altered = [
        " ".join("x" if rng.random() < doc_id / 1000 else word for word in terms)
        for doc_id in range(150)
    ]
    rows = [
        (doc_id, f"{prose(doc_id + 100)} two words {text}")
        for doc_id, text in enumerate(altered)
    ]
    expected = brute_force(rows, templates)
    assert 30 < len(expected) < 120
    assert_same_rows(
        collect_sorted(
            scan_licenses(
                documents(spark, rows), create_templates_df(spark, templates * 2)
            )
        ),
        expected,
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    notice = "All rights reserved."
    texts = [*EDGE_CASE_TEXTS, f"{prose(1, 300_000)} {notice}", notice * 5000]
    rows = [*enumerate(texts), (None, notice), *[(99, notice)] * 2]
    assert len(expected := brute_force(rows)) == 4
    assert_same_rows(collect_sorted(scan_licenses(documents(spark, rows))), expected)


def test_scans_generated_corpus_without_python_udfs(spark, generated):
    with plans_run(spark) as plans:
        actual = collect_sorted(license_matches(spark, generated))
    assert_same_rows(
        actual, brute_force(read_corpus_table(generated, "documents", "doc_id", "text"))
    )
    assert actual and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )
