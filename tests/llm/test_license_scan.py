import random
import textwrap
from importlib import resources

import pytest

from heedwise.llm import license_scan, queries
from heedwise.llm.license_scan import LicenseScanner, scan
from heedwise.llm.license_templates import (
    Template,
    build_standard_templates,
    load_full_licenses,
)
from tests.llm.support import (
    make_keyed_documents_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples

LICENSE_TEXTS = dict(reversed(build_standard_templates()))


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def surround_with_filler(*passages):
    return "\n\n".join(
        [generate_text(90, "before"), *passages, generate_text(90, "after")]
    )


def find_licenses(scanner, text):
    return [finding.license for finding in scanner.find(text)]


def test_each_template_matches_only_its_own_license(scanner):
    for template in scanner.templates:
        findings = scanner.find(surround_with_filler(template.text))
        assert [(finding.license, finding.differences) for finding in findings] == [
            (template.license, [])
        ], template


@pytest.mark.parametrize("seed", range(5))
def test_detects_notices_surrounded_by_legal_keywords(scanner, seed):
    rng = random.Random(seed)
    vocabulary = [
        *generate_text(200, seed).split(),
        *"permission and this that with copyright software".split() * 5,
    ]
    for template in build_standard_templates():
        before, after = (
            " ".join(rng.choices(vocabulary, k=rng.randrange(200))) for _ in range(2)
        )
        assert find_licenses(scanner, f"{before} {template.text} {after}") == [
            template.license
        ], template


def test_span_covers_license_wrapped_in_comment(scanner):
    comment = textwrap.fill(LICENSE_TEXTS["MIT"].upper(), 50, subsequent_indent=" * ")
    text = surround_with_filler(f"🙂 {comment}")
    (finding,) = scanner.find(text)
    assert (text[finding.start : finding.end], finding.similarity) == (
        comment.rstrip("."),
        1,
    )
    assert finding.saved_bytes > 300


def test_reports_word_level_differences(scanner):
    # A made-up variant, not a real license.
    modified_text = (
        LICENSE_TEXTS["MIT"]
        .replace("without restriction", "for peaceful ends")
        .replace("sublicense, ", "")
    )
    (finding,) = scanner.find(surround_with_filler(modified_text))
    assert finding.license == "MIT" and 0.9 < finding.similarity < 1
    assert finding.differences == [
        ("without restriction", "for peaceful ends"),
        ("sublicense", ""),
    ]


def test_identifies_full_license_texts_and_reports_modified_clauses(scanner):
    for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.0", "LGPL-3.0"):
        text = (
            resources.files("heedwise.llm").joinpath(f"licenses/{name}.txt").read_text()
        )
        assert set(find_licenses(scanner, text)) == {name}
    # A made-up variant, not a real license.
    modified_text = dict(load_full_licenses())["Apache-2.0"].replace(
        "irrevocable", "revocable", 1
    )
    (finding,) = scanner.find(surround_with_filler(modified_text))
    assert (finding.license, finding.differences) == (
        "Apache-2.0",
        [("irrevocable", "revocable")],
    )


def test_parses_complete_spdx_expressions(scanner):
    tags = [
        "MIT-0",
        "MIT OR Apache-2.0",
        "Zlib",
        "(GPL-2.0+ WITH Linux-syscall-note) AND BSD-3-Clause",
        "GPL-3.0-only",
    ]
    assert (
        find_licenses(
            scanner, "".join(f"/* SPDX-License-Identifier: {tag}. */\n" for tag in tags)
        )
        == tags
    )


def test_ranked_search_matches_exhaustive_search(scanner, monkeypatch):
    rng = random.Random(9)
    passages = [
        [word for word in template.text.split() if rng.random() > 0.02]
        for template in build_standard_templates()
    ]
    texts = [
        surround_with_filler(*map(" ".join, rng.sample(passages, 3))) for _ in range(40)
    ]
    ranked_findings = [
        [finding[:3] for finding in scanner.find(text)] for text in texts
    ]
    monkeypatch.setattr(
        license_scan._TemplateGroup, "reductions", lambda group, _: group._sizes
    )
    assert [
        [finding[:3] for finding in scanner.find(text)] for text in texts
    ] == ranked_findings


def test_finds_consecutive_licenses_in_order(scanner):
    names = [
        "BSD-3-Clause",
        "MIT",
        "BSD-2-Clause",
        "Apache-2.0",
        "GPL-3.0",
        "ISC",
        "LGPL-2.1",
        "MIT",
    ] * 2
    assert (
        find_licenses(
            scanner, surround_with_filler(*(LICENSE_TEXTS[name] for name in names))
        )
        == names
    )


def test_finds_all_spdx_tags_in_long_listing(scanner):
    names = random.Random(8).choices(
        ["MIT", "Apache-2.0", "GPL-3.0", "LGPL-3.0", "CC-BY-4.0", "CC-BY-SA-4.0"],
        k=1000,
    )
    listing = "".join(
        f"{generate_text(3, line)} SPDX-License-Identifier: {name}\n"
        for line, name in enumerate(names)
    )
    assert find_licenses(scanner, listing) == names


@pytest.mark.parametrize(
    "text",
    [
        "She lost her driving license and needs permission to park in the reserved bay.",
        "This software comes without warranty of any kind.",
        "Licensed under the Apache License, Version 1.1.",
        LICENSE_TEXTS["MIT"][:300],
        "license " * 3000,
    ],
    ids=["everyday words", "stock phrase", "unknown version", "fragment", "only cues"],
)
def test_legal_keywords_alone_do_not_match(scanner, text):
    assert find_licenses(scanner, surround_with_filler(text)) == []


def test_custom_templates_break_ties_by_order():
    # Made-up license terms.
    terms = "Readers may borrow this leaflet on rainy days provided that they return it dry."
    scanner = LicenseScanner(
        [Template("first", terms), Template("second", terms)], cues=["borrow"]
    )
    assert find_licenses(scanner, surround_with_filler(terms)) == ["first"]


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    rows = [
        (None, notice),
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (4, f"{generate_text(200_000, 'long')} {notice}"),
    ]
    scanned_df = scan(
        with_extra_columns(make_keyed_documents_df(spark, rows), "licenses", "note")
    )
    assert collect_sorted_tuples(scanned_df, "doc_id", "licenses.license", "note") == [
        (doc_id, ("MIT",) if text else (), "note") for doc_id, text in rows
    ]


def test_finds_licenses_in_sample_documents(spark, data_dir):
    phrases = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    expected = sorted(
        (
            doc["doc_id"],
            ",".join(
                name
                for name, phrase in phrases.items()
                if phrase in " ".join(doc["text"].split())
            ),
        )
        for doc in read_sample_rows(data_dir, "documents")
    )
    assert any(names for _, names in expected)
    assert (
        collect_sorted_tuples(
            queries.document_licenses(spark, str(data_dir)), "doc_id", "licenses"
        )
        == expected
    )
