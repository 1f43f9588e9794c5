"""Test license scanning against an exhaustive window search. Text around notices is synthetic."""

import random
import re
import textwrap

import pyarrow as pa
import pytest

from tallyhouse.llm import licenses
from tallyhouse.llm.license_templates import (
    GNU_NOTICE,
    Template,
    build_standard_templates,
)
from tallyhouse.llm.licenses import MatchingConfig, LicenseScanner
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    sliding_windows,
    with_conflicting_columns,
)


def best_containment(text, template):
    shingles, template_shingles = (
        sliding_windows(re.findall(r"\w+", t.lower()), 3) for t in (text, template)
    )
    window_size = int(licenses.MAX_SPAN_RATIO * len(template_shingles))
    intersections = (
        set(shingles[start : start + window_size]) & set(template_shingles)
        for start in range(len(shingles))
    )
    return max(map(len, intersections), default=0) / len(set(template_shingles))


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(build_standard_templates(), MatchingConfig())


def scan_license(scanner, text):
    result = scanner.scan(pa.array([text]))
    return *result["licenses"][0], result["terms"][0]


def full_license_text(name):
    return max(
        (
            template.text
            for template in build_standard_templates()
            if template.license == name
        ),
        key=len,
    )


FULL_TEXT_LICENSES = {
    "permissive": "0BSD Apache-2.0 BSD-2-Clause BSD-3-Clause ISC MIT Zlib",
    "copyleft": "Artistic-1.0-Perl GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 "
    "LGPL-3.0 MPL-1.1 MPL-2.0",
    "public-domain": "CC0-1.0",
}


@pytest.mark.parametrize(
    ("name", "terms"),
    [
        (name, terms)
        for terms, names in FULL_TEXT_LICENSES.items()
        for name in names.split()
    ],
)
def test_full_text_matches_single_license_even_when_edited_and_rewrapped(
    scanner, name, terms
):
    text = f"Copyright (c) Some Body. All rights reserved.\n\n{full_license_text(name)}"
    words = text.split()
    words[30::40] = ["changed"] * len(words[30::40])
    comment_block = textwrap.indent(
        textwrap.fill(" ".join(words), 50, break_long_words=False), " * "
    )
    assert (
        scan_license(scanner, text)
        == scan_license(scanner, comment_block)
        == (name, terms)
    )


def test_distinguishes_related_licenses_with_modified_holders_or_titles(scanner):
    regents_text = re.sub(
        r"(?i)copyright\s+holders?", "Regents", full_license_text("BSD-3-Clause")
    )
    assert scan_license(scanner, f"All rights reserved. {regents_text}") == (
        "BSD-3-Clause",
        "permissive",
    )
    reworded_text = f"All rights reserved. {full_license_text('BSD-2-Clause')[:300]} {random_text(100, 1)}"
    assert scan_license(scanner, reworded_text) == ("BSD-Style", "permissive")
    affero_text = re.sub(
        r"(?i)GNU\s+General", "GNU Affero General", full_license_text("GPL-3.0")
    )
    assert scan_license(scanner, affero_text) == ("AGPL-3.0", "copyleft")
    multi_license_text = f"{full_license_text('MIT')}\n{full_license_text('MPL-2.0')}"
    assert scan_license(scanner, multi_license_text) == ("MIT", "MPL-2.0", "copyleft")


@pytest.mark.parametrize(
    ("notice", "expected"),
    [
        ("Licensed under GPLv3", ("GPL-3.0", "copyleft")),
        ("All rights reserved. Licensed under the MIT License.", ("MIT", "permissive")),
        ("(c) Some Body. All rights reserved.", ("All-Rights-Reserved", "reserved")),
        ("SPDX-License-Identifier: LGPL-2.1-or-later", ("LGPL-2.1", "copyleft")),
        ("under the GNU General Public License, version 2.5", (None,)),
        (
            GNU_NOTICE.format(title="GNU General Public License", version=1),
            ("GPL-1.0", "copyleft"),
        ),
        (GNU_NOTICE.format(title="GNU General Public License", version=7), (None,)),
        (GNU_NOTICE.format(title="GNU Other Public License", version=2), (None,)),
    ],
)
def test_notice_requires_matching_name_and_version(scanner, notice, expected):
    assert scan_license(scanner, notice) == expected


def test_lsh_band_settings_bound_false_negative_rate():
    for window_class in LicenseScanner(
        build_standard_templates(), MatchingConfig()
    ).classes:
        assert (
            1 - window_class.least_jaccard**licenses.ROWS_PER_BAND
        ) ** window_class.bands <= 1.001e-6


def test_standard_templates_match_their_license_at_any_offset():
    templates = build_standard_templates()
    scanner = LicenseScanner(templates, MatchingConfig())
    for offset in range(9):
        prefix, suffix = random_text(offset, 1), random_text(offset % 3, 2)
        texts = [
            f"{prefix}\n{template.text.upper()}.\n{suffix}" for template in templates
        ]
        assert scanner.scan(pa.array(texts))["licenses"] == [
            [template.license] for template in templates
        ]


@pytest.mark.parametrize("length", [3, 8, 20, 75, 300])
def test_edited_templates_match_iff_containment_meets_threshold(length):
    rng = random.Random(length)
    template = random_text(length, length)
    texts = []
    for seed in range(80):
        words = template.split()
        for _ in range(rng.randrange(2 + length // 8)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["other"] * rng.randrange(
                1, 5
            )
        texts.append(
            f"{random_text(seed, -1)} {' * '.join(words)} {random_text(seed % 7, -2)}"
        )
    result = LicenseScanner(
        [Template("Made-up", "permissive", template)], MatchingConfig()
    ).scan(pa.array(texts))
    expected = [best_containment(text, template) for text in texts]
    assert [
        max((match[-1] for match in matches), default=0)
        for matches in result["matches"]
    ] == [containment if containment >= 0.8 else 0 for containment in expected]
    assert 0 < sum(map(bool, result["matches"])) < len(texts)


def test_scan_annotates_documents_with_licenses_and_strictest_terms(spark):
    multi_license_text = f"Released under the “MIT License”. {random_text(100_000, 1)} Licensed under CC BY-NC 4.0."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "All rights"),
        (21, "reserved. CC BY-XY 4.0"),
        (None, multi_license_text),
    ]
    docs = with_conflicting_columns(make_corpus(spark, [*rows, rows[-1]], partitions=1))
    scanned_rows = licenses.scan(docs.withColumnRenamed("row", "Terms")).collect()
    assert len(scanned_rows) == len(rows) + 1
    matched_rows = [
        row for row in scanned_rows if row.licenses or row.terms or row.matches
    ]
    assert [(row.licenses, row.terms, row.matches) for row in matched_rows] == [
        (
            ["CC-BY-NC-4.0", "MIT"],
            "restricted",
            [(1, 5, "MIT", 1.0), (100_007, 100_011, "CC-BY-NC-4.0", 1.0)],
        )
    ] * 2


def test_scan_handles_empty_inputs_and_rejects_short_templates(spark):
    assert licenses.scan(make_corpus(spark, [])).isEmpty()
    assert (
        licenses.scan(make_corpus(spark, ["All rights reserved"]), []).first().licenses
        == []
    )
    with pytest.raises(ValueError, match="at least 3 words"):
        licenses.scan(
            make_corpus(spark, []), [Template("Short", "reserved", "Keep out")]
        )
