"""Tests for license template matching and license inheritance in a directory tree."""

from itertools import combinations

import pytest

from scorebook.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from scorebook.llm.licenses import TemplateMatcher, scan_licenses
from scorebook.operators import groups
from tests.compare import rows

FILES_SCHEMA = "path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


@pytest.fixture(scope="module")
def matcher():
    return TemplateMatcher(TEMPLATES, 0.6)


def test_matches_every_template_in_comment_with_copyright_line(matcher):
    for name, template in TEMPLATES:
        lines = [
            "Copyright 2021 Example Ltd. All rights reserved.",
            "",
            *template.splitlines(),
        ]
        header = "\n".join(f" * {line}" for line in lines)
        assert matcher.match(f"/*\n{header}\n */\nint main() {{}}")[0] == name


def test_matches_notice_split_across_paragraphs(matcher):
    paragraphs = dict(TEMPLATES)["BSD-3-Clause"].splitlines()
    assert matcher.match("\n\n".join(paragraphs))[0] == "BSD-3-Clause"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("// SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        ("Some prose. Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Distributed under the GNU General Public Licence v2", "GPL-2.0"),
        ("Licensed under the GPLv3.", "GPL-3.0"),
        ("Copyright 2020 Example. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("Released under the Teapot License.", None),
        ("You need permission and a driving license to drive in public.", None),
        ("", None),
        ("Released under the GPLv3.", "GPL-3.0"),
        ("# Distributed under the terms of Apache-2.0\nimport os", "Apache-2.0"),
        ("Teapot is available under MIT.", "MIT"),
        ("This module is LGPL-2.1.", "LGPL-2.1"),
        ("ISC", "ISC"),
        ("Creative Commons Attribution-ShareAlike 4.0 International", "CC-BY-SA-4.0"),
        ("She studied at MIT.", None),
        ("Komm mit.", None),
        ("KOMM! MIT! UNS!", None),
        ("bounds = [0, 1]", None),
    ],
)
def test_short_notices(matcher, text, expected):
    assert (matcher.match(text) or [None])[0] == expected


@pytest.mark.parametrize("broadcast_rows", [groups.BROADCAST_ROWS, -1])
def test_file_uses_own_license_or_inherits_from_nearest_ancestor(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(groups, "BROADCAST_ROWS", broadcast_rows)
    tree = [
        ("a/LICENSE", MIT, "MIT", "a/LICENSE"),
        *[("a/b/c/deep.py", "code", "MIT", "a/LICENSE")] * 2,
        ("./a//null.py", None, "MIT", "a/LICENSE"),
        ("a/late.py", "code\n" * 200_000 + APACHE, "Apache-2.0", "a/late.py"),
        ("a/b/license.py", "", "MIT", "a/LICENSE"),
        ("a/lib/LICENSE-APACHE", APACHE, "Apache-2.0", "a/lib/LICENSE-APACHE"),
        ("a/lib/LICENSE.md", APACHE, "Apache-2.0", "a/lib/LICENSE.md"),
        ("a/lib/x/y.py", "", "Apache-2.0", "a/lib/LICENSE-APACHE"),
        ("a/library/z.py", "", "MIT", "a/LICENSE"),
        ("a/own/COPYING", "Ask us first.", "NOASSERTION", "a/own/COPYING"),
        ("a/own/w.py", "", "NOASSERTION", "a/own/COPYING"),
        ("top.py", "", None, None),
        (None, "", None, None),
    ]
    files_df = spark.createDataFrame([file[:2] for file in tree], FILES_SCHEMA)
    result_df = scan_licenses(
        files_df.selectExpr("*", "1 AS license", "2 AS directory", "3 AS own")
    )
    assert result_df.columns == [
        "path",
        "directory",
        "own",
        "license",
        "similarity",
        "license_path",
    ]
    *path_rows, null_path_row = ((path, *expected) for path, _, *expected in tree)
    assert rows(result_df, "path", "license", "license_path") == [
        *sorted(path_rows),
        null_path_row,
    ]


@pytest.mark.parametrize("min_similarity", [0.3, 0.6, 0.9])
def test_prefilter_only_skips_passages_below_min_similarity(min_similarity):
    # The last license is fictional.
    templates = [
        *TEMPLATES,
        ("Teapot-1.0", "Brew it, pour it and share it as you please."),
    ]
    matcher = TemplateMatcher(templates, min_similarity)
    assert matcher.match(templates[-1][1])[0] == "Teapot-1.0"
    for name, template in templates:
        words = [*name.split("-"), *template.split()]
        for start, end in combinations(range(len(words) + 1), 2):
            passage = " ".join(words[start:end])
            assert (
                matcher._can_match(passage)
                or matcher._closest(passage)[0] < min_similarity
            )


def test_name_only_notice_takes_precedence_and_is_inherited(spark):
    tree = [
        ("LICENSE", MIT, "MIT"),
        ("a.py", "# Released under the GPLv3.\ncode", "GPL-3.0"),
        ("lib/LICENSE", "Distributed under the terms of Apache-2.0", "Apache-2.0"),
        ("lib/b.py", "code", "Apache-2.0"),
        ("tools/COPYING", "ISC, as before", "ISC"),
    ]
    result_df = scan_licenses(
        spark.createDataFrame([file[:2] for file in tree], FILES_SCHEMA)
    )
    assert rows(result_df, "path", "license") == [
        (path, name) for path, _, name in tree
    ]


def test_root_license_applies_to_all_files_and_empty_input_returns_no_rows(spark):
    files_df = spark.createDataFrame(
        [("LICENSE", MIT), ("a.py", ""), ("/b/c.py", "")], FILES_SCHEMA
    )
    assert (
        rows(scan_licenses(files_df), "license", "license_path")
        == [("MIT", "LICENSE")] * 3
    )
    assert rows(scan_licenses(spark.createDataFrame([], FILES_SCHEMA))) == []
