"""Tests for license scanning. All files and copyright lines are synthetic."""

import math
import re
import textwrap
from collections import Counter

import pytest

from cohortline.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from cohortline.llm.licenses import scan_licenses
from cohortline.operators.rows import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

MIT = "Released under the MIT License."
GPL = "SPDX-License-Identifier: GPL-2.0"


def make_files_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, path string, text string")
    )


def collect_license_findings(spark, files: dict[str, str | None]) -> dict[str, tuple]:
    findings_df = scan_licenses(
        make_files_df(spark, [(n, *file) for n, file in enumerate(files.items())])
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(findings_df)
    )
    return {
        row.path: (row.license, row.origin, row.license_path)
        for row in findings_df.collect()
    }


def test_identifies_licenses_in_headers_and_license_files(spark):
    templates = sorted(
        standard_templates(spark).collect(), key=lambda row: len(row.text)
    )
    longest_templates = {name: " ".join(text.split()) for name, text in templates}
    files, expected = {}, {}
    for name in (
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "GPL-2.0",
        "LGPL-3.0",
    ):
        notice = f"Copyright 2021 Example Co.\nAll rights reserved.\n{textwrap.fill(longest_templates[name])}"
        files[f"{name}/LICENSE.txt"] = notice
        files[f"src/{name}.py"] = (
            f"{textwrap.indent(notice, '# ')}\n{generate_text(1, 900)}"
        )
        expected |= {f"{name}/LICENSE.txt": name, f"src/{name}.py": name}
    extra_cases = {
        "last.md": (
            f"{generate_text(2, 60_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
        ),
        "closed.c": (
            "int x;\n/* Copyright (c) 2020. All rights reserved. */",
            ALL_RIGHTS_RESERVED,
        ),
        "story.txt": ("The baker renewed a fishing license under a bridge.", None),
    }
    findings = collect_license_findings(
        spark, files | {path: text for path, (text, _) in extra_cases.items()}
    )
    expected |= {path: name for path, (_, name) in extra_cases.items()}
    assert {path: finding[0] for path, finding in findings.items()} == expected


def test_detects_multi_paragraph_and_inline_headers(spark):
    templates = sorted(
        standard_templates(spark).collect(), key=lambda row: len(row.text)
    )
    longest_templates = {name: " ".join(text.split()) for name, text in templates}
    copyright_line = "Copyright (c) 2021 Example Corp."
    headers = [
        (f"{copyright_line} {MIT} Ask Quentin Zebra before shipping.", "MIT"),
        (
            f"# {copyright_line} Released under\n# the MIT License. Patches go to our mailing list.",
            "MIT",
        ),
        ("The baker renewed a fishing license.\n\nIt hangs under a bridge.", None),
    ]
    for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0"):
        paragraphs = re.sub(r"(?<=[a-z][.:]) ", "\n\n", longest_templates[name])
        double_spaced = "\r\n\r\n".join(textwrap.wrap(longest_templates[name], 60))
        headers += [(f"{copyright_line}\n\n{paragraphs}", name), (double_spaced, name)]
    files = {
        f"src/{n}.txt": f"{generate_text(n, 300)}\n\n{header}\n\n{generate_text(n + 100, 300)}"
        for n, (header, _) in enumerate(headers)
    }
    findings = collect_license_findings(spark, files)
    assert [findings[path][0] for path in files] == [name for _, name in headers]


def test_files_inherit_from_nearest_ancestor_license_file(spark):
    files = {
        "a/LICENSE": MIT,
        "a/deep/er/file": None,
        "a/own": GPL,
        "a/vendor/COPYING": GPL,
        "a//vendor/./x/file": "",
        "a/secret/LICENSE.md": "Ask us first.",
        "a/secret/file": "text",
        "ab/file": "text",
        "b/license.py": MIT,
        "b/file": "text",
        "c/LICENSE-2": MIT,
        "c/LICENSE-1": MIT,
        "c/LICENSE": None,
        "c/file": "text",
    }
    findings = collect_license_findings(spark, files)
    assert findings["a/deep/er/file"] == ("MIT", "inherited", "a/LICENSE")
    assert findings["a/own"] == ("GPL-2.0", "own", "a/own")
    assert findings["a//vendor/./x/file"] == (
        "GPL-2.0",
        "inherited",
        "a/vendor/COPYING",
    )
    assert findings["a/secret/file"] == (
        "NOASSERTION",
        "inherited",
        "a/secret/LICENSE.md",
    )
    assert findings["ab/file"] == findings["b/file"] == (None, None, None)
    assert findings["c/file"] == ("MIT", "inherited", "c/LICENSE-1")


def test_cosine_similarity_matches_reference_tf_idf(spark):
    texts = ["free free license for all", "license for cats", "cats for all", "for"]
    doc_freqs = Counter(term for text in texts for term in set(text.split()))

    def vectorize(text: str) -> Counter:
        idf = {term: 1 + math.log(5 / (1 + doc_freqs[term])) for term in text.split()}
        weights = {
            t: (1 + math.log(n)) * idf[t] for t, n in Counter(text.split()).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    template = "a free license for all"
    templates_df = create_small_df(
        spark, [("Free", template), (None, "x")], "license string, text string"
    )
    files_df = make_files_df(spark, [(n, str(n), text) for n, text in enumerate(texts)])
    findings = (
        scan_licenses(files_df, templates_df, min_cosine=0.1)
        .orderBy("doc_id")
        .collect()
    )
    cosines = [
        sum(w * vectorize(template)[t] for t, w in vectorize(text).items())
        for text in texts[:2]
    ]
    assert [row.cosine for row in findings] == pytest.approx([*cosines, None, None])


def test_preserves_all_edge_case_rows(spark):
    rows = [
        (n, None if n == 4 else "dir/same", text) for n, text in make_edge_case_rows()
    ]
    findings_df = scan_licenses(
        make_files_df(spark, [*rows, (None, "/LICENSE", MIT), (7, None, GPL)])
    )
    expected = [(n, path, path and "MIT") for n, path, _ in rows]
    assert_same_rows(
        findings_df.select("doc_id", "path", "license"),
        [*expected, (None, "/LICENSE", "MIT"), (7, None, "GPL-2.0")],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []
