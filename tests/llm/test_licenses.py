"""Tests for the license scanner on synthetic paragraphs outside its training set."""

import textwrap

import pytest

from flowguard.llm import license_examples
from flowguard.llm.licenses import LicenseScanner, distinct_license_families
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    documents,
    random_prose,
    make_rng,
)

UNSEEN_LICENSE_TEXTS = {
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "THE CODE IN THIS REPOSITORY IS OFFERED UNDER THE MIT LICENSE": "MIT",
    " * Permission is hereby granted, free of charge, to any person obtaining": "MIT",
    "# SPDX-License-Identifier: GPL-2.0-only": "GPL",
    "/* SPDX-License-Identifier: LGPL-3.0-or-later */": "LGPL",
    "SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "SPDX-License-Identifier: Frobnitz-7": "unknown",
    "This work is licensed under a Creative Commons Attribution 3.0 License.": "CC-BY",
    "Shared under a Creative Commons Attribution-NoDerivs 3.0 licence.": "CC-BY-ND",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": "CC-BY-NC",
    "Our tools come with a BSD-3-Clause license.": "BSD",
    "Free software under the GNU General Public License as published by the FSF.": "GPL",
    "The library uses the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is covered by the GNU Affero General Public License.": "AGPL",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "MPL",
    "Photo by A. Person, CC BY 4.0": "CC-BY",
    "Map data shared under CC BY-SA 3.0.": "CC-BY-SA",
    "All lessons are CC BY-NC 3.0 unless marked.": "CC-BY-NC",
    "The author has dedicated this dataset to the public domain.": "public-domain",
    "(c) 2012 Nobody GmbH - alle Rechte vorbehalten": "proprietary",
    "Copyright Someone, Inc. ALL RIGHTS RESERVED": "proprietary",
    "Licensed under the Frobnitz Community License 7.": "unknown",
    "This work is licensed under the Quux Public License.": "unknown",
    "Released under the Sleepy Walrus License.": "unknown",
    "She lost her license after the accident.": None,
    "He studied at MIT and later flew an Apache.": None,
    "Wir fahren mit dem Zug.": None,
    "The park is open to the general public under new rules.": None,
    "All tables are reserved tonight.": None,
    "Version 2.0 was released on Monday.": None,
}


@pytest.fixture(scope="module")
def scanner(spark):
    return LicenseScanner.default(spark)


def test_classifies_unseen_paragraphs_by_license_family(spark, scanner):
    assert not UNSEEN_LICENSE_TEXTS.keys() & {
        text for _, text in license_examples.generate_labelled_paragraphs()
    }
    actual = evaluate_on_texts(
        spark,
        list(UNSEEN_LICENSE_TEXTS),
        distinct_license_families(scanner.notices("text")),
    )
    assert dict(zip(UNSEEN_LICENSE_TEXTS, actual)) == {
        text: [f] if f else [] for text, f in UNSEEN_LICENSE_TEXTS.items()
    }


def test_license_family_is_independent_of_line_wrapping(spark, scanner):
    notices = {
        "LGPL": "This library is free software; you can redistribute it and/or modify it under the "
        "terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "CC-BY-NC": "The pictures on this page are licensed under a Creative Commons "
        "Attribution-NonCommercial 4.0 International License.",
    }
    expected = {
        line_end.join(prefix + line for line in textwrap.wrap(notice, width)): [family]
        for family, notice in notices.items()
        for width in range(56, 100, 3)
        for prefix, line_end in (("", "\n"), ("# ", "\n"), (" * ", "\r\n"))
    }
    actual = evaluate_on_texts(
        spark, list(expected), distinct_license_families(scanner.notices("text"))
    )
    assert dict(zip(expected, actual)) == expected


def test_spdx_tags_and_short_lines_are_separate_paragraphs(spark, scanner):
    spdx_tags = (
        "// SPDX-License-Identifier: GPL-2.0-or-later\n// SPDX-License-Identifier: MIT"
    )
    short_lines = "Licensed under the GNU GPL\nReleased under the MIT License"
    actual = evaluate_on_texts(
        spark,
        [spdx_tags, short_lines],
        distinct_license_families(scanner.notices("text")),
    )
    assert actual == [["GPL", "MIT"]] * 2


def test_reports_position_of_every_notice_in_long_text(spark, scanner):
    filler = random_prose(make_rng(), 30_000).split("\n")
    mit_notice = "Released under the MIT License."
    proprietary_notice = "All rights reserved."
    text = "\n".join(
        [
            mit_notice,
            *filler,
            "",
            f"{filler[0]} {proprietary_notice} {filler[1]}",
            mit_notice,
        ]
    )
    [notices] = evaluate_on_texts(spark, [text], scanner.notices("text"))
    actual = [(notice["paragraph_no"], notice["family"]) for notice in notices]
    assert actual == [
        (0, "MIT"),
        (len(filler) + 2, "proprietary"),
        (len(filler) + 3, "MIT"),
    ]
    assert notices[0]["paragraph"] == mit_notice and notices[0]["similarity"] == 1
    assert all(
        scanner.min_probability <= notice["probability"] <= 1 for notice in notices
    )


def test_prediction_without_matching_template_is_unknown(spark):
    def make_df(rows):
        return spark.createDataFrame(rows, "label string, text string")

    examples = [("Walrus", f"shared under the walrus terms {n}") for n in range(30)]
    examples += [("none", f"a shared meal {n}") for n in range(30)] + [
        (None, "x"),
        ("none", None),
    ]
    scanner = LicenseScanner.fit(
        make_df(examples), make_df([("Walrus", "sleepy old walrus terms")])
    )
    texts = ["Under the sleepy old walrus terms", "Under the walrus terms"]
    first_notices = [
        notices[0]
        for notices in evaluate_on_texts(spark, texts, scanner.notices("text"))
    ]
    assert [(notice["predicted"], notice["family"]) for notice in first_notices] == [
        ("Walrus",) * 2,
        ("Walrus", "unknown"),
    ]


def test_edge_case_texts_and_empty_input_have_no_notices(spark, scanner):
    assert evaluate_on_texts(spark, EDGE_CASE_TEXTS, scanner.notices("text")) == [
        []
    ] * len(EDGE_CASE_TEXTS)
    assert evaluate_on_texts(spark, [], scanner.notices("text")) == []


def test_model_is_sparse_and_plan_has_no_python_udf_shuffle_or_join(
    spark, scanner, capsys
):
    assert (scanner.weights == 0).mean() > 0.6
    documents(spark, ["text"]).coalesce(1).select(scanner.notices("text")).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Exchange", "Join"))
