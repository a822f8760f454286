"""Tests for license detection, using synthetic notices worded differently from the classifier's training data."""

import random
from pathlib import Path

import pytest

from riskloom.llm.learning import softmax
from riskloom.llm.license_notices import generate_seed_paragraphs
from riskloom.llm.licenses import (
    FAMILIES,
    alignment_costs,
    scan_licenses,
    train_license_classifier,
)
from tests.llm.support import collect_column, documents, generate_text

NOTICES = {
    "Our little library has been released under the MIT licence since 2019.": "mit",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "apache",
    "This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General"
    " Public License.": "gpl",
    "The bindings are distributed under the GNU Lesser General Public License v2.1.": "lgpl",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "Photographs: licensed under CC BY-SA 3.0": "cc-by-sa",
    "LICENSED UNDER CC BY-NC 4.0": "cc-by-nc",
    "Maps are published under CC BY 4.0.": "cc-by",
    "© 2021 Example Ltd. All rights reserved.": "proprietary",
    "This code is not licensed under the MIT License.": "unknown",
    "Released under the Beerware License.": "unknown",
    "Licensed under the Open Font License, Version 1.1.": "unknown",
    "He lost his license, and all his rights with it.": "unknown",
    "Is the GPL better than the MIT License?": "unknown",
    "The engine was never released under the MIT License.": "unknown",
    "License MIT the under released": "unknown",
    "License: MIT": "mit",
    "MIT License": "mit",
    "CC BY-SA 4.0": "cc-by-sa",
    "https://creativecommons.org/licenses/by-nc/4.0/": "cc-by-nc",
    "To view a copy, visit http://creativecommons.org/licenses/by/3.0/": "cc-by",
}

# Real license texts shipped with Debian, mapped to their expected families.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
LICENSE_BY_FILENAME = {
    "GPL-2": "gpl",
    "GPL-3": "gpl",
    "LGPL-2": "lgpl",
    "LGPL-2.1": "lgpl",
    "LGPL-3": "lgpl",
    "BSD": "bsd",
}
LICENSE_BY_FILENAME |= {
    "MPL-1.1": "mpl",
    "MPL-2.0": "mpl",
    "Apache-2.0": "apache",
    "GFDL-1.3": "unknown",
    "Artistic": "unknown",
}


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(11)
    return train_license_classifier(
        documents(spark, [f"the {generate_text(rng, 20)} of this" for _ in range(200)])
    )


def test_classifies_known_families_and_labels_other_text_unknown(spark, classifier):
    rng = random.Random(12)
    texts = [
        f"{generate_text(rng, 3000)}.\n{notice}\n\n{generate_text(rng, 30)}"
        for notice in NOTICES
    ]
    assert collect_column(
        scan_licenses(documents(spark, texts), classifier), "license"
    ) == list(NOTICES.values())


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason="the system has no licence texts"
)
def test_classifies_full_license_texts(spark, classifier):
    result_df = scan_licenses(
        documents(
            spark,
            [(SYSTEM_LICENSE_DIR / name).read_text() for name in LICENSE_BY_FILENAME],
        ),
        classifier,
    )
    assert collect_column(result_df, "license") == list(LICENSE_BY_FILENAME.values())
    assert not {"proprietary", "agpl", "cc-by-sa"} & {
        family
        for families in collect_column(result_df, "licenses")
        for family in families
    }


def test_alignment_costs_match_minimum_substring_edit_distances():
    def edit_distance(left, right):
        if not left or not right:
            return len(left) + len(right)
        substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
        return min(
            substitution_cost,
            edit_distance(left[1:], right) + 1,
            edit_distance(left, right[1:]) + 1,
        )

    rng = random.Random(3)
    for pattern, words in (
        (rng.choices(range(3), k=4), rng.choices(range(3), k=7)) for _ in range(10)
    ):
        expected = [
            min(edit_distance(pattern, words[start:end]) for start in range(end + 1))
            for end in range(8)
        ]
        assert alignment_costs(pattern, words).tolist() == expected


def test_reports_every_notice_with_byte_offsets(spark, classifier):
    inline_notice = f"{generate_text(random.Random(13), 400)}, released under the MIT License, and so on."
    text = f"Préface.\nAll rights reserved.\n{inline_notice}"
    [row] = scan_licenses(documents(spark, [text]), classifier).collect()
    assert row.licenses == ["mit", "proprietary"]
    notice_texts = [
        text.encode()[notice.byte_start : notice.byte_end].decode()
        for notice in row.notices
    ]
    assert notice_texts == ["All rights reserved.\n", inline_notice]


def test_large_notice_list_is_not_truncated(spark, classifier):
    [row] = scan_licenses(
        documents(spark, ["All rights reserved.\n\n" * 4096]), classifier
    ).collect()
    assert [notice.byte_start for notice in row.notices] == list(
        range(0, 22 * 4096, 22)
    )


def test_prediction_without_template_match_is_unconfirmed(spark, classifier):
    [row] = scan_licenses(
        documents(spark, ["Redistribution and use in source and binary"]), classifier
    ).collect()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("bsd", False)
    ]
    assert (row.license, row.licenses) == ("unknown", [])


def test_confidence_is_calibrated_on_held_out_examples(classifier):
    texts, families = zip(
        *generate_seed_paragraphs(
            [generate_text(random.Random(14), 25)], per_family=60, seed=1
        ),
        strict=True,
    )
    probabilities = softmax(classifier.scores(texts))
    accuracy = (
        probabilities.argmax(axis=1) == list(map(FAMILIES.index, families))
    ).mean()
    assert accuracy > 0.97 and probabilities.max(axis=1).mean() == pytest.approx(
        accuracy, abs=0.05
    )
