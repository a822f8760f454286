"""Supported licence families, their notice templates, and training examples generated from those templates."""

import random
from collections.abc import Iterator, Sequence
from typing import NamedTuple

UNKNOWN = "unknown"

# Names that notices use to refer to each family.
LICENSE_NAMES = {
    "mit": ("the MIT License", "the Expat License"),
    "apache": ("the Apache License", "Apache 2.0", "the Apache Software License"),
    "bsd": (
        "the BSD License",
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "isc": ("the ISC License",),
    "mpl": ("the Mozilla Public License", "the MPL"),
    "gpl": (
        "the GNU General Public License",
        "the GNU GPL",
        "the GPL",
        "GPLv2",
        "GPLv3",
    ),
    "lgpl": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "the LGPL",
    ),
    "agpl": ("the GNU Affero General Public License", "the GNU AGPL", "the AGPL"),
    "cc-by": (
        "CC BY",
        "a Creative Commons Attribution License",
        "Creative Commons Attribution 4.0 International",
    ),
    "cc-by-sa": ("CC BY-SA", "a Creative Commons Attribution-ShareAlike License"),
    "cc-by-nd": ("CC BY-ND", "a Creative Commons Attribution-NoDerivatives License"),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial License",
    ),
    "public-domain": ("CC0", "the Unlicense"),
    "proprietary": (),
}

# Each family's SPDX identifiers.
SPDX_IDENTIFIERS = {
    "mit": ("MIT",),
    "apache": ("Apache-2.0",),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause"),
    "isc": ("ISC",),
    "mpl": ("MPL-2.0",),
    "gpl": ("GPL-2.0", "GPL-3.0"),
    "lgpl": ("LGPL-2.1", "LGPL-3.0"),
    "agpl": ("AGPL-3.0",),
    "cc-by": ("CC-BY-4.0",),
    "cc-by-sa": ("CC-BY-SA-4.0",),
    "cc-by-nd": ("CC-BY-ND-4.0",),
    "cc-by-nc": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# URL paths of the licence deeds on creativecommons.org.
CC_DEED_PATHS = {
    "cc-by": ("licenses/by",),
    "cc-by-sa": ("licenses/by-sa",),
    "cc-by-nd": ("licenses/by-nd",),
    "cc-by-nc": ("licenses/by-nc", "licenses/by-nc-sa", "licenses/by-nc-nd"),
    "public-domain": ("publicdomain/zero",),
}

# Families whose standard licence text includes "All rights reserved".
RIGHTS_RESERVED_FAMILIES = ("bsd", "mpl")

# Clauses from licence texts and standard headers that identify a licence without naming it.
CLAUSES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "apache": (
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    "public-domain": (
        "released into the public domain",
        "dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced",
        "Tous droits réservés",
    ),
}

GRANT_VERBS = ("licensed", "released", "distributed", "available", "published")

# Tokens that negate a grant shortly after them. Tokenization splits on punctuation, so "isn't" appears as "isn".
NEGATIONS = (
    "not",
    "never",
    "neither",
    "nor",
    "longer",
    "isn",
    "wasn",
    "aren",
    "weren",
    "cannot",
)

_SUBJECTS = (
    "",
    "",
    "This work is",
    "This project is",
    "The source code was",
    "Text is",
    "This file is",
)
_SUBJECTS += ("you can redistribute it and/or modify it", "This Source Code Form is")
_NEGATION_PHRASES = (
    "not",
    "not",
    "never",
    "no longer",
    "neither",
    "isn't",
    "cannot be",
)
_ENDINGS = (
    "",
    "",
    "",
    "4.0",
    "3.0",
    "version 2",
    "version 3",
    "or any later version",
    "See the LICENSE file",
)
_OTHER_NAMES = (
    "the Eclipse Public License",
    "the Artistic License 2.0",
    "a commercial license",
    "a pen name",
    "",
)
_OTHER_NAMES += ("the GNU Free Documentation License", "this License")
_MENTION_PREFIXES = (
    "We discuss",
    "An essay on the history of",
    "Many people have never heard of",
    "Questions about",
)
_MENTION_PREFIXES += ("It is compatible with", "Unlike", "Use with", "This term means")
_UNRELATED_SENTENCES = (
    "You need a driving license to rent a car",
    "The prisoner was released under supervision",
    "She studied at MIT and later taught there",
    "The Apache lived in the southwest",
    "The park is open to the general public",
    "All seats are reserved",
    "All people have equal rights",
    "Version 2.0 of the software is available",
)


class NoticeTemplate(NamedTuple):
    """A grant phrase followed by a licence ``name``. A name alone is a title and must make up most of its paragraph."""

    grant: str
    name: str = ""

    def __str__(self) -> str:
        return f"{self.grant} {self.name}"


def build_notice_templates() -> dict[str, list[NoticeTemplate]]:
    """Return the templates for each family. A notice must match at least one of them."""
    templates = {}
    for family, names in LICENSE_NAMES.items():
        bare_names = [name.removeprefix("the ").removeprefix("a ") for name in names]
        grants = [
            *(f"{verb} under" for verb in GRANT_VERBS),
            "under the terms of",
            "subject to the terms of",
            "subject to",
        ]
        tags = dict.fromkeys(
            [
                *SPDX_IDENTIFIERS.get(family, ()),
                *(name.removesuffix(" License") for name in bare_names),
            ]
        )
        templates[family] = [
            *(
                NoticeTemplate(f"{grant} {full.removesuffix(bare)}", bare)
                for grant in grants
                for full, bare in zip(names, bare_names)
            ),
            *(NoticeTemplate("", name) for name in bare_names),
            *(NoticeTemplate("", f"License: {tag}") for tag in tags),
            *(
                NoticeTemplate("SPDX-License-Identifier:", identifier)
                for identifier in SPDX_IDENTIFIERS.get(family, ())
            ),
            *(
                NoticeTemplate("creativecommons.org", path)
                for path in CC_DEED_PATHS.get(family, ())
            ),
            *map(NoticeTemplate, CLAUSES.get(family, ())),
        ]
    return templates


def generate_seed_paragraphs(
    background: Sequence[str], per_family: int = 200, seed: int = 42
) -> Iterator[tuple[str, str]]:
    """Yield ``(paragraph, family)`` examples: notice variants, some within ``background`` text, and hard negatives."""
    rng = random.Random(seed)
    names = [name for family_names in LICENSE_NAMES.values() for name in family_names]

    def add_context(sentence: str) -> str:
        context = [
            rng.choice(background) if background and rng.random() < 0.3 else ""
            for _ in range(2)
        ]
        return f"{context[0]} {sentence} {context[1]}"

    for family, templates in build_notice_templates().items():
        titles = [t for t in templates if not t.grant]
        clauses = [t for t in templates if not t.name]
        links = [t for t in templates if "/" in t.name]
        for _ in range(per_family):
            candidates = rng.choice([templates, templates, titles, clauses, links])
            if not (template := rng.choice(candidates or templates)).grant:
                yield f"{template} {rng.choice(_ENDINGS)}", family
                continue
            copyright_line = rng.choice(
                (
                    "",
                    "",
                    "",
                    "Copyright (c) 2020 the authors.",
                    "Copyright 2019. All rights reserved.",
                )
            )
            yield add_context(
                f"{copyright_line} {rng.choice(_SUBJECTS)} {template} {rng.choice(_ENDINGS)}"
            ), family
    for _ in range(per_family):
        subject = rng.choice(_SUBJECTS)
        verb = rng.choice(GRANT_VERBS)
        yield add_context(
            f"{subject} {verb} under {rng.choice(_OTHER_NAMES)} {rng.choice(_ENDINGS)}"
        ), UNKNOWN
        yield add_context(
            f"{subject} {rng.choice(_NEGATION_PHRASES)} {verb} under {rng.choice(names)}"
        ), UNKNOWN
        yield add_context(
            f"{rng.choice(_MENTION_PREFIXES)} {rng.choice(names)}"
        ), UNKNOWN
        yield add_context(rng.choice(_UNRELATED_SENTENCES)), UNKNOWN
