"""License notice templates and synthetic training data generated from them."""

import random
from collections.abc import Iterator, Mapping, Sequence

UNKNOWN = "unknown"

# Commonly cited license names for each family.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "the Expat License"),
    "Apache": ("the Apache License, Version 2.0", "Apache-2.0"),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU GPL",
    ),
    "LGPL": ("the GNU Lesser General Public License, version 2.1", "the GNU LGPL"),
    "AGPL": ("the GNU Affero General Public License, version 3", "the GNU AGPL"),
    "MPL": ("the Mozilla Public License, v. 2.0", "MPL-2.0"),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}

# Common license grant phrases, formatted with a license name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "Text is available under {}.",
)

# One representative SPDX identifier per family.
SPDX_IDENTIFIERS = {
    "MIT": "MIT",
    "Apache": "Apache-2.0",
    "BSD": "BSD-3-Clause",
    "GPL": "GPL-3.0-or-later",
    "LGPL": "LGPL-2.1-or-later",
    "AGPL": "AGPL-3.0-or-later",
    "MPL": "MPL-2.0",
    "public-domain": "CC0-1.0",
}

# Boilerplate notices that do not mention a license by name.
NOTICE_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

TEMPLATES = {
    family: (
        *(
            grant.format(name)
            for name in LICENSE_NAMES.get(family, ())
            for grant in GRANT_TEMPLATES
        ),
        *(
            [f"SPDX-License-Identifier: {SPDX_IDENTIFIERS[family]}"]
            if family in SPDX_IDENTIFIERS
            else []
        ),
        *NOTICE_TEXTS.get(family, ()),
    )
    for family in LICENSE_NAMES | NOTICE_TEXTS
}

# Corpus paragraphs that match this pattern may be notices, so they are excluded from the negative examples.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights|permi(ssion|tted)|prohibited|public domain|creative commons|\b(cc0?|[al]?gpl)\b"


def generate_training_paragraphs(
    templates: Mapping[str, Sequence[str]],
    negatives: Sequence[str],
    examples_per_family: int,
    seed: int = 0,
) -> Iterator[tuple[str, str]]:
    """Yield ``(paragraph, family)`` pairs for augmented notices and negative examples.

    Notices are augmented by randomly dropping a word or adding surrounding text. Random sequences of notice words
    are also labeled ``unknown``, so that the model learns phrases rather than individual words.
    """
    rng = random.Random(seed)
    negatives = [*negatives, ""]
    for family, notices in templates.items():
        for i in range(examples_per_family):
            words = notices[i % len(notices)].split()
            if len(words) > 5 and rng.random() < 0.3:
                words.pop(rng.randrange(3))
            attribution = f"Copyright (c) {rng.randint(1990, 2030)} the authors."
            prefix = rng.choice(
                [
                    "",
                    "",
                    attribution,
                    f"{attribution} All rights reserved.",
                    rng.choice(negatives),
                ]
            )
            suffix = rng.choice(["", "", rng.choice(negatives)])
            yield " ".join([prefix, *words, suffix]), family
    vocabulary = sorted(
        {
            word
            for notices in templates.values()
            for notice in notices
            for word in notice.split()
        }
    )
    for _ in range(4 * examples_per_family):
        yield " ".join(rng.choices(vocabulary, k=rng.randint(1, 6))), UNKNOWN
    for paragraph in negatives:
        yield paragraph, UNKNOWN
