"""Common licence names and notices, and synthetic labelled paragraphs generated from them."""

import random

UNKNOWN = "unknown"

# Common names for each licence family.
LICENSE_NAMES = {
    "agpl": [
        "GNU Affero General Public License",
        "GNU AGPL",
        "AGPL license",
        "AGPLv3 license",
    ],
    "apache": ["Apache License", "Apache Software License", "Apache 2.0"],
    "bsd": ["BSD License", "BSD 3-Clause", "BSD 2-Clause", "BSD-style license"],
    "cc-by": ["CC BY", "Creative Commons Attribution"],
    "cc-by-nc": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL license", "GPLv3 license"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "LGPL license"],
    "mit": ["MIT License", "MIT Licence", "Expat License"],
    "mpl": ["Mozilla Public License", "MPL 2.0", "MPL license"],
    "public-domain": ["CC0 1.0", "Creative Commons Zero", "The Unlicense"],
}

# Standard sentences from the licences' own texts and notices, and their SPDX tags.
NOTICE_TEMPLATES = {
    "agpl": [
        "SPDX-License-Identifier: AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "apache": [
        "SPDX-License-Identifier: Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ],
    "bsd": [
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
    ],
    "gpl": [
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ],
    "lgpl": [
        "SPDX-License-Identifier: LGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "mit": [
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ],
    "mpl": [
        "SPDX-License-Identifier: MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "Dedicated to the public domain.",
    ],
}

# Synthetic sentences that grant a licence, only mention one, or do neither.
_GRANTS = [
    "{}.",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}.",
    "Text is available under {}; additional terms may apply.",
    "Distributed under the terms of the {}. See the LICENSE file for details.",
    "This program is free software: you can redistribute it under the terms of the {}.",
    "Use of this source code is governed by the {}.",
]
_MENTIONS = [
    "What is the difference between the {} and other terms?",
    "The talk compared the history of the {} with its critics.",
    "This is not covered by the {}.",
]
_PROSE = [
    "She renewed her driving license at the office in the city.",
    "The general public was invited to the opening of the new library.",
    "All seats are reserved, and the rights of passengers are listed on the ticket.",
    "He studied at MIT before he ran an Apache server for a software company.",
    "The new version 2.0 was released under pressure from the market.",
    "Creative people met on the commons to talk about this work.",
    "Permission to land was granted by the tower, as it is for any flight with a plan.",
    "It is a matter of time, and that was to be expected from those who are in it.",
    "The program runs from 3 to 4 in the afternoon or on request.",
]
_OTHER_NAMES = [
    "Harbour License",
    "Example Public License",
    "Fishing Act",
    "following conditions",
]
_VERSIONS = [
    "",
    "",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International",
    ", Version 2.0",
    ", version 3",
]
_COPYRIGHT_PREFIXES = [
    "",
    "",
    "",
    "Copyright (c) 2020 Example Ltd. ",
    "Copyright 2011. All rights reserved. ",
]


def templates() -> list[tuple[str, str]]:
    """Return a ``(text, family)`` pair for every licence name and standard notice."""
    tables = (LICENSE_NAMES, NOTICE_TEMPLATES)
    return [
        (text, family) for table in tables for family in table for text in table[family]
    ]


def labelled_paragraphs(
    examples_per_family: int, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate notices with varied wording and context, plus negatives labelled ``unknown``."""
    rng = random.Random(seed)

    def make_sentence(patterns: list[str], names: list[str]) -> str:
        return rng.choice(patterns).format(rng.choice(names) + rng.choice(_VERSIONS))

    def add_filler(text: str) -> str:
        sentences = [text, *rng.sample(_PROSE, rng.choice([0, 0, 0, 1, 3]))]
        rng.shuffle(sentences)
        return " ".join(sentences)

    examples = []
    for family in sorted({*LICENSE_NAMES, *NOTICE_TEMPLATES}):
        for _ in range(examples_per_family):
            if family not in LICENSE_NAMES or (
                family in NOTICE_TEMPLATES and rng.random() < 0.3
            ):
                notice = rng.choice(NOTICE_TEMPLATES[family])
            else:
                notice = make_sentence(_GRANTS, LICENSE_NAMES[family])
            examples.append(
                (add_filler(rng.choice(_COPYRIGHT_PREFIXES) + notice), family)
            )
    known_names = [name for names in LICENSE_NAMES.values() for name in names]
    for _ in range(examples_per_family):
        hard_negatives = make_sentence(_GRANTS, _OTHER_NAMES), make_sentence(
            _MENTIONS, known_names
        )
        examples += [
            (add_filler(text), UNKNOWN)
            for text in (rng.choice(_PROSE), *hard_negatives)
        ]
    return examples
