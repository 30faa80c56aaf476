"""License templates and labelled training paragraphs for the default license scanner."""

from itertools import product

NO_LICENSE = "none"
UNKNOWN_LICENSE = "unknown"


def _creative_commons_names(code: str, title: str) -> tuple[str, ...]:
    """Return short and full names for a Creative Commons license, with and without a version."""
    legacy_title = title.replace("NoDerivatives", "NoDerivs")
    return (
        f"CC {code}",
        f"CC {code} 4.0",
        f"Creative Commons {title} License",
        f"Creative Commons {legacy_title} 3.0 Unported",
        f"Creative Commons {title} 4.0 International",
    )


# License names as they appear in notices, grouped by license family.
LICENSE_NAMES = {
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache-2.0",
        "Apache licence",
    ),
    "MIT": ("MIT License", "MIT licence", "Expat License"),
    "BSD": ("BSD License", "BSD-3-Clause", "BSD 2-Clause License", "New BSD licence"),
    "ISC": ("ISC License", "ISC licence"),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "GNU AGPL",
        "AGPL-3.0",
    ),
    "CC-BY": _creative_commons_names("BY", "Attribution"),
    "CC-BY-SA": _creative_commons_names("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _creative_commons_names("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": (
        *_creative_commons_names("BY-NC", "Attribution-NonCommercial"),
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
    ),
    "public-domain": ("CC0 1.0", "CC0 Public Domain Dedication", "Unlicense"),
}

# Characteristic phrases for each family, taken from license texts and standard notices.
LICENSE_PHRASES = {
    "Apache": (
        "you may not use this file except in compliance with the License",
        "www.apache.org/licenses/LICENSE-2.0",
        'distributed under the License is distributed on an "AS IS" BASIS',
        "See the License for the specific language governing permissions and limitations",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "this permission notice shall be included in all copies or substantial portions",
        "SPDX-License-Identifier: MIT",
        "Licensed under MIT",
        "License: MIT",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification",
        "Redistributions of source code must retain the above copyright notice",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
        "SPDX-License-Identifier: ISC",
    ),
    "MPL": ("If a copy of the MPL was not distributed with this file",),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is in the public domain",
        "dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
    ),
}

# Licenses outside the families above, used as training examples for the `unknown` label.
OTHER_LICENSE_NAMES = (
    "Academic Free License 3.0",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Business Source License 1.1",
    "Common Development and Distribution License",
    "Eclipse Public License 2.0",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "Microsoft Public License",
    "Open Database License",
    "Open Government Licence v3.0",
    "PostgreSQL License",
    "SIL Open Font License, Version 1.1",
    "zlib License",
    "license that accompanies it",
)

NAME_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Copyright (c) 2019 the authors. Published under the {}.",
    "You can redistribute it and/or modify it under the terms of the {}, or any later version.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)
PHRASE_TEMPLATES = (
    "{}",
    "{}.",
    "Copyright 2021 Example Ltd. {}.",
    "© 1998-2004 The Publishers. {}.",
    "{}, subject to the following conditions:",
    "{}, except where otherwise noted.",
    "Please note: {}.",
)

# Hard negatives: ordinary prose that shares vocabulary with license notices.
NON_LICENSE_MENTIONS = (
    "a driving license",
    "a licence to fish",
    "a licensed electrician",
    "the license plate",
    "an Apache helicopter",
    "the Apache web server, version 2",
    "researchers at MIT",
    "Kaffee mit Milch",
    "a herd of gnu",
    "the general public",
    "the House of Commons",
    "creative work",
    "human rights",
    "all reserved seats",
    "a 250 cc engine",
    "the new Mozilla browser",
    "an album released under a new name",
    "version 4.0 of the software",
    "the domain name",
    "planning permission",
    "a free copy of this file",
    "the source code",
    "chapters 1, 2 and 3",
    "distributed systems",
    "the terms of the international treaty",
    "todos los días",
    "alle Kinder",
    "tous les jours",
)
MENTION_TEMPLATES = (
    "{}",
    "We talked about {} for an hour.",
    "The report on {} was published last week and is available online.",
    "You may not know that {} can be hard to find, with or without any person to help.",
    "Under the old rules, {} was not included; see below for details.",
)


def templates() -> list[tuple[str, str]]:
    """Return a (family, text) pair for each name and phrase used to confirm a prediction."""
    mappings = (LICENSE_NAMES, LICENSE_PHRASES)
    return [
        (family, text)
        for texts in mappings
        for family in texts
        for text in texts[family]
    ]


def generate_labelled_paragraphs() -> list[tuple[str, str]]:
    """Render each name, phrase and mention with all its templates, as (label, text) pairs."""
    example_groups = (
        (LICENSE_NAMES | {UNKNOWN_LICENSE: OTHER_LICENSE_NAMES}, NAME_TEMPLATES),
        (LICENSE_PHRASES, PHRASE_TEMPLATES),
        ({NO_LICENSE: NON_LICENSE_MENTIONS}, MENTION_TEMPLATES),
    )
    return [
        (label, template.format(text))
        for texts_by_label, group_templates in example_groups
        for label, texts in texts_by_label.items()
        for text, template in product(texts, group_templates)
    ]
