"""Public license families, with their names, aliases and standard notice text."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

# Ordered from least to most restrictive for reuse.
LICENSE_CATEGORIES = [
    "public-domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "reserved",
]
# Spellings of each Creative Commons condition across license versions.
_CC_CONDITIONS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivative Works"),
    "SA": ("ShareAlike", "Share Alike"),
}
_SHORT_FORMS = (
    "under {}",
    "under the {}",
    "License: {}",
    "Identifier: {}",
    "{} licensed",
)
_PUBLIC_DOMAIN_PREFIXES = (
    *("This work is in", "This file is in", "is in", "are in", "It's in"),
    *(
        "Dedicated to",
        "Released to",
        "Released into",
        "Placed in",
        "Placed into",
        "Put into",
    ),
)
_RESTRICTED_PURPOSES = (
    "non-commercial",
    "non-commercial research",
    "research",
    "personal",
    "educational",
)


@dataclass(frozen=True)
class LicenseFamily:
    """A group of licenses with the same terms, regardless of version.

    ``short_names`` identify the license only within a grant. ``yields`` marks a fallback family:
    boilerplate that is overridden by any license in the same notice.
    """

    name: str
    terms: str
    titles: tuple[str, ...]
    notices: tuple[str, ...] = ()
    short_names: tuple[str, ...] = ()
    yields: bool = False

    @property
    def short_notices(self) -> tuple[str, ...]:
        return tuple(
            form.format(name) for name in self.short_names for form in _SHORT_FORMS
        )

    @property
    def templates(self) -> tuple[str, ...]:
        return *self.titles, *self.short_notices, *self.notices


def _build_gnu_family(
    name: str, full_names: tuple[str, ...], versions: tuple[str, ...]
) -> LicenseFamily:
    titles = [*full_names, f"GNU {name}", f"{name} license"]
    notices = []
    for title, version in itertools.product(full_names, versions):
        short_version = version.removesuffix(".0")
        titles += [
            f"{title}, version {short_version}",
            f"{name}v{short_version}",
            f"{name}-{version}",
        ]
        notices.append(
            "This program is free software: you can redistribute it and/or modify it under the"
            f" terms of the {title} as published by the Free Software Foundation; either version"
            f" {short_version} of the License, or (at your option) any later version."
        )
    notices += [f"{name}v{version.removesuffix('.0')}" for version in versions]
    return LicenseFamily(name, "copyleft", tuple(titles), tuple(notices), (name,))


def _build_cc_family(code: str, category: str) -> LicenseFamily:
    combinations = itertools.product(
        *(_CC_CONDITIONS[part] for part in code.split("-"))
    )
    spellings = ["-".join(conditions) for conditions in combinations]
    prefixes = (
        f"CC {code}",
        *(f"Creative Commons {spelling}" for spelling in spellings),
        f"creativecommons.org/licenses/{code.lower()}",
    )
    titles = [
        f"{prefix} {suffix}"
        for prefix in prefixes
        for suffix in ("2.0", "2.5", "3.0", "4.0", "license")
    ]
    titles += [
        f"{spelling} {suffix}"
        for spelling in spellings
        for suffix in ("3.0 Unported", "4.0 International")
    ]
    # Exclude bare "CC BY", which also occurs in ordinary text.
    bare_code = () if code == "BY" else (f"CC {code}",)
    return LicenseFamily(f"CC-{code}", category, (*titles, *bare_code))


LICENSE_FAMILIES = (
    LicenseFamily(
        "MIT",
        "permissive",
        ("MIT License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files.",
            "The above copyright notice and this permission notice shall be included in all copies"
            " or substantial portions of the Software.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files (the Software), to deal in the Software"
            " without restriction, including without limitation the rights to use, copy, modify,"
            " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
            " permit persons to whom the Software is furnished to do so, subject to the following"
            " conditions.",
        ),
        ("MIT", "Expat"),
    ),
    LicenseFamily(
        "Apache",
        "permissive",
        (
            "Apache License, Version 2.0",
            "Apache License",
            "Apache-2.0",
            "Apache 2 License",
            "Apache Software License",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0.",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
            " agreements.",
            "Licensed under the Apache License, Version 2.0 (the License); you may not use this"
            " file except in compliance with the License.",
        ),
        ("Apache 2",),
    ),
    LicenseFamily(
        "BSD",
        "permissive",
        (
            "BSD License",
            "BSD 2-Clause",
            "BSD 3-Clause",
            "3-clause BSD",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met.",
            "Redistribution and use in source and binary forms are permitted.",
            "Redistributions of source code must retain the above copyright notice, this list of"
            " conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of"
            " conditions and the following disclaimer in the documentation and/or other materials"
            " provided with the distribution.",
        ),
        ("BSD",),
    ),
    LicenseFamily(
        "ISC",
        "permissive",
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted, provided that the above copyright notice and this"
            " permission notice appear in all copies.",
        ),
        ("ISC",),
    ),
    LicenseFamily(
        "Boost",
        "permissive",
        ("Boost Software License", "BSL-1.0"),
        (
            "Permission is hereby granted, free of charge, to any person or organization obtaining"
            " a copy of the software and accompanying documentation covered by this license.",
        ),
    ),
    _build_gnu_family("GPL", ("GNU General Public License",), ("1.0", "2.0", "3.0")),
    _build_gnu_family(
        "LGPL",
        ("GNU Lesser General Public License", "GNU Library General Public License"),
        ("2.0", "2.1", "3.0"),
    ),
    _build_gnu_family("AGPL", ("GNU Affero General Public License",), ("3.0",)),
    LicenseFamily(
        "GFDL", "copyleft", ("GNU Free Documentation License", "GFDL-1.3", "GNU FDL")
    ),
    LicenseFamily(
        "MPL",
        "copyleft",
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
            " If a copy of the MPL was not distributed with this file, You can obtain one.",
        ),
        ("MPL",),
    ),
    LicenseFamily("EPL", "copyleft", ("Eclipse Public License", "EPL-1.0", "EPL-2.0")),
    _build_cc_family("BY", "permissive"),
    _build_cc_family("BY-SA", "copyleft"),
    _build_cc_family("BY-ND", "restricted"),
    _build_cc_family("BY-NC", "restricted"),
    _build_cc_family("BY-NC-SA", "restricted"),
    _build_cc_family("BY-NC-ND", "restricted"),
    LicenseFamily(
        "Public-Domain",
        "public-domain",
        ("CC0", "CC0 1.0 Universal", "Unlicense", "Creative Commons Zero"),
        (
            "This is free and unencumbered software released into the public domain.",
            *(f"{prefix} the public domain." for prefix in _PUBLIC_DOMAIN_PREFIXES),
            "creativecommons.org/publicdomain/zero",
        ),
    ),
    LicenseFamily(
        "Non-Commercial",
        "restricted",
        (),
        (
            *(
                f"For {purpose} {noun} only."
                for purpose in _RESTRICTED_PURPOSES
                for noun in ("use", "purposes")
            ),
            "Not for commercial use.",
            "Free for non-commercial use.",
            "It may not be used for commercial purposes.",
        ),
    ),
    LicenseFamily(
        "Proprietary", "reserved", (), ("All rights reserved.",), yields=True
    ),
    LicenseFamily(
        "Proprietary",
        "reserved",
        (),
        (
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
)

# Any one of these phrases confirms a license that matches no known family.
OPERATIVE_PHRASES = (
    *(
        f"{verb} under"
        for verb in "licensed released distributed published available".split()
    ),
    *(f"is {verb}" for verb in "granted permitted prohibited forbidden".split()),
    *(f"may {verb}" for verb in "copy distribute redistribute modify".split()),
    *(
        "under the terms",
        "governed by",
        "subject to",
        "License Identifier",
        "permission to",
    ),
    *(
        "hereby",
        "provided that",
        "are permitted",
        "not permitted",
        "may not be",
        "freely",
    ),
)
