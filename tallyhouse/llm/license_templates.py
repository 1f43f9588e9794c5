"""Text templates for common licenses, named by SPDX identifier where one exists.

A license is recognized by its full text (stored in ``license_texts``), by its publisher's standard
file header notice, or by a short statement that names it.
"""

from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

# License categories, from least to most restrictive.
TERMS = ("public-domain", "permissive", "copyleft", "restricted", "reserved")
RESERVED = TERMS[-1]


class Template(NamedTuple):
    """One text variant of a license. ``terms`` is one of ``TERMS``.

    ``text`` may match approximately, but the passages in ``required`` must match exactly.
    """

    license: str
    terms: str
    text: str
    required: tuple[str, ...] = ()


# License families by category, followed by the Creative Commons license elements.
FAMILIES = {
    "public-domain": ("CC0", "Unlicense"),
    "permissive": ("0BSD", "Apache", "BSD", "CC-BY", "ISC", "MIT", "Zlib"),
    "copyleft": ("AGPL", "Artistic", "CC-BY-SA", "GFDL", "GPL", "LGPL", "MPL"),
    "restricted": ("CC-BY-NC", "CC-BY-NC-ND", "CC-BY-NC-SA", "CC-BY-ND"),
    "reserved": ("All-Rights-Reserved",),
}
COMMONS_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# (family, title, versions) for versioned licenses, with versions formatted as in the license text.
TITLES = (
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("Apache", "Apache License", ("2.0",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
)

# Notices and grant clauses, quoted verbatim from the licenses. Asterisks delimit required passages.
GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the *{title}* as published by the "
    "Free Software Foundation; *either version {version}* of the License, or (at your option) any "
    "later version."
)
GNU_FIXED_NOTICE = (
    "under the terms of the *{title}* as published by the Free Software "
    "*Foundation; version {version}*"
)
GNU_DOCUMENT_NOTICE = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the "
    "*{title}, Version {version}* or any later version published by the Free Software Foundation"
)
NOTICES = {
    "Apache-2.0": (
        'Licensed under the *Apache License, Version 2.0* (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-Style": (
        "Redistribution and use in source and binary forms, *with or without modification, are "
        "permitted* provided that the following conditions are met"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose *with or "
        "without fee* is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies"
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the *Software '
        "without restriction*, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the *Mozilla Public License, v. 2.0*. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at"
    ),
}

# Short statements that name a license. These must match word for word.
STATEMENTS = {
    "All-Rights-Reserved": ("All rights reserved",),
    "Apache-2.0": ("www.apache.org/licenses/LICENSE-2.0",),
    "BSD-2-Clause": (
        "under the BSD 2-Clause License",
        "under the 2-Clause BSD License",
    ),
    "BSD-3-Clause": (
        "under the BSD 3-Clause License",
        "under the 3-Clause BSD License",
    ),
    "CC0-1.0": (
        "CC0 1.0 Universal",
        "under CC0 1.0",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    "ISC": ("under the ISC License",),
    "MIT": (
        "under the MIT License",
        "under the terms of the MIT License",
        "licensed under MIT",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "Zlib": ("under the zlib License",),
}


def build_standard_templates() -> list[Template]:
    """Build the full-text, notice and statement templates for all built-in licenses."""
    license_files = sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda file: file.name
    )
    variants = [
        (file.name.removesuffix(".txt"), file.read_text("utf-8"), ())
        for file in license_files
    ]
    for name, notice in _generate_notices():
        variants.append((name, notice.replace("*", ""), tuple(notice.split("*")[1::2])))
    statements = list(_generate_statements())
    names = dict.fromkeys(name for name, *_ in variants + statements)
    statements += [(name, f"License-Identifier: {name}") for name in names]
    variants += [(name, text, (text,)) for name, text in statements]
    return [
        Template(name, get_license_terms(name), *fields) for name, *fields in variants
    ]


def get_license_terms(name: str) -> str:
    """Return a license's category, using the longest family name that is a prefix of ``name``."""
    candidates = [
        (len(family), terms, family)
        for terms, families in FAMILIES.items()
        for family in families
    ]
    return max(candidate for candidate in candidates if name.startswith(candidate[2]))[
        1
    ]


def _generate_notices() -> Iterator[tuple[str, str]]:
    yield from NOTICES.items()
    for family, title, versions in TITLES:
        notices = (
            (GNU_DOCUMENT_NOTICE,)
            if family == "GFDL"
            else (GNU_NOTICE, GNU_FIXED_NOTICE)
        )
        for version in versions if title.startswith("GNU") else ():
            for notice in notices:
                yield f"{family}-{float(version)}", notice.format(
                    title=title, version=version
                )


def _generate_statements() -> Iterator[tuple[str, str]]:
    yield from ((name, text) for name, texts in STATEMENTS.items() for text in texts)
    for family, title, versions in TITLES:
        prefixes = [
            f"{title}{separator}" for separator in (", version ", ", v. ", " v", " ")
        ]
        for lead_in in (
            "licensed under",
            "released under",
            "under the",
            "under the GNU",
        ):
            prefixes += [
                f"{lead_in} {family}{separator}"
                for separator in ("v", " v", "-", " version ")
            ]
        for version in map(float, versions):
            for version_str in dict.fromkeys((f"{version}", f"{version:g}")):
                yield from (
                    (f"{family}-{version}", prefix + version_str) for prefix in prefixes
                )
    for family in (
        name
        for families in FAMILIES.values()
        for name in families
        if name.startswith("CC-")
    ):
        elements = family.removeprefix("CC-")
        title = "-".join(COMMONS_ELEMENTS[element] for element in elements.split("-"))
        for version in COMMONS_VERSIONS:
            for prefix in (
                f"CC {elements} ",
                f"Commons {title} ",
                f"licenses/{elements}/",
            ):
                yield f"{family}-{version}", prefix + version
