"""Text templates for detecting common licenses: their public names, notices and key clauses."""

TEMPLATE_SCHEMA = "license string, family string, terms string, text string"

# Ordered from most to least restrictive.
TERMS = [
    "reserved",
    "noncommercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
]

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)


def _gnu_templates(name: str, version: str) -> list[str]:
    return [
        f"GNU {name}, version {version}",
        f"GNU {name} v{version}",
        f"under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of "
        "the License, or (at your option) any later version",
    ]


def _creative_commons_templates(code: str, name: str) -> list[str]:
    return [
        f"CC {code} 4.0",
        f"Creative Commons {name} 4.0",
        f"creativecommons.org/licenses/{code}/4.0",
    ]


# Each entry is (SPDX identifier, family, terms, template texts). Matching any one template identifies the license.
_LICENSES = [
    ("LicenseRef-All-Rights-Reserved", "reserved", "reserved", ["All rights reserved"]),
    (
        "MIT",
        "MIT",
        "permissive",
        [
            "the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
        ],
    ),
    (
        "Apache-2.0",
        "Apache",
        "permissive",
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    ),
    ("BSD-2-Clause", "BSD", "permissive", ["BSD 2-Clause", _BSD_CLAUSES]),
    (
        "BSD-3-Clause",
        "BSD",
        "permissive",
        ["BSD 3-Clause", f"{_BSD_CLAUSES} {_BSD_NO_ENDORSEMENT}"],
    ),
    (
        "ISC",
        "ISC",
        "permissive",
        [
            "the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ],
    ),
    (
        "MPL-2.0",
        "MPL",
        "copyleft",
        ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    ),
    ("GPL-2.0", "GNU", "copyleft", _gnu_templates("General Public License", "2")),
    ("GPL-3.0", "GNU", "copyleft", _gnu_templates("General Public License", "3")),
    (
        "LGPL-2.1",
        "GNU",
        "copyleft",
        _gnu_templates("Lesser General Public License", "2.1"),
    ),
    (
        "LGPL-3.0",
        "GNU",
        "copyleft",
        _gnu_templates("Lesser General Public License", "3"),
    ),
    (
        "AGPL-3.0",
        "GNU",
        "copyleft",
        _gnu_templates("Affero General Public License", "3"),
    ),
    ("CC-BY-4.0", "CC", "permissive", _creative_commons_templates("BY", "Attribution")),
    (
        "CC-BY-SA-4.0",
        "CC",
        "copyleft",
        _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    ),
    (
        "CC-BY-ND-4.0",
        "CC",
        "no-derivatives",
        _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    ),
    (
        "CC-BY-NC-4.0",
        "CC",
        "noncommercial",
        _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    ),
    (
        "CC-BY-NC-SA-4.0",
        "CC",
        "noncommercial",
        _creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ),
    (
        "CC-BY-NC-ND-4.0",
        "CC",
        "noncommercial",
        _creative_commons_templates(
            "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
        ),
    ),
    (
        "CC0-1.0",
        "CC",
        "public-domain",
        ["CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"],
    ),
    (
        "Unlicense",
        "Unlicense",
        "public-domain",
        ["free and unencumbered software released into the public domain"],
    ),
]

TEMPLATES = [
    (spdx_id, family, terms, text)
    for spdx_id, family, terms, texts in _LICENSES
    for text in [*texts, f"SPDX-License-Identifier: {spdx_id}"]
]
