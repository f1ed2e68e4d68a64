"""Text templates for detecting common licenses: short notices and the grant clauses of the full license texts."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A `text` snippet that identifies a `license`, and the license `kind` by which a corpus can be filtered."""

    license: str
    kind: str
    text: str


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PUBLIC_DOMAIN = "public domain"

# Licenses are named by their SPDX identifiers.
LICENSE_TEMPLATES = (
    LicenseTemplate("Apache-2.0", PERMISSIVE, "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", PERMISSIVE, "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("MIT", PERMISSIVE, "under the MIT License"),
    LicenseTemplate("MIT", PERMISSIVE, "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "MIT",
        PERMISSIVE,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        PERMISSIVE,
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        PERMISSIVE,
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    LicenseTemplate(
        "ISC",
        PERMISSIVE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate("BSL-1.0", PERMISSIVE, "Boost Software License, Version 1.0"),
    LicenseTemplate("CC-BY-4.0", PERMISSIVE, "CC BY 4.0"),
    LicenseTemplate("CC-BY-4.0", PERMISSIVE, "Creative Commons Attribution 4.0"),
    LicenseTemplate("GPL-2.0", COPYLEFT, "GNU General Public License, version 2"),
    LicenseTemplate("GPL-3.0", COPYLEFT, "GNU General Public License, version 3"),
    LicenseTemplate(
        "GPL-1.0-or-later", COPYLEFT, "terms of the GNU General Public License"
    ),
    LicenseTemplate("LGPL-2.0-or-later", COPYLEFT, "GNU Lesser General Public License"),
    LicenseTemplate("AGPL-3.0", COPYLEFT, "GNU Affero General Public License"),
    LicenseTemplate("GFDL-1.1-or-later", COPYLEFT, "GNU Free Documentation License"),
    LicenseTemplate("MPL-2.0", COPYLEFT, "Mozilla Public License, v. 2.0"),
    LicenseTemplate("MPL-2.0", COPYLEFT, "Mozilla Public License Version 2.0"),
    LicenseTemplate("EPL-2.0", COPYLEFT, "Eclipse Public License 2.0"),
    LicenseTemplate("CC-BY-SA-4.0", COPYLEFT, "CC BY-SA 4.0"),
    LicenseTemplate(
        "CC-BY-SA-4.0", COPYLEFT, "Creative Commons Attribution-ShareAlike 4.0"
    ),
    LicenseTemplate("CC-BY-NC-4.0", RESTRICTED, "CC BY-NC 4.0"),
    LicenseTemplate(
        "CC-BY-NC-4.0", RESTRICTED, "Creative Commons Attribution-NonCommercial 4.0"
    ),
    LicenseTemplate("CC-BY-NC-SA-4.0", RESTRICTED, "CC BY-NC-SA 4.0"),
    LicenseTemplate("CC-BY-NC-ND-4.0", RESTRICTED, "CC BY-NC-ND 4.0"),
    LicenseTemplate("CC-BY-ND-4.0", RESTRICTED, "CC BY-ND 4.0"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved"
    ),
    LicenseTemplate("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0 Universal"),
    LicenseTemplate(
        "Unlicense",
        PUBLIC_DOMAIN,
        "This is free and unencumbered software released into the public domain.",
    ),
)
