"""Text templates for detecting common licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    terms: str
    text: str


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

# Short notices and opening passages of public licences, labelled with their SPDX identifiers.
TEMPLATES = (
    LicenseTemplate("AGPL-3.0", COPYLEFT, "GNU Affero General Public License"),
    LicenseTemplate("Apache-2.0", PERMISSIVE, "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", PERMISSIVE, "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "BSD-2-Clause",
        PERMISSIVE,
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        PERMISSIVE,
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ),
    LicenseTemplate("CC-BY-4.0", PERMISSIVE, "CC BY 4.0"),
    LicenseTemplate("CC-BY-4.0", PERMISSIVE, "Creative Commons Attribution 4.0"),
    LicenseTemplate("CC-BY-NC-4.0", RESTRICTED, "CC BY-NC 4.0"),
    LicenseTemplate(
        "CC-BY-NC-4.0", RESTRICTED, "Creative Commons Attribution-NonCommercial 4.0"
    ),
    LicenseTemplate("CC-BY-ND-4.0", RESTRICTED, "CC BY-ND 4.0"),
    LicenseTemplate(
        "CC-BY-ND-4.0", RESTRICTED, "Creative Commons Attribution-NoDerivatives 4.0"
    ),
    LicenseTemplate("CC-BY-SA-4.0", COPYLEFT, "CC BY-SA 4.0"),
    LicenseTemplate(
        "CC-BY-SA-4.0", COPYLEFT, "Creative Commons Attribution-ShareAlike 4.0"
    ),
    LicenseTemplate("CC0-1.0", PERMISSIVE, "CC0 1.0 Universal"),
    LicenseTemplate("GPL-2.0", COPYLEFT, "GNU General Public License, version 2"),
    LicenseTemplate("GPL-2.0", COPYLEFT, "Free Software Foundation; either version 2"),
    LicenseTemplate("GPL-3.0", COPYLEFT, "GNU General Public License, version 3"),
    LicenseTemplate("GPL-3.0", COPYLEFT, "Free Software Foundation, either version 3"),
    LicenseTemplate(
        "ISC",
        PERMISSIVE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate("LGPL-3.0", COPYLEFT, "Lesser General Public License, version 3"),
    LicenseTemplate("LicenseRef-Reserved", RESTRICTED, "All rights reserved"),
    LicenseTemplate("MIT", PERMISSIVE, "under the MIT License"),
    LicenseTemplate("MIT", PERMISSIVE, "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "MIT",
        PERMISSIVE,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "MPL-2.0",
        COPYLEFT,
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain",
    ),
)
