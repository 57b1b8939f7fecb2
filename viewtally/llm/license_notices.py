"""Notice templates for detecting common licences in text."""

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A licence notice template. Square brackets mark required key phrases."""

    label: str
    wording: str


# Standalone mentions: phrases that match regardless of context.
MENTIONS = (
    LicenseNotice("cc-by", "[CC BY]"),
    LicenseNotice("gpl", "[General Public License]"),
    LicenseNotice("reserved", "[All rights reserved]"),
)

# Short licence grants and distinctive sentences from the standard licence headers.
GRANTS = (
    LicenseNotice("agpl", "under the terms of the GNU [Affero General Public License]"),
    LicenseNotice("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseNotice("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseNotice("bsd", "under the [BSD License]"),
    LicenseNotice("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenseNotice(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseNotice(
        "bsl-1.0", "Distributed under the [Boost Software License], Version 1.0"
    ),
    LicenseNotice("cc-by", "licensed under a [Creative Commons Attribution] license"),
    LicenseNotice("cc-by-nc", "[CC BY-NC]"),
    LicenseNotice("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseNotice("cc-by-nd", "[CC BY-ND]"),
    LicenseNotice("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    LicenseNotice("cc-by-sa", "[CC BY-SA]"),
    LicenseNotice("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseNotice("cc0", "[CC0 1.0]"),
    LicenseNotice("epl", "under the terms of the [Eclipse Public License]"),
    LicenseNotice("gfdl", "under the terms of the GNU [Free Documentation License]"),
    LicenseNotice("gpl-2.0", "under the [GNU General Public License], [version 2]"),
    LicenseNotice("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    LicenseNotice(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    LicenseNotice("gpl-3.0", "under the [GNU General Public License], [version 3]"),
    LicenseNotice("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    LicenseNotice(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    LicenseNotice(
        "isc",
        "[Permission to use], copy, modify, and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseNotice("lgpl", "under the terms of the GNU [Lesser General Public License]"),
    LicenseNotice("mit", "[the MIT License]"),
    LicenseNotice("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseNotice(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this "
        "software and [associated documentation files]",
    ),
    LicenseNotice(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenseNotice(
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
)

NOTICES = MENTIONS + GRANTS
