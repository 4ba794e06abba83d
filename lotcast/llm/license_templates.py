"""Default text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text to match and the label to assign. A ``min_similarity`` of 1 requires a word-for-word match."""

    name: str
    label: str
    text: str
    min_similarity: float = 1.0


NOTICE_MIN_SIMILARITY = 0.8

# Names of the four most common license families.
FAMILY_NAME_TEMPLATES = (
    LicenseTemplate("gpl name", "gpl", "GNU General Public License"),
    LicenseTemplate("apache name", "apache", "Apache License"),
    LicenseTemplate("cc-by name", "cc-by", "CC BY"),
    LicenseTemplate("mit name", "mit", "MIT License"),
)

# Other license names, and phrases that restrict reuse.
OTHER_NAME_TEMPLATES = (
    LicenseTemplate("lgpl name", "lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl name", "agpl", "GNU Affero General Public License"),
    LicenseTemplate("gfdl name", "gfdl", "GNU Free Documentation License"),
    LicenseTemplate("mpl name", "mpl", "Mozilla Public License"),
    LicenseTemplate("epl name", "epl", "Eclipse Public License"),
    LicenseTemplate("cc-by-sa name", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nc name", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd name", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc0 name", "cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "reservation of rights", "all-rights-reserved", "All rights reserved"
    ),
)

# Standard open-source license grants and file headers. These are often reworded slightly, so they use fuzzy matching.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
        NOTICE_MIN_SIMILARITY,
    ),
    LicenseTemplate(
        "apache header",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        NOTICE_MIN_SIMILARITY,
    ),
    LicenseTemplate(
        "gpl header",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        NOTICE_MIN_SIMILARITY,
    ),
    LicenseTemplate(
        "bsd grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
        NOTICE_MIN_SIMILARITY,
    ),
    LicenseTemplate(
        "isc grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        NOTICE_MIN_SIMILARITY,
    ),
    LicenseTemplate(
        "mpl header",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        NOTICE_MIN_SIMILARITY,
    ),
    LicenseTemplate(
        "unlicense grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        NOTICE_MIN_SIMILARITY,
    ),
)

DEFAULT_TEMPLATES = (*FAMILY_NAME_TEMPLATES, *OTHER_NAME_TEMPLATES, *NOTICE_TEMPLATES)
