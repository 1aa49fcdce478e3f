"""Standard license and notice templates for the license scanner, labelled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license text or notice."""

    license: str
    text: str


# License names as they appear in one-line notices, after "licensed", "released" or "distributed".
_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "GPL-2.0-only": ["the GNU General Public License, version 2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3"],
    "LGPL-2.1-only": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
}

# Abbreviated and full Creative Commons license names, expanded for each version in use.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NAMES = {
    f"CC-{short_name}-{version}": [
        f"CC {short_name} {version}",
        f"a Creative Commons {full_name} {version}",
    ]
    for short_name, full_name in _CREATIVE_COMMONS_TERMS.items()
    for version in ("3.0", "4.0")
}

# The grant clause or standard file header of each license.
_GNU_GRANT = (
    "free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_GRANTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "GPL-2.0-or-later": _GNU_GRANT.format("General", "2"),
    "GPL-3.0-or-later": _GNU_GRANT.format("General", "3"),
    "LGPL-2.1-or-later": _GNU_GRANT.format("Lesser General", "2.1"),
    "LGPL-3.0-or-later": _GNU_GRANT.format("Lesser General", "3"),
    "AGPL-3.0-or-later": _GNU_GRANT.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    *(LicenseTemplate(spdx, text) for spdx, text in _GRANTS.items()),
    *(
        LicenseTemplate(spdx, f"under {name}")
        for spdx, names in (_NAMES | _CREATIVE_COMMONS_NAMES).items()
        for name in names
    ),
    *(
        LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in _GRANTS | _NAMES
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# Every lowercased template contains at least one of these keywords, so texts without any can be skipped.
LICENSE_KEYWORDS = (
    *("licen", "copyright", "reserved", "permission", "redistribut", "unencumbered"),
    *("commons", "cc by", "cc-by", "cc0"),
)
