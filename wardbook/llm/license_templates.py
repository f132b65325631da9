"""Notice templates for common licenses, labelled with their SPDX identifiers."""

_WARRANTY_DISCLAIMER = (
    'The software is provided "as is", without warranty of any kind, express or implied, including but not limited to '
    "the warranties of merchantability, fitness for a particular purpose and noninfringement."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

# License grant clauses and standard file headers.
_GRANTS = (
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_WARRANTY_DISCLAIMER}"),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# License names as they appear after phrases such as "licensed under" or "released under".
_LICENSE_NAMES = (
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
)

# GNU licenses as (SPDX identifier, title, version).
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free "
    "Software Foundation, either version {} of the License, or (at your option) any later version."
)

# Creative Commons licenses as (abbreviation, full name), followed by the versions in use.
_CC_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = ("3.0", "4.0")

# Every template has a word that starts with one of these prefixes. Only the text around such words is compressed.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "permit",
    "redistribut",
    "warrant",
    "commons",
    "software",
)


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (SPDX identifier, text) pairs."""
    names = [
        *_LICENSE_NAMES,
        *[
            (spdx_id, f"{title}, version {version}")
            for spdx_id, title, version in _GNU_LICENSES
        ],
    ]
    return [
        *_GRANTS,
        *[
            (spdx_id, _GNU_HEADER.format(title, version))
            for spdx_id, title, version in _GNU_LICENSES
        ],
        *[
            (spdx_id, f"{prefix} {title}")
            for spdx_id, title in names
            for prefix in ("under the", "under the terms of the")
        ],
        *[(spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in dict(names)],
        *[
            (f"CC-{abbreviation}-{version}", template)
            for abbreviation, full_name in _CC_LICENSES
            for version in _CC_VERSIONS
            for template in (
                f"Licensed under CC {abbreviation} {version}",
                f"Creative Commons {full_name} {version}",
            )
        ],
        ("CC0-1.0", "Licensed under CC0 1.0"),
        ("CC0-1.0", "Creative Commons CC0 1.0"),
    ]
