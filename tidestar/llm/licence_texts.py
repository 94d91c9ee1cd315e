"""Built-in licence templates: full texts for short licences, standard notices for the rest.

To match long licences in full, pass ``licences.read_licence_texts`` a folder such as the SPDX list.
"""

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# The published wording of the MIT, ISC and BSD licences and of the Apache, GNU and Mozilla notices.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEMPLATE = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# Maps each SPDX identifier prefix to the licence's full name and versions.
_VERSIONED_LICENCES = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "Apache": ("Apache License", ["1.1", "2.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# Fragments used to generate one-line notices, in sentence order.
_SUBJECTS = ("", "This file is", "This project is", "This work is")
_VERBS = ("distributed under", "licensed under", "released under")
_ARTICLES = ("", "a", "the", "the terms of the")


def built_in_texts() -> Iterator[tuple[str, str]]:
    """Yield an (SPDX identifier, text) pair for each variant of each built-in licence."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    yield "Apache-2.0", _APACHE_NOTICE
    yield "MPL-2.0", _MOZILLA_NOTICE
    for prefix in ("AGPL", "GPL", "LGPL"):
        name, versions = _VERSIONED_LICENCES[prefix]
        for version in versions:
            licence = f"{prefix}-{version}-or-later"
            yield licence, _GNU_NOTICE.format(
                name=name, version=version.removesuffix(".0")
            )
            yield licence, f"SPDX-License-Identifier: {licence}"

    for licence, body in _full_texts().items():
        titles = ("", f"{licence} License", f"The {licence} License ({licence})")
        for title, rights_notice in product(titles, ("", "All rights reserved.")):
            yield licence, f"{title}\n{rights_notice}\n\n{body}"

    for licence, aliases in _licence_aliases():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for parts in product(_SUBJECTS, _VERBS, _ARTICLES, aliases):
            yield licence, " ".join(parts)


def _full_texts() -> dict[str, str]:
    return {
        "0BSD": _ISC_TEMPLATE.format(condition=""),
        "BSD-2-Clause": _BSD_TEMPLATE.format(third_clause=""),
        "BSD-3-Clause": _BSD_TEMPLATE.format(third_clause=_BSD_THIRD_CLAUSE),
        "ISC": _ISC_TEMPLATE.format(condition=_ISC_CONDITION),
        "MIT": MIT,
    }


def _licence_aliases() -> Iterator[tuple[str, list[str]]]:
    for licence in _full_texts():
        yield licence, [licence, f"{licence} License"]
    for prefix, (name, versions) in _VERSIONED_LICENCES.items():
        for version in versions:
            suffix = "-only" if name.startswith("GNU") else ""
            long_names = [
                f"{name}, version {v}" for v in (version, version.removesuffix(".0"))
            ]
            yield f"{prefix}-{version}{suffix}", [
                f"{prefix} {version}",
                f"{name} {version}",
                *long_names,
            ]
    yield "CC0-1.0", ["CC0", "CC0 1.0"]
    for terms, name in _CREATIVE_COMMONS.items():
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            full_name = f"Creative Commons {name} {version} {jurisdiction} License"
            yield f"CC-{terms}-{version}", [f"CC {terms} {version}", full_name]
