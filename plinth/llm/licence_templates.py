"""Text templates for common licences and licence notices, keyed by SPDX identifier."""

import re
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """A text template for a licence or licence family. A match must contain all ``names``."""

    licence: str
    wording: str
    names: tuple[str, ...] = ()
    is_section: bool = False


# Abbreviations and full names of the Creative Commons licence variants.
_CC_VARIANTS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# Maps each versioned licence family to the names used in notices and its versions.
_VERSIONED_FAMILIES = {
    "AGPL": (
        ("the GNU Affero General Public License", "the GNU AGPL", "the AGPL"),
        ("3.0",),
    ),
    "Apache": (("the Apache License",), ("1.1", "2.0")),
    "EPL": (("the Eclipse Public License",), ("1.0", "2.0")),
    "GPL": (
        ("the GNU General Public License", "the GNU GPL", "the GPL"),
        ("1.0", "2.0", "3.0"),
    ),
    "LGPL": (
        ("the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"),
        ("2.0", "2.1", "3.0"),
    ),
    "MPL": (("the Mozilla Public License",), ("1.1", "2.0")),
    **{
        f"CC-{variant}": (
            (
                f"CC {variant}",
                *sorted({f"a Creative Commons {name}" for name in spellings}),
            ),
            ("3.0", "4.0"),
        )
        for variant, full_name in _CC_VARIANTS.items()
        for spellings in [(full_name, full_name.replace("NoDerivatives", "NoDerivs"))]
    },
}

# Additional names used in notices for a licence or licence family.
_LICENCE_ALIASES = {
    "AGPL-3.0": ("the AGPLv3",),
    "Apache-2.0": ("the Apache 2.0 License",),
    "BSD": ("the BSD License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
    "GPL-2.0": ("the GPLv2",),
    "GPL-3.0": ("the GPLv3",),
    "ISC": ("the ISC License",),
    "LGPL-3.0": ("the LGPLv3",),
    "MIT": ("the MIT License",),
    "Unlicense": ("the Unlicense",),
}

# Verbs that commonly precede "under <licence name>".
_VERBS = ("Distributed", "Licensed", "Released")

# Minimum words per section. Long licences are split into sections at paragraph boundaries.
_SECTION_WORDS = 60

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
more details.
You should have received a copy of the {name} along with this program.
"""
_CC_OPENING = """
Creative Commons {name} 4.0 International Public License
By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
conditions of this Creative Commons {name} 4.0 International Public License ("Public License"). To
the extent this Public License may be interpreted as a contract, You are granted the Licensed Rights
in consideration of Your acceptance of these terms and conditions, and the Licensor grants You such
rights in consideration of benefits the Licensor receives from making the Licensed Material
available under these terms and conditions.
"""

# Title and version used in the standard file header of each GNU licence.
_GNU_TITLES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

# Verbatim text of the published licence files.
FILES = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted((files(__package__) / "licence_texts").iterdir(), key=str)
}

# Full text of short licences and standard file headers of long ones, with addresses removed.
TEXTS = {
    **{
        licence: _GNU_HEADER.format(name=title, version=version)
        for licence, (title, version) in _GNU_TITLES.items()
    },
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
""",
    "Unlicense": FILES["Unlicense"],
}

# Phrases that a file header must contain to match.
_HEADER_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0",),
    **{
        licence: (title, f"version {version}")
        for licence, (title, version) in _GNU_TITLES.items()
    },
}

# The parts of AGPL-3.0 that differ from GPL-3.0: the opening and section 13.
_AGPL_OPENING = """
GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007
Everyone is permitted to copy and distribute verbatim copies of this license document, but changing
it is not allowed.
Preamble
The GNU Affero General Public License is a free, copyleft license for software and other kinds of
works, specifically designed to ensure cooperation with the community in the case of network server
software.
The licenses for most software and other practical works are designed to take away your freedom to
share and change the works. By contrast, our General Public Licenses are intended to guarantee your
freedom to share and change all versions of a program--to make sure it remains free software for all
its users.
"""
_AGPL_NETWORK_USE = """
13. Remote Network Interaction; Use with the GNU General Public License.

Notwithstanding any other provision of this License, if you modify the Program, your modified
version must prominently offer all users interacting with it remotely through a computer network (if
your version supports such interaction) an opportunity to receive the Corresponding Source of your
version by providing access to the Corresponding Source from a network server at no charge, through
some standard or customary means of facilitating copying of software. This Corresponding Source
shall include the Corresponding Source for any work covered by version 3 of the GNU General Public
License that is incorporated pursuant to the following paragraph.

Notwithstanding any other provision of this License, you have permission to link or combine any
covered work with a work licensed under version 3 of the GNU General Public License into a single
combined work, and to convey the resulting work. The terms of this License will continue to apply to
the part which is the covered work, but the work with which it is combined will remain governed by
version 3 of the GNU General Public License.
"""


def _build_agpl_text() -> str:
    renamed = re.sub(r"GNU\s+General", "GNU Affero General", FILES["GPL-3.0"])
    _, before, _, after = re.split(
        r"(?=  0\. Definitions|  13\. Use with|  14\. Revised)", renamed
    )
    return "\n\n".join([_AGPL_OPENING, before, _AGPL_NETWORK_USE, after])


# Licence texts to split into sections. All Creative Commons licences share most of their clauses.
LONG_TEXTS = {
    "AGPL-3.0": _build_agpl_text(),
    "CC": FILES["CC-BY-SA-4.0"],
    **{
        name: text
        for name, text in FILES.items()
        if name not in ("CC-BY-SA-4.0", "Unlicense")
    },
}


def _split_sections(text: str) -> list[str]:
    sections = [""]
    for paragraph in re.split(r"\n\s*\n", text):
        if len(re.findall(r"\w+", sections[-1])) >= _SECTION_WORDS:
            sections.append("")
        sections[-1] += f"{paragraph}\n\n"
    if len(re.findall(r"\w+", sections[-1])) < _SECTION_WORDS:
        sections[-2:] = ["".join(sections[-2:])]
    return sections


def _generate_licence_names() -> Iterator[tuple[str, str]]:
    for licence, names in _LICENCE_ALIASES.items():
        yield from ((licence, name) for name in names)
    for family, (titles, versions) in _VERSIONED_FAMILIES.items():
        formats = (
            ("{} {}",)
            if family.startswith("CC")
            else ("{} {}", "{} v{}", "{}, version {}")
        )
        for title in titles:
            yield family, title
            for version in versions:
                yield from (
                    (f"{family}-{version}", fmt.format(title, version))
                    for fmt in formats
                )


_LICENCES = sorted(
    {licence for licence, _ in _generate_licence_names()}
    - {*_VERSIONED_FAMILIES, "BSD"}
)

# Candidate licences for an ambiguous match that identifies only the family.
FAMILIES = {
    family: [licence for licence in _LICENCES if re.match(pattern, licence)]
    for family, pattern in {
        "BSD": "BSD-",
        "CC": "CC-",
        "GNU": "[AL]?GPL-",
        **{family: rf"{family}-\d" for family in _VERSIONED_FAMILIES},
    }.items()
}

TEMPLATES = (
    *(
        Template(licence, text, _HEADER_NAMES.get(licence, ()))
        for licence, text in TEXTS.items()
    ),
    *(
        Template(
            f"CC-{variant}-4.0", _CC_OPENING.format(name=name), (f"Commons {name} 4.0",)
        )
        for variant, name in _CC_VARIANTS.items()
    ),
    *(
        Template(licence, line, (line,))
        for licence in _LICENCES
        for line in [f"SPDX-License-Identifier: {licence}"]
    ),
    *(
        Template(licence, f"{verb} under {name}", (f"under {name}",))
        for licence, name in _generate_licence_names()
        for verb in _VERBS
    ),
    *(
        Template(licence, f"under the terms of {name}", (f"terms of {name}",))
        for licence, name in _generate_licence_names()
    ),
    *(
        Template(licence, section, is_section=True)
        for licence, text in LONG_TEXTS.items()
        for section in _split_sections(text)
    ),
)
