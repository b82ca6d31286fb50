"""Known licences, with their SPDX ids, categories and reference texts."""

from dataclasses import dataclass
from itertools import product

# Ordered from least to most restrictive.
LICENCE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
)


@dataclass(frozen=True)
class Licence:
    """A licence with its category (``terms``), ``names`` used in notices and reference ``texts``."""

    spdx_id: str
    terms: str
    names: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()

    def wordings(self) -> list[str]:
        """Return the templates to match: reference texts, SPDX tag and one-sentence notices."""
        combinations = product(
            _NOTICE_SUBJECTS,
            _NOTICE_VERBS,
            _NOTICE_ARTICLES,
            (self.spdx_id, *self.names),
            ("", "license"),
        )
        notices = [" ".join(parts) for parts in combinations]
        return [*self.texts, f"SPDX-License-Identifier: {self.spdx_id}", *notices]


# The parts of a notice such as "This work is released under the terms of the MIT license".
_NOTICE_SUBJECTS = (
    "",
    *(f"This {noun} is" for noun in ("work", "software", "project", "file", "code")),
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_NOTICE_ARTICLES = ("", "a", "the", "the terms of the")

# The public texts and standard headers of the licences, without their copyright lines.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
   conditions and the following disclaimer in the documentation and/or other materials provided
   with the distribution.
"""
_BSD_CLAUSE_3 = """\
3. {} be used to
   endorse or promote products derived from this software without specific prior written
   permission.
"""
_BSD_CLAUSE_3_OPENINGS = (
    "Neither the name of the copyright holder nor the names of its contributors may",
    "Neither the name of the copyright holder nor the names of any contributors may",
    "The name of the author may not",
)
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _build_gnu_licences(
    short_name: str, name: str, version: str
) -> tuple[Licence, Licence]:
    short_version = version.removesuffix(".0")
    aliases = (
        f"{name} version {short_version}",
        f"{name} v{version}",
        f"{short_name}v{short_version}",
    )
    headers = [
        _GNU_HEADER.format(work=work, name=name, version=short_version)
        for work in ("program", "library")
    ]
    return (
        Licence(
            f"{short_name}-{version}-only",
            "copyleft",
            (*aliases, f"{short_name}-{version}"),
        ),
        Licence(
            f"{short_name}-{version}-or-later",
            "copyleft",
            tuple(f"{alias} or later" for alias in aliases),
            tuple(headers),
        ),
    )


def _build_cc_licence(elements: str, category: str) -> Licence:
    name = (
        f"Creative Commons {'-'.join(map(_CC_ELEMENTS.get, elements.split('-')))} 4.0"
    )
    return Licence(f"CC-{elements}-4.0", category, (name, f"{name} International"))


KNOWN_LICENCES = (
    Licence("CC0-1.0", "public-domain", ("CC0", "CC0 1.0 Universal")),
    Licence("Unlicense", "public-domain", texts=(_UNLICENSE_GRANT,)),
    Licence("MIT", "permissive", texts=(_MIT,)),
    Licence("0BSD", "permissive", texts=(_ISC_GRANT + _ISC_DISCLAIMER,)),
    Licence(
        "ISC", "permissive", texts=(_ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,)
    ),
    Licence("BSD-2-Clause", "permissive", texts=(_BSD_GRANT + _BSD_DISCLAIMER,)),
    Licence(
        "BSD-3-Clause",
        "permissive",
        texts=tuple(
            _BSD_GRANT + _BSD_CLAUSE_3.format(opening) + _BSD_DISCLAIMER
            for opening in _BSD_CLAUSE_3_OPENINGS
        ),
    ),
    Licence(
        "Apache-2.0",
        "permissive",
        ("Apache License 2.0", "Apache License, Version 2.0"),
        (_APACHE_HEADER,),
    ),
    Licence("MPL-2.0", "copyleft", ("Mozilla Public License 2.0",), (_MOZILLA_HEADER,)),
    *_build_gnu_licences("GPL", "GNU General Public License", "2.0"),
    *_build_gnu_licences("GPL", "GNU General Public License", "3.0"),
    *_build_gnu_licences("LGPL", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_licences("LGPL", "GNU Lesser General Public License", "3.0"),
    *_build_gnu_licences("AGPL", "GNU Affero General Public License", "3.0"),
    _build_cc_licence("BY", "permissive"),
    _build_cc_licence("BY-SA", "copyleft"),
    _build_cc_licence("BY-NC", "non-commercial"),
    _build_cc_licence("BY-NC-SA", "non-commercial"),
    _build_cc_licence("BY-NC-ND", "non-commercial"),
    Licence(
        "LicenseRef-All-Rights-Reserved", "proprietary", texts=("All rights reserved.",)
    ),
)
